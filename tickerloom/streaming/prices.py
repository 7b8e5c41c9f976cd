"""Streaming jobs that process price responses."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.dashboard import move_alerts
from tickerloom.operators.ingest import dedupe_bars
from tickerloom.operators.joins import semi_join_keys
from tickerloom.operators.merge import replace
from tickerloom.plans.daily import affected_metrics, update_metrics
from tickerloom.schemas import (
    PRICE_BARS,
    VISITS,
    WATCHLIST,
    TableConstraints,
    TableSpec,
    partition_by_month,
)
from tickerloom.scratch import materialize
from tickerloom.settings import MOVE_THRESHOLD
from tickerloom.sources.inputs import repartition_small_scan
from tickerloom.sources.responses import extract_bar_records, filter_valid_records
from tickerloom.sources.store import Store, Table
from tickerloom.streaming.runner import start

# Inclusive start and end dates.
DateRange = tuple[date, date]

# A batch's earliest date is broadcast per ticker hash bucket, so this caps the broadcast row count.
TICKER_GROUPS = 65_536

# Stored bars with their source delivery, whose fetch time serves as the audit timestamp.
DELIVERED_BARS = PRICE_BARS.with_columns(response_id="bigint", position="int")

# State table for the alert job. Features need only close and volume, so other values are omitted.
ALERT_BARS = TableSpec(
    "move_alerts_bars",
    {
        "ticker": "string",
        "bar_date": "date",
        "close": "double",
        "volume": "bigint",
        "ingested_at": "timestamp",
        "response_id": "bigint",
        "position": "int",
    },
    PRICE_BARS.rules,
    stamp=PRICE_BARS.stamp,
    partitioning=PRICE_BARS.partitioning,
    sort_by=PRICE_BARS.sort_by,
)

MOVE_ALERTS = TableSpec(
    "move_alerts",
    {
        "email": "string",
        "ticker": "string",
        "bar_date": "date",
        "close": "double",
        "daily_return": "double",
        "signal_strength": "string",
    },
    TableConstraints(key=("email", "ticker", "bar_date")),
    partitioning=partition_by_month("bar_date"),
    sort_by=("email", "ticker"),
)


def upsert_bar_deliveries(table: Table, deliveries: DataFrame) -> DataFrame:
    """Upsert deduplicated bars, keeping the latest delivery per key regardless of arrival order.

    Stored bars that the batch cannot affect skip the shuffle. So do the value columns of a delivery
    newer than all stored ones: it always takes precedence and only needs to evict the stored bar.
    """
    value_cols = [name for name in PRICE_BARS.updatable if name in deliveries.columns]

    def merge_latest(target_df: DataFrame) -> DataFrame:
        if target_df.isEmpty():
            return deliveries.withColumnRenamed("fetched_at", PRICE_BARS.stamp)
        existing_df = target_df.withColumnRenamed(PRICE_BARS.stamp, "fetched_at")
        affected_df, unaffected_df = _split_affected_bars(existing_df, deliveries)
        is_newer = _is_newer_than(existing_df)
        candidates_df = deliveries.withColumns(
            {name: when(~is_newer, col(name)) for name in value_cols}
        )
        deduped_df = dedupe_bars(affected_df.unionByName(candidates_df)).filter(
            ~is_newer
        )
        merged_df = unaffected_df.unionByName(deduped_df).unionByName(
            deliveries.filter(is_newer)
        )
        return merged_df.withColumnRenamed("fetched_at", PRICE_BARS.stamp)

    return table.revise(deliveries.select("bar_date"), merge_latest)


def _split_affected_bars(
    existing_df: DataFrame, deliveries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split bars into those on or after their ticker bucket's first delivered date and the rest."""
    bucket = pmod(xxhash64("ticker"), lit(TICKER_GROUPS))
    start_dates_df = deliveries.groupBy(bucket.alias("_group")).agg(
        F.min("bar_date").alias("_start")
    )
    is_affected = (bucket == col("_group")) & (col("bar_date") >= col("_start"))
    affected_df, unaffected_df = (
        existing_df.join(broadcast(start_dates_df), is_affected, how)
        for how in ("left_semi", "left_anti")
    )
    return affected_df, unaffected_df


def _is_newer_than(existing_df: DataFrame) -> Column:
    """Build a non-null predicate for deliveries fetched after all those in `existing_df`."""
    is_delivery = isnotnull("response_id")
    fetched_micros = unix_micros("fetched_at")
    max_micros = existing_df.filter(is_delivery).agg(F.max(fetched_micros)).first()[0]
    has_fetch_metadata = is_delivery & fetched_micros.isNotNull()
    return (
        has_fetch_metadata
        if max_micros is None
        else has_fetch_metadata & (fetched_micros > max_micros)
    )


def upsert_job_bars(
    table: Table, responses: DataFrame, dates: DateRange | None
) -> DataFrame:
    """Upsert a batch of bars into a job's state table and return the batch's keys."""
    deliveries_df = _get_latest_bar_deliveries(responses, table.spec, dates)
    upsert_bar_deliveries(table, deliveries_df)
    return deliveries_df.select(*PRICE_BARS.key)


def _get_latest_bar_deliveries(
    responses: DataFrame,
    spec: TableSpec = DELIVERED_BARS,
    dates: DateRange | None = None,
) -> DataFrame:
    """Return each bar's latest delivery, filtering dates and pruning columns before the shuffle."""
    bars_df = filter_valid_records(
        extract_bar_records(repartition_small_scan(responses))
    )
    if dates:
        bars_df = bars_df.filter(col("bar_date").between(*dates))
    selected_cols = [name for name in spec.columns if name != spec.stamp]
    return materialize(dedupe_bars(bars_df.select(*selected_cols, "fetched_at")))


def stream_bars_upsert(
    store: Store, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert bars from a stream. A late-arriving older response never overwrites a correction."""

    def process_batch(batch_df: DataFrame) -> None:
        upsert_bar_deliveries(
            store.table(DELIVERED_BARS), _get_latest_bar_deliveries(batch_df)
        )

    return start("bars", responses, store, process_batch, interval)


def stream_metrics(
    store: Store, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert bars from a stream and update their full-history metrics."""

    def process_batch(batch_df: DataFrame) -> None:
        deliveries_df = _get_latest_bar_deliveries(batch_df)
        upsert_bar_deliveries(store.table(DELIVERED_BARS), deliveries_df)
        update_metrics(store, deliveries_df, datetime.now(UTC))

    return start("metrics", responses, store, process_batch, interval)


def stream_move_alerts(
    store: Store,
    responses: DataFrame,
    threshold: float = MOVE_THRESHOLD,
    dates: DateRange | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Alert on notable moves in watched tickers, and retract alerts invalidated by corrections.

    All bar dates are processed unless `dates` restricts the range for a historical replay.
    """

    def process_batch(batch_df: DataFrame) -> None:
        bar_keys_df = upsert_job_bars(store.table(ALERT_BARS), batch_df, dates)
        metrics_df = affected_metrics(store, ALERT_BARS, bar_keys_df)
        symbols_df = bar_keys_df.selectExpr("ticker AS symbol").distinct()
        watchlist_df = semi_join_keys(store.table(WATCHLIST).read(), symbols_df)
        alerts_df = move_alerts(
            watchlist_df, store.table(VISITS).read(), metrics_df, threshold
        )
        affected_keys_df = metrics_df.select(*PRICE_BARS.key)
        store.table(MOVE_ALERTS).revise(
            affected_keys_df, lambda df: replace(df, affected_keys_df, alerts_df)
        )

    return start("move_alerts", responses, store, process_batch, interval)
