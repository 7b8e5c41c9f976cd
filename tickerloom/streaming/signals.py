"""Streaming job that joins news with prices to compute signals.

A stream-stream join cannot retract rows, but a corrected bar changes existing signals and an
updated article can move to another date. Each side is therefore stored in a state table, and every
batch recomputes signals for the affected articles.

Deliveries look up articles by id, while bars look them up by date. Headlines are therefore stored
twice, partitioned by id hash and by month, so a batch reads only the affected buckets and months.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.ingest import with_publication_date, dedupe_news, ingest_news
from tickerloom.operators.joins import semi_join_keys
from tickerloom.operators.merge import replace, with_audit_timestamp
from tickerloom.operators.signals import news_price_signals
from tickerloom.plans.daily import affected_metrics
from tickerloom.plans.together import run_concurrently
from tickerloom.schemas import SIGNALS, TableConstraints, TableSpec, partition_by_month
from tickerloom.scratch import materialize
from tickerloom.settings import MOVE_THRESHOLD
from tickerloom.sources.inputs import repartition_small_scan
from tickerloom.sources.store import Store
from tickerloom.streaming.news import (
    read_deliveries_by_id,
    build_latest_deliveries_spec,
    upsert_latest_deliveries,
)
from tickerloom.streaming.prices import DELIVERED_BARS, DateRange, upsert_job_bars
from tickerloom.streaming.runner import start

_BARS = DELIVERED_BARS.named("signals_bars")
_HEADLINE_COLUMNS = {
    "title": "string",
    "sentiment": "string",
    "published_utc": "timestamp",
}
DELIVERED_HEADLINES = build_latest_deliveries_spec("signals", **_HEADLINE_COLUMNS)
DATED_HEADLINES = TableSpec(
    "signals_articles_by_day",
    {"id": "string", "ticker": "string", **_HEADLINE_COLUMNS, "bar_date": "date"},
    TableConstraints(key=("id", "bar_date")),
    partitioning=partition_by_month("bar_date"),
    sort_by=("ticker", "bar_date"),
)


def _to_dated_headlines(articles_df: DataFrame) -> DataFrame:
    return (
        with_publication_date(articles_df)
        .filter("bar_date IS NOT NULL")
        .select(*DATED_HEADLINES.columns)
    )


def _update_dated_headlines(store: Store, deliveries_df: DataFrame) -> DataFrame:
    """Update the dated headlines table and return the old and new versions of changed rows."""
    table_by_id = store.table(DELIVERED_HEADLINES)
    table_by_date = store.table(DATED_HEADLINES)
    if table_by_id.exists() and not table_by_date.exists():
        table_by_date.overwrite(_to_dated_headlines(table_by_id.read()))
    existing_df = read_deliveries_by_id(table_by_id, deliveries_df.select("id"))
    before_df = _to_dated_headlines(existing_df)
    after_df = _to_dated_headlines(dedupe_news(existing_df.unionByName(deliveries_df)))
    upserts_df = materialize(after_df.subtract(before_df))
    changed_df = (
        materialize(before_df.subtract(after_df).union(upserts_df))
        if table_by_id.exists()
        else upserts_df
    )
    if not changed_df.isEmpty():
        keys_df = changed_df.select(*DATED_HEADLINES.key)
        table_by_date.revise(keys_df, lambda df: replace(df, keys_df, upserts_df))
    return changed_df


def _recompute_signals(
    store: Store, bar_keys_df: DataFrame, headlines_df: DataFrame, threshold: float
) -> None:
    """Recompute and replace the signals affected by changed headlines or bars."""
    metrics_df = affected_metrics(
        store, _BARS, bar_keys_df.union(headlines_df.select(*_BARS.key))
    )
    affected_keys_df = metrics_df.select(*_BARS.key)
    affected_headlines_df = semi_join_keys(
        store.table(DATED_HEADLINES).read_around(affected_keys_df), affected_keys_df
    )
    signals_df = news_price_signals(affected_headlines_df, metrics_df, threshold)
    updates_df = materialize(
        with_audit_timestamp(signals_df, SIGNALS, datetime.now(UTC))
    )
    stale_keys_df = updates_df.select(*SIGNALS.key).union(
        headlines_df.select(*DATED_HEADLINES.key)
    )
    store.table(SIGNALS).revise(
        stale_keys_df, lambda df: replace(df, stale_keys_df, updates_df)
    )


def stream_signals(
    store: Store,
    prices: DataFrame,
    news: DataFrame,
    threshold: float = MOVE_THRESHOLD,
    dates: DateRange | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Compute a signal once both a headline and its bar have arrived, in either order.

    All bar dates are processed unless `dates` restricts the range for a historical replay.
    """

    def process_batch(batch_df: DataFrame) -> None:
        deliveries_df = materialize(
            ingest_news(repartition_small_scan(batch_df)).select(
                *DELIVERED_HEADLINES.columns
            )
        )
        bar_keys_df, headlines_df = run_concurrently(
            store.spark,
            [
                lambda: upsert_job_bars(store.table(_BARS), batch_df, dates),
                lambda: _update_dated_headlines(store, deliveries_df),
            ],
        )
        _recompute_signals(store, bar_keys_df, headlines_df, threshold)
        # Commit deliveries last, so a retry after an earlier failure detects the same changes.
        upsert_latest_deliveries(store.table(DELIVERED_HEADLINES), deliveries_df)

    responses_df = prices.filter("endpoint = 'bars'").unionByName(
        news.filter("endpoint = 'news'")
    )
    return start("signals", responses_df, store, process_batch, interval)
