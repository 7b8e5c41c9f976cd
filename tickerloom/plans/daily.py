"""Daily incremental updates of the stored bars and their full-history metrics."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, trunc

from tickerloom.functions.times import instant, midnight, utc_date
from tickerloom.operators import features, splits
from tickerloom.operators.ingest import ingest_bars
from tickerloom.operators.merge import checksum, replace, with_audit_timestamp
from tickerloom.plans.bootstrap import metrics_history
from tickerloom.plans.merging import merge_into
from tickerloom.schemas import (
    METRICS,
    PRICE_BARS,
    RUN_METRICS,
    TableConstraints,
    TableSpec,
    partition_by_month,
)
from tickerloom.scratch import materialize, stage
from tickerloom.settings import LOOKBACK_DAYS
from tickerloom.sources.store import CommitMetadata, Store

log = logging.getLogger(__name__)

RESTATEMENTS = TableSpec(
    "price_restatements",
    {"ticker": "string", "ratio": "double", "restated_at": "timestamp"},
    TableConstraints(key=("ticker", "restated_at")),
    updatable=("ratio",),
)

_MONTH_SUMMARIES = TableSpec(
    "months",
    {"ticker": "string", "month": "date", "bars": "bigint", "peak": "double"},
    partitioning=partition_by_month("month"),
    sort_by=("ticker",),
)


def affected_metrics(
    store: Store, spec: TableSpec, changed_bars: DataFrame
) -> DataFrame:
    """Recompute features from each ticker's earliest `bar_date` in `changed_bars` onward.

    Results match a full-history computation, but only recent bars are read. Earlier history comes
    from a small summary table of monthly counts and peaks, which is refreshed incrementally here.
    """
    bars = store.table(spec)
    summary_table = store.table(_MONTH_SUMMARIES.named(f"{spec.name}_months"))
    processed_version = summary_table.notes().get("bars_version", 0)
    current_version = bars.version
    if processed_version == 0 or processed_version != current_version:
        new_summaries = materialize(
            features.month_summaries(bars.read_since(processed_version))
        )
        summary_table.revise(
            new_summaries.select("month"),
            lambda _: new_summaries,
            {"bars_version": current_version},
        )
    required_months = materialize(
        features.months_to_read(summary_table.read(), changed_bars)
    )
    recent_bars = bars.read_around(required_months.selectExpr("month AS bar_date"))
    rows = recent_bars.withColumn("month", trunc("bar_date", "month")).join(
        required_months, ["ticker", "month"]
    )
    affected = features.with_features(rows, expr("bar_date >= changed_from"))
    return materialize(affected.select(*RUN_METRICS.columns))


def update_metrics(
    store: Store,
    changed_bars: DataFrame,
    now: datetime,
    metadata: CommitMetadata | None = None,
) -> DataFrame:
    """Update the metrics after `changed_bars` has been merged into the stored bars.

    Only affected rows are replaced, so the months before the earliest change are not rewritten.
    """
    table = store.table(METRICS)
    if not table.exists():
        metrics = features.ticker_metrics(store.table(PRICE_BARS).read())
        return table.overwrite(with_audit_timestamp(metrics, METRICS, now), metadata)
    metrics = affected_metrics(store, PRICE_BARS, changed_bars)
    return merge_into(table, with_audit_timestamp(metrics, METRICS, now), metadata)


def finished_runs(store: Store) -> list[date]:
    """Return the dates of completed runs in ascending order."""
    return sorted(map(date.fromisoformat, _recorded_runs(store)))


def _recorded_runs(store: Store) -> dict[str, str]:
    """Map each completed run's date to the checksum of its input responses."""
    return store.table(METRICS).notes().get("run_inputs", {})


def daily_refresh(
    store: Store,
    responses: DataFrame,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Merge the bars fetched on one UTC date and update the metrics.

    The metrics commit also marks this run as complete and invalidates all later runs. If the run
    fails before that commit, a retry merges the same bars again.
    """
    start = midnight(run_date)
    end = midnight(run_date + timedelta(1))
    in_run_window = (col("fetched_at") >= instant(start)) & (
        col("fetched_at") < instant(end)
    )
    run_responses = responses.filter("endpoint = 'bars'").filter(in_run_window)
    run_checksums = {
        day: digest
        for day, digest in _recorded_runs(store).items()
        if day < run_date.isoformat()
    }
    run_checksums[run_date.isoformat()] = run_responses.agg(
        checksum("response_id")
    ).first()[0]
    incoming_bars = ingest_bars(run_responses, run_date, lookback_days)
    changes = materialize(
        incoming_bars.withColumnRenamed("fetched_at", PRICE_BARS.stamp)
    )
    merge_into(store.table(PRICE_BARS), changes)
    return update_metrics(store, changes, end, {"run_inputs": run_checksums})


def catch_up(
    store: Store,
    responses: DataFrame,
    end_date: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Run the daily refresh for each fetch date, starting from the first incomplete one.

    Late-arriving responses invalidate their date's run. All later dates are then reprocessed, even
    if already complete, so older data never ends up overriding newer data.
    """
    by_day = responses.filter("endpoint = 'bars'").groupBy(utc_date("fetched_at"))
    for day, input_checksum in sorted(by_day.agg(checksum("response_id")).collect()):
        in_range = end_date is None or day <= end_date
        if in_range and _recorded_runs(store).get(day.isoformat()) != input_checksum:
            daily_refresh(store, responses, day, lookback_days)
    metrics = store.table(METRICS)
    if not metrics.exists():
        return metrics.overwrite(metrics_history(store.table(PRICE_BARS).read()))
    return metrics.read()


def merge_adjusting_splits(
    store: Store, incoming_bars: DataFrame, now: datetime
) -> DataFrame:
    """Merge a run's bars and split-adjust the remaining history of each restated ticker.

    Returns the changed bars with their adjustment `factor`. The bars table is written last,
    because a retry after a failure needs the unadjusted bars to detect the ratio again.
    """
    bars = store.table(PRICE_BARS)
    metrics = store.table(METRICS)
    existing_bars = bars.read()
    ratios = stage(splits.restated_tickers(existing_bars, incoming_bars))
    if count := ratios.count():
        report = store.table(RESTATEMENTS)
        merge_into(report, ratios.withColumn("restated_at", instant(now)))
        log.warning(
            "the history of %d tickers is rescaled; see %s", count, report.location
        )

    changes = stage(splits.adjusted_bars(existing_bars, incoming_bars, ratios))
    rows = with_audit_timestamp(changes, PRICE_BARS, now)
    history = replace(existing_bars, rows.select(*PRICE_BARS.key), rows)
    if metrics.exists():
        histories = features.changed_histories(history, changes)
        affected = features.with_features(histories, col("is_affected"))
        merge_into(metrics, stage(with_audit_timestamp(affected, METRICS, now)))
    else:
        metrics.overwrite(metrics_history(history))
    merge_into(bars, rows)
    return changes
