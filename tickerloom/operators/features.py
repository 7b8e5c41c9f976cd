"""Technical features computed from daily bars.

Rolling frames are row-based, include the current row and are shorter at the start of a history.
They share the same partitioning and ordering, so any number of features costs one shuffle and one
sort. A ticker has at most one bar per day, so partition size is bounded by the date range.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    try_element_at,
    when,
)

from tickerloom.functions.rounding import percent, round_decimal
from tickerloom.operators.ranking import top_n
from tickerloom.schemas import RUN_METRICS

SHORT_ROWS = 5
LONG_ROWS = 20
SESSIONS_PER_YEAR = 252
SPARKLINE_ROWS = 20


def history_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending bar date."""
    return Window.partitionBy("ticker").orderBy("bar_date")


def _trailing_window(rows: int) -> WindowSpec:
    return history_window().rowsBetween(1 - rows, Window.currentRow)


def _with_relative_change(bars: DataFrame, output_col: str, base: Column) -> DataFrame:
    """Add the relative change of `close` from `base`; null unless `base` is positive."""
    # Spark evaluates a window function once per reference, so store it in a temporary column.
    change = expr("IF(_base > 0, (close - _base) / _base, NULL)")
    return bars.withColumn("_base", base).withColumn(output_col, change).drop("_base")


def daily_return(bars: DataFrame) -> DataFrame:
    """Add `daily_return`: the relative change of `close` from the previous bar."""
    return _with_relative_change(
        bars, "daily_return", lag("close").over(history_window())
    )


def drawdown(bars: DataFrame) -> DataFrame:
    """Add `drawdown_from_high`: the relative change of `close` from its running maximum.

    For a partial history, the optional `earlier_peak` column supplies the peak of the omitted bars.
    """
    peak = F.max("close").over(
        history_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if "earlier_peak" in bars.columns:
        peak = greatest(peak, "earlier_peak")
    return _with_relative_change(bars, "drawdown_from_high", peak)


def moving_averages(bars: DataFrame, *window_sizes: int) -> DataFrame:
    """Add `ma_<n>` for each window size: the mean `close` of the last n bars."""
    return bars.withColumns(
        {f"ma_{n}": avg("close").over(_trailing_window(n)) for n in window_sizes}
    )


def volatility(
    bars: DataFrame, n: int = LONG_ROWS, periods_per_year: int = SESSIONS_PER_YEAR
) -> DataFrame:
    """Add `volatility_<n>d`: the annualised sample standard deviation of the last n returns."""
    stddev = stddev_samp("daily_return").over(_trailing_window(n))
    return bars.withColumn(f"volatility_{n}d", stddev * math.sqrt(periods_per_year))


def volume_zscore(bars: DataFrame, n: int = LONG_ROWS) -> DataFrame:
    """Add `volume_zscore_<n>d`: the rolling sample z-score of volume; null if volume is constant."""
    rolling_stats = {
        "_mean": avg("volume").over(_trailing_window(n)),
        "_deviation": stddev_samp("volume").over(_trailing_window(n)),
    }
    zscore = expr("IF(_deviation > 0, (volume - _mean) / _deviation, NULL)")
    return (
        bars.withColumns(rolling_stats)
        .withColumn(f"volume_zscore_{n}d", zscore)
        .drop(*rolling_stats)
    )


def direction(value: Column, baseline: Column) -> Column:
    """Classify `value` as 'up', 'down' or 'flat' against `baseline`; 'flat' if either is null."""
    return when(value > baseline, "up").when(value < baseline, "down").otherwise("flat")


def trend(
    bars: DataFrame, short_rows: int = SHORT_ROWS, long_rows: int = LONG_ROWS
) -> DataFrame:
    """Add both moving averages and `trend`, which compares the short average to the long one."""
    trend_direction = direction(col(f"ma_{short_rows}"), col(f"ma_{long_rows}"))
    return moving_averages(bars, short_rows, long_rows).withColumn(
        "trend", trend_direction
    )


def is_in_latest_n(n: int) -> Column:
    """Return a condition that is true for each ticker's latest `n` bars."""
    return lead("bar_date", n).over(history_window()).isNull()


def with_features(bars: DataFrame, output_filter: Column | None = None) -> DataFrame:
    """Add all seven features. Spark computes only those that are used downstream.

    `output_filter` must select a suffix of each history: once true for a bar, it must be true for
    all later bars. Values match a full-history computation, but the expensive rolling windows run
    only over the selected bars and their lookback rows.
    """
    df = drawdown(daily_return(bars))
    if output_filter is None:
        return volume_zscore(volatility(trend(df)))
    is_window_input = lead("_wanted", LONG_ROWS - 1, True).over(history_window())
    df = (
        df.withColumn("_wanted", output_filter)
        .withColumn("_needed", is_window_input)
        .filter("_needed")
    )
    return (
        volume_zscore(volatility(trend(df)))
        .filter("_wanted")
        .drop("_wanted", "_needed")
    )


def changed_histories(bars: DataFrame, changed_bars: DataFrame) -> DataFrame:
    """Return all bars of the tickers in `changed_bars`, with an `is_affected` flag.

    A change affects the features of its own bar and of every later bar of its ticker.
    """
    is_affected = "bar_date >= changed_from AS is_affected"
    return bars.join(_earliest_change_dates(changed_bars), "ticker").selectExpr(
        *bars.columns, is_affected
    )


def _earliest_change_dates(changed_bars: DataFrame) -> DataFrame:
    return changed_bars.groupBy("ticker").agg(F.min("bar_date").alias("changed_from"))


def month_summaries(bars: DataFrame) -> DataFrame:
    """Compute the bar count (`bars`) and highest close (`peak`) per `ticker` and `month`."""
    by_month = bars.groupBy("ticker", trunc("bar_date", "month").alias("month"))
    return by_month.agg(count("*").alias("bars"), F.max("close").alias("peak"))


def months_to_read(summaries: DataFrame, changed_bars: DataFrame) -> DataFrame:
    """Return the months covering each changed ticker's affected bars plus a 20-bar lookback.

    Each row includes the ticker's earliest change date (`changed_from`) and the highest close in
    the skipped months (`earlier_peak`).
    """
    ticker_window = Window.partitionBy("ticker")
    later_months_window = ticker_window.orderBy(desc("month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    unchanged_count = expr("IF(month < trunc(changed_from, 'month'), bars, 0)")
    return (
        summaries.join(_earliest_change_dates(changed_bars).dropna(), "ticker")
        .withColumn(
            "is_read",
            coalesce(F.sum(unchanged_count).over(later_months_window), lit(0))
            < LONG_ROWS,
        )
        .withColumn(
            "earlier_peak", F.max(expr("IF(is_read, NULL, peak)")).over(ticker_window)
        )
        .filter("is_read")
        .select("ticker", "month", "changed_from", "earlier_peak")
    )


def ticker_metrics(bars: DataFrame, latest_n: int | None = None) -> DataFrame:
    """Compute features for every bar, or only for each ticker's `latest_n` bars.

    Ratios are expressed as fractions, and values are not rounded.
    """
    output_filter = None if latest_n is None else is_in_latest_n(latest_n)
    return with_features(bars, output_filter).select(*RUN_METRICS.columns)


def latest_rows(rows: DataFrame, n: int) -> DataFrame:
    """Return each ticker's latest `n` rows; `rank` is 1 for the most recent."""
    rank = row_number().over(Window.partitionBy("ticker").orderBy(desc("bar_date")))
    return rows.withColumn("rank", rank).filter(col("rank") <= n)


def with_percent(rows: DataFrame, *columns: str) -> DataFrame:
    """Add `<column>_pct` for each fraction column: a percentage rounded to two decimal places."""
    return rows.withColumns({f"{name}_pct": percent(col(name)) for name in columns})


def ticker_snapshot(
    rows: DataFrame, *columns: str, days: int = SPARKLINE_ROWS
) -> DataFrame:
    """Return `columns` from each ticker's latest row, and the closes of its latest `days` rows.

    `closes` is ordered oldest first and excludes nulls, and `points` is its length. `direction`
    compares the last close to the first, or is 'insufficient' with fewer than two points.
    """
    point = when(isnotnull("close"), struct("bar_date", "close"))
    snapshot = (
        latest_rows(rows, days)
        .groupBy("ticker")
        .agg(
            *(min_by(name, "rank").alias(name) for name in columns),
            sort_array(collect_list(point))["close"].alias("closes"),
        )
    )
    point_count = size("closes")
    price_direction = direction(try_element_at("closes", lit(-1)), get("closes", 0))
    return snapshot.withColumns(
        {
            "points": point_count,
            "direction": when(point_count < 2, "insufficient").otherwise(
                price_direction
            ),
        }
    )


def close_series(bars: DataFrame, days: int = SPARKLINE_ROWS) -> DataFrame:
    """Return each ticker's recent closes as an array, with their direction, for sparklines."""
    return ticker_snapshot(bars, days=days)


def metrics_digest(
    metrics: DataFrame, limit: int = 15, rounded: bool = True
) -> DataFrame:
    """Return the latest metric rows across all tickers for the end-of-run summary."""
    latest_metrics = top_n(metrics, [], [desc("bar_date"), "ticker"], limit)
    if not rounded:
        return latest_metrics
    return latest_metrics.select(
        "rank",
        "ticker",
        "bar_date",
        round_decimal(col("close"), 2).alias("close"),
        percent(col("daily_return")).alias("pct"),
        round_decimal(col("ma_5"), 2).alias("ma_5"),
        round_decimal(col("ma_20"), 2).alias("ma_20"),
        percent(col("volatility_20d"), 1).alias("vol_pct"),
        "trend",
    )


def trend_crossovers(metrics: DataFrame) -> DataFrame:
    """Return trend reversal dates and the number of sessions each new trend lasted.

    Flat days neither start nor end a trend, and a ticker's first trend is not a reversal.
    """
    preceding_window = history_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trend_history = metrics.withColumns(
        {
            "trend_before": last(expr("nullif(trend, 'flat')"), True).over(
                preceding_window
            ),
            "session": row_number().over(history_window()),
            "sessions": count("*").over(full_window),
        }
    )
    next_crossover_session = coalesce(
        lead("session").over(history_window()), col("sessions") + 1
    )
    return trend_history.filter("trend != 'flat' AND trend != trend_before").select(
        "ticker",
        "bar_date",
        "trend",
        "close",
        (next_crossover_session - col("session")).alias("sessions_held"),
        lead("bar_date").over(history_window()).alias("next_crossover"),
    )
