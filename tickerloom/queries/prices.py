"""Queries that compute metrics from the stored price history."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import coverage, features, ingest, lookups, signals
from tickerloom.plans.reporting import report_rejections
from tickerloom.plans.together import run_concurrently
from tickerloom.queries.context import AS_OF, read_metrics, create_scratch_store
from tickerloom.schemas import ARTICLES, PRICE_BARS, USER_REQUESTS
from tickerloom.sources.inputs import Inputs


def ticker_metrics(
    spark: SparkSession, data_dir: str, newest: int | None = None
) -> DataFrame:
    """Compute per-bar return, moving averages, volatility, volume z-score, drawdown and trend."""
    return features.ticker_metrics(Inputs(spark, data_dir).read(PRICE_BARS), newest)


def lookback_bars(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the stored bars in the lookback window that a refresh on `as_of` refetches."""
    return ingest.lookback_bars(Inputs(spark, data_dir).read(PRICE_BARS), as_of)


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest metrics with percentage columns, for market screening."""
    metrics = read_metrics(spark, data_dir, newest=1)
    latest = metrics.withColumn("_is_newest", features.is_in_latest_n(1)).filter(
        "_is_newest"
    )
    ratio_columns = ("daily_return", "volatility_20d", "drawdown_from_high")
    return features.with_percent(latest.select(*metrics.columns), *ratio_columns)


def grade_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each daily price move as strong, material or routine."""
    moves = read_metrics(spark, data_dir).select("ticker", "bar_date", "daily_return")
    return signals.grade_moves(moves)


def metrics_digest(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the latest metric rows across all tickers, rounded for display."""
    return features.metrics_digest(read_metrics(spark, data_dir, newest=limit), limit)


def close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's last 20 closing prices and their direction, for sparklines."""
    return features.close_series(Inputs(spark, data_dir).read(PRICE_BARS))


def trend_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend reversals with the new trend's duration and the same-day article count."""
    crossovers = features.trend_crossovers(read_metrics(spark, data_dir))
    return coverage.with_article_count(
        crossovers, Inputs(spark, data_dir).read(ARTICLES)
    )


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of absolute returns, for calibrating the move threshold."""
    return signals.move_quantiles(read_metrics(spark, data_dir))


def recent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent metrics for the ticker in each metrics request."""
    requests = Inputs(spark, data_dir).read(USER_REQUESTS)
    return lookups.recent_metrics(requests, partial(read_metrics, spark, data_dir))


def compare_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process ticker comparison requests and report those with no tickers as rejected."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.read(USER_REQUESTS)
    store = create_scratch_store(inputs)
    empty_requests = lookups.empty_comparisons(requests)
    comparisons, _ = run_concurrently(
        spark,
        [
            lambda: lookups.compare_tickers(
                requests, partial(read_metrics, spark, data_dir)
            ),
            lambda: report_rejections(store, "compare", empty_requests),
        ],
    )
    return comparisons
