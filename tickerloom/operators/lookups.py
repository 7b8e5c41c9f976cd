"""Batch processing of logged read requests in a single pass.

Each lookup filters the log to its request type and deduplicates it. Results are computed once per
distinct query and fanned out to the matching requests with a salted join, so a popular ticker or a
busy account is neither ranked twice nor processed by a single task.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    min_by,
    row_number,
    size,
    when,
)

from tickerloom.functions.text import clean_symbol, null_to_empty, symbol_list
from tickerloom.operators.features import latest_rows, with_percent
from tickerloom.operators.joins import HOT_KEY_ROWS, semi_join_keys, salted_join
from tickerloom.operators.ranking import top_n
from tickerloom.operators.signals import LIST_KEY, DISPLAY_COLUMNS, signal_lists
from tickerloom.operators.symbols import split_symbols
from tickerloom.schemas import RUN_METRICS
from tickerloom.scratch import materialize

# Default row limits for requests that do not specify one, as (web, all other surfaces).
DEFAULT_DEPTHS = {
    "get_metrics": (60, 30),
    "get_signals": (15, 10),
    "get_notes": (50, 20),
    "compare": (30, 30),
}

# Estimated number of result rows per request.
_TYPICAL_DEPTH = 20

# A metrics DataFrame, or a function of (n, tickers) returning at least their latest n rows each.
Metrics = DataFrame | Callable[[int, DataFrame], DataFrame]


def recent_metrics(requests: DataFrame, metrics: Metrics) -> DataFrame:
    """Return the ticker's latest rows for each `get_metrics` request, with percentage columns."""
    metric_requests = materialize(
        _prepare_requests(requests, "get_metrics").withColumnRenamed("symbol", "ticker")
    )
    fraction_columns = ("daily_return", "volatility_20d", "drawdown_from_high")
    results = _latest_requested_metrics(metric_requests, metrics)
    return _join_results_to_requests(
        metric_requests, with_percent(results, *fraction_columns), ["ticker"]
    ).select(
        "request_id",
        "rank",
        *RUN_METRICS.columns,
        *(f"{name}_pct" for name in fraction_columns),
    )


def period_summary(ranked_metrics: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each group of a ticker's latest metric rows, as ranked by `latest_rows`.

    `period_return` is the simple sum of the daily returns and is not compounded.
    """
    return ranked_metrics.groupBy(*keys).agg(
        min_by("close", "rank").alias("latest_close"),
        min_by("trend", "rank").alias("trend"),
        min_by("volatility_20d", "rank").alias("volatility_20d"),
        F.sum("daily_return").alias("period_return"),
        count("*").alias("trading_days"),
    )


def compare_tickers(requests: DataFrame, metrics: Metrics) -> DataFrame:
    """Summarise the tickers in each `compare` request, ranked by descending period return."""
    compare_requests = materialize(
        split_symbols(_prepare_requests(requests, "compare"), "symbol")
    )
    period_metrics = _latest_requested_metrics(compare_requests, metrics)
    results = with_percent(
        period_summary(period_metrics, "ticker", "depth"), "volatility_20d"
    )
    rank_window = Window.partitionBy("request_id").orderBy(
        desc("period_return"), "ticker"
    )
    return _join_results_to_requests(compare_requests, results, ["ticker"]).select(
        "request_id",
        "ticker",
        row_number().over(rank_window).alias("rank"),
        "latest_close",
        "trend",
        "volatility_20d",
        "volatility_20d_pct",
        "period_return",
        "trading_days",
    )


def empty_comparisons(requests: DataFrame) -> DataFrame:
    """Return the `compare` requests that list no tickers, with `reason` set to 'no_tickers'."""
    is_empty = size(symbol_list(null_to_empty("symbol"))) == 0
    empty_requests = requests.filter("request_type = 'compare'").filter(is_empty)
    return empty_requests.withColumn("reason", lit("no_tickers"))


def ticker_signals(requests: DataFrame, signals: DataFrame) -> DataFrame:
    """Return the strongest signals per `get_signals` request, market-wide if it has no ticker."""
    signal_requests = materialize(
        _prepare_requests(requests, "get_signals").selectExpr(
            "request_id",
            "depth",
            "IF(symbol != '', 'ticker', 'market') AS scope",
            "coalesce(symbol, '') AS list_ticker",
        )
    )
    results = _limit_to_requested_depths(
        signal_requests, LIST_KEY, partial(signal_lists, signals)
    )
    responses = _join_results_to_requests(
        signal_requests, with_percent(results, "daily_return"), LIST_KEY
    )
    return responses.select("request_id", "rank", *DISPLAY_COLUMNS)


def list_notes(requests: DataFrame, notes: DataFrame) -> DataFrame:
    """Return the user's latest notes for each `get_notes` request, optionally filtered by ticker."""
    keys = ["email", "list_ticker"]
    note_requests = _prepare_requests(requests, "get_notes", "email")
    note_requests = materialize(
        note_requests.withColumn("list_ticker", null_to_empty("symbol")).drop("symbol")
    )
    # Each note appears in both its owner's unfiltered list ('') and their list for that ticker.
    exploded_notes = notes.withColumn(
        "list_ticker", expr("explode(array_distinct(array('', ticker)))")
    )
    rank_notes = partial(top_n, exploded_notes, keys, [desc("created_at"), "note_id"])
    return _join_results_to_requests(
        note_requests, _limit_to_requested_depths(note_requests, keys, rank_notes), keys
    ).select(
        "request_id", "rank", "note_id", "ticker", "note_text", "author", "created_at"
    )


def _prepare_requests(
    requests: DataFrame, request_type: str, *columns: str
) -> DataFrame:
    """Return distinct requests of one type with a positive row limit (`depth`), cleaning `symbol`."""
    web_default, other_default = DEFAULT_DEPTHS[request_type]
    depth = coalesce(
        "row_limit", when(col("surface") == "web", web_default).otherwise(other_default)
    )
    return (
        requests.filter(col("request_type") == request_type)
        .withColumns({"symbol": clean_symbol("symbol"), "depth": depth})
        .select("request_id", *columns, "symbol", "depth")
        .filter("depth > 0")
        .distinct()
    )


def _latest_requested_metrics(requests: DataFrame, metrics: Metrics) -> DataFrame:
    """Return the latest metric rows, computing features only for the requested tickers."""
    tickers = requests.select("ticker").distinct()

    def rank_metrics(depth: int) -> DataFrame:
        requested_metrics = (
            metrics(depth, tickers)
            if callable(metrics)
            else semi_join_keys(metrics, tickers)
        )
        return latest_rows(requested_metrics, depth)

    return _limit_to_requested_depths(requests, ["ticker"], rank_metrics)


def _limit_to_requested_depths(
    requests: DataFrame, keys: Sequence[str], rank_fn: Callable[[int], DataFrame]
) -> DataFrame:
    """Return the top `depth` rows for each distinct requested combination of `keys` and `depth`."""
    max_depth = requests.agg(F.max("depth")).first()[0] or 0
    queries = requests.select(*keys, "depth").distinct()
    if max_depth**2 <= HOT_KEY_ROWS:
        results = queries.join(rank_fn(max_depth), list(keys))
    else:
        results = salted_join(
            queries, rank_fn(max_depth), keys, "depth", fan_out=max_depth
        )
    return results.filter("rank <= depth")


def _join_results_to_requests(
    requests: DataFrame, results: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return salted_join(
        requests, results, [*keys, "depth"], "request_id", fan_out=_TYPICAL_DEPTH
    )
