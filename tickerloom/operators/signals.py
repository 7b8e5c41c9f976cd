"""Signals: headlines joined to their ticker's same-day price move, classified and ranked."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    expr,
    inline,
    lag,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
)

from tickerloom.operators.features import direction
from tickerloom.operators.ingest import with_publication_date
from tickerloom.operators.ranking import top_n
from tickerloom.schemas import RUN_SIGNALS
from tickerloom.settings import MOVE_THRESHOLD

# Signal strength levels, strongest first. The first two count as "notable".
STRENGTHS = ("strong", "material", "routine")

# Key columns that identify a ranked signal list.
LIST_KEY = ["scope", "list_ticker"]

# User-facing signal columns.
DISPLAY_COLUMNS = (
    "article_id",
    "ticker",
    "bar_date",
    "title",
    "sentiment",
    "daily_return",
    "daily_return_pct",
    "volume_zscore_20d",
    "signal_strength",
)


def is_notable() -> Column:
    """Return whether `signal_strength` is strong or material."""
    return col("signal_strength").isin(*STRENGTHS[:2])


def grade_moves(moves: DataFrame, threshold: float = MOVE_THRESHOLD) -> DataFrame:
    """Add `abs_return` and `signal_strength`.

    A move is material if its unrounded absolute return is at least `threshold`, and strong if it
    is at least twice that. Smaller and null returns are routine.
    """
    abs_return = F.abs("daily_return")
    strength = (
        when(abs_return >= 2 * threshold, "strong")
        .when(abs_return >= threshold, "material")
        .otherwise("routine")
    )
    return moves.withColumns({"abs_return": abs_return, "signal_strength": strength})


def with_same_day_move(
    articles: DataFrame, metrics: DataFrame, threshold: float = MOVE_THRESHOLD
) -> DataFrame:
    """Join each article to its ticker's price move on the UTC publication date and classify it.

    Articles with no bar on that date are dropped. The join key is ticker and date, which spreads
    a heavily covered ticker across many tasks and limits skew.
    """
    moves = metrics.select("ticker", "bar_date", "daily_return", "volume_zscore_20d")
    dated_articles = with_publication_date(articles).withColumnRenamed(
        "id", "article_id"
    )
    return grade_moves(dated_articles.join(moves, ["ticker", "bar_date"]), threshold)


def news_price_signals(
    articles: DataFrame, metrics: DataFrame, threshold: float = MOVE_THRESHOLD
) -> DataFrame:
    """Return one signal per article published on a trading day for its ticker."""
    return with_same_day_move(articles, metrics, threshold).select(*RUN_SIGNALS.columns)


def _signal_strength_order() -> list[Column | str]:
    priority = array_position(lit(list(STRENGTHS[::-1])), col("signal_strength"))
    return [
        priority.desc(),
        desc_nulls_first("abs_return"),
        desc("bar_date"),
        "article_id",
    ]


def top_signals(signals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the strongest notable signals across all tickers."""
    return top_n(signals.filter(is_notable()), [], _signal_strength_order(), limit)


def largest_moves(signals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the signals with the largest absolute returns, regardless of strength."""
    return top_n(signals, [], [desc_nulls_last("abs_return"), "article_id"], limit)


def signal_lists(signals: DataFrame, depth: int) -> DataFrame:
    """Return the top `depth` signals of each list, ranked in a single pass.

    Scope 'ticker' has one list per ticker, covering all its signals; null returns rank first among
    routine signals. Scope 'market' has one list of all notable signals and an empty `list_ticker`.
    """
    ticker_key = struct(
        lit("ticker").alias("scope"), col("ticker").alias("list_ticker")
    )
    market_key = struct(lit("market").alias("scope"), lit("").alias("list_ticker"))
    keys = when(is_notable(), array(ticker_key, market_key)).otherwise(
        array(ticker_key)
    )
    return top_n(
        signals.select("*", inline(keys)), LIST_KEY, _signal_strength_order(), depth
    )


def flag_repeats(ranked_signals: DataFrame) -> DataFrame:
    """Flag signals with the same ticker and date as the previous signal in their ranked list.

    `direction` is set only for strong signals that are not repeats.
    """
    move_key = struct("ticker", "bar_date")
    previous_key = lag(move_key).over(Window.partitionBy(*LIST_KEY).orderBy("rank"))
    needs_direction = expr("signal_strength = 'strong' AND NOT is_repeat")
    return ranked_signals.withColumn(
        "is_repeat", move_key.eqNullSafe(previous_key)
    ).withColumn(
        "direction", when(needs_direction, direction(col("daily_return"), lit(0)))
    )


def move_quantiles(
    metrics: DataFrame, threshold: float = MOVE_THRESHOLD, accuracy: int = 2_000
) -> DataFrame:
    """Compute exact counts and approximate quantiles of market-wide absolute returns by month.

    The relative rank error of each quantile is at most 1 / `accuracy`.
    """
    quantiles = percentile_approx("abs_return", [0.5, 0.9, 0.99], accuracy)
    return (
        grade_moves(metrics.filter("daily_return IS NOT NULL"), threshold)
        .groupBy(trunc("bar_date", "month").alias("month"))
        .agg(
            count("*").alias("moves"),
            count_if(is_notable()).alias("notable"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )
