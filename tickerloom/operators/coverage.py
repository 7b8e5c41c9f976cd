"""Analyses of news coverage and price moves that extend the basic same-day signal."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    sort_array,
    struct,
    when,
)

from tickerloom.operators.features import history_window
from tickerloom.operators.ingest import with_publication_date
from tickerloom.operators.signals import grade_moves, with_same_day_move
from tickerloom.scratch import materialize
from tickerloom.settings import MOVE_THRESHOLD

_TICKER_DAY_KEY = ["ticker", "bar_date"]


def daily_coverage(articles: DataFrame) -> DataFrame:
    """Count total, positive and negative articles per ticker and UTC day."""
    return (
        with_publication_date(articles)
        .groupBy(*_TICKER_DAY_KEY)
        .agg(
            count("*").alias("articles"),
            expr("count_if(sentiment = 'positive')").alias("positive"),
            expr("count_if(sentiment = 'negative')").alias("negative"),
        )
    )


def with_article_count(ticker_days: DataFrame, articles: DataFrame) -> DataFrame:
    """Add `articles`: the number of articles published for the row's ticker on its `bar_date`."""
    counts = daily_coverage(articles).select(*_TICKER_DAY_KEY, "articles")
    return ticker_days.join(counts, _TICKER_DAY_KEY, "left").fillna(0, ["articles"])


def sentiment_disconnects(
    metrics: DataFrame,
    articles: DataFrame,
    threshold: float = MOVE_THRESHOLD,
    prior_rows: int = 30,
) -> DataFrame:
    """Find strong moves against the day's sentiment, with prior return and opposing article IDs.

    Qualifying days are identified from counts alone. Article IDs are then collected only for the
    articles that appear in the result.
    """
    prior_return = F.sum("daily_return").over(
        history_window().rowsBetween(-prior_rows, -1)
    )
    moves = metrics.select(
        *_TICKER_DAY_KEY, "close", "daily_return", prior_return.alias("prior_return")
    )
    disconnects = materialize(
        grade_moves(moves, threshold)
        .filter("signal_strength = 'strong'")
        .drop("abs_return", "signal_strength")
        .join(daily_coverage(articles), _TICKER_DAY_KEY)
        .filter("IF(daily_return < 0, positive > negative, negative > positive)")
    )
    opposing_keys = disconnects.selectExpr(
        *_TICKER_DAY_KEY, "IF(daily_return < 0, 'positive', 'negative') AS sentiment"
    )
    opposing_ids = (
        with_publication_date(articles)
        .join(opposing_keys, opposing_keys.columns, "left_semi")
        .groupBy(*_TICKER_DAY_KEY)
        .agg(sort_array(collect_list("id")).alias("opposing_ids"))
    )
    return disconnects.join(opposing_ids, _TICKER_DAY_KEY)


def unmatched_news(
    articles: DataFrame, metrics: DataFrame, threshold: float = MOVE_THRESHOLD
) -> DataFrame:
    """Return articles with no same-day bar, with the reason and the next session's graded move.

    The next session is looked up once per ticker and publication day, so each window partition has
    at most two rows per day regardless of the ticker's article count.
    """
    article_dates = with_publication_date(articles).select(
        col("id").alias("article_id"), *_TICKER_DAY_KEY
    )
    news_days = (
        article_dates.select(*_TICKER_DAY_KEY)
        .dropna()
        .distinct()
        .withColumn("is_bar", lit(False))
    )
    sessions = metrics.select(
        *_TICKER_DAY_KEY, "daily_return", lit(True).alias("is_bar")
    )
    desc_window = Window.partitionBy("ticker").orderBy(desc("bar_date"), desc("is_bar"))
    lookahead_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    session = when(col("is_bar"), struct("bar_date", "daily_return"))
    next_sessions = (
        sessions.unionByName(news_days, allowMissingColumns=True)
        .select(
            *_TICKER_DAY_KEY,
            "is_bar",
            last(session, ignorenulls=True).over(lookahead_window).alias("next"),
            F.min(session["bar_date"]).over(full_window).alias("first_bar"),
        )
        .filter("NOT is_bar")
        .selectExpr(
            *_TICKER_DAY_KEY,
            "first_bar",
            "next.bar_date AS next_bar_date",
            "next.daily_return",
        )
    )
    unmatched = article_dates.join(next_sessions, _TICKER_DAY_KEY, "left").filter(
        "next_bar_date IS NULL OR next_bar_date > bar_date"
    )
    reason = (
        when(isnull("bar_date"), "no_time")
        .when(isnull("first_bar"), "no_bars")
        .when(expr("bar_date < first_bar"), "before_first_bar")
        .when(isnull("next_bar_date"), "after_last_bar")
        .otherwise("no_session")
    )
    return grade_moves(unmatched, threshold).select(
        "article_id",
        "ticker",
        reason.alias("reason"),
        "next_bar_date",
        "daily_return",
        when(isnotnull("next_bar_date"), col("signal_strength")).alias(
            "signal_strength"
        ),
    )


def sentiment_move_summary(
    articles: DataFrame, metrics: DataFrame, threshold: float = MOVE_THRESHOLD
) -> DataFrame:
    """Summarise the size and direction of same-day moves by publisher and sentiment."""
    return (
        with_same_day_move(articles, metrics, threshold)
        .groupBy("publisher_name", "sentiment")
        .agg(
            count("*").alias("signals"),
            expr("count_if(signal_strength = 'strong')").alias("strong"),
            expr("count_if(signal_strength = 'material')").alias("material"),
            expr("count_if(daily_return > 0)").alias("up_moves"),
            expr("count_if(daily_return < 0)").alias("down_moves"),
            avg("abs_return").alias("mean_abs_return"),
        )
    )
