"""Queries over stored articles: price signals, sentiment and ticker co-mentions."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.functions.times import instant
from tickerloom.operators import (
    coverage,
    event_study,
    ingest,
    lookups,
    mentions,
    sentiment,
    signals,
)
from tickerloom.operators.features import with_percent
from tickerloom.operators.joins import semi_join_keys
from tickerloom.plans.colocation import colocate
from tickerloom.queries.context import read_metrics, read_signals, create_scratch_store
from tickerloom.schemas import ARTICLES, PRICE_BARS, USER_REQUESTS
from tickerloom.scratch import materialize
from tickerloom.sources.inputs import Inputs

log = logging.getLogger(__name__)

NEWS_SINCE = datetime(2025, 6, 1, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read(ARTICLES)


def news_since(
    spark: SparkSession, data_dir: str, since: datetime = NEWS_SINCE
) -> DataFrame:
    """Return articles published at or after `since`, for incremental consumers."""
    recent = ingest.news_since(_articles(spark, data_dir), since)
    return recent.select(
        "id", "ticker", "title", "publisher_name", "sentiment", "published_utc"
    )


def news_price_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each article to its ticker's return and signal strength on the publication date."""
    return signals.news_price_signals(
        _articles(spark, data_dir), read_metrics(spark, data_dir)
    )


def colocated_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket bars and headlines by ticker, then compute signals without another shuffle."""
    store = create_scratch_store(
        Inputs(spark, data_dir), PRICE_BARS, ARTICLES, in_catalog=True
    )
    return colocate(store).signals()


def top_signals(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the non-routine signals with the largest absolute returns across all tickers."""
    candidates = read_signals(spark, data_dir)
    # Ranking only needs returns, so compute the expensive volume windows for the top tickers only.
    top_tickers = materialize(signals.top_signals(candidates, limit).select("ticker"))
    ranked = signals.top_signals(semi_join_keys(candidates, top_tickers), limit)
    return with_percent(ranked, "daily_return").select("rank", *signals.DISPLAY_COLUMNS)


def ticker_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongest signals for each single-ticker or market-wide request."""
    requests = Inputs(spark, data_dir).read(USER_REQUESTS)
    return lookups.ticker_signals(requests, read_signals(spark, data_dir))


def signal_board(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Rank signals market-wide and per ticker, flagging repeats of the same price move."""
    rankings = signals.signal_lists(read_signals(spark, data_dir), limit)
    return signals.flag_repeats(rankings).select(
        "scope",
        "article_id",
        "rank",
        "ticker",
        "bar_date",
        "title",
        "daily_return",
        "signal_strength",
        "is_repeat",
        "direction",
    )


def sentiment_disconnects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strong price moves that contradict the same day's net news sentiment."""
    metrics = read_metrics(spark, data_dir)
    return coverage.sentiment_disconnects(metrics, _articles(spark, data_dir))


def unmatched_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify articles with no same-day bar (e.g. weekend news) by the next session's return."""
    return coverage.unmatched_news(
        _articles(spark, data_dir), read_metrics(spark, data_dir)
    )


def sentiment_move_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate same-day price moves by publisher and article sentiment."""
    metrics = read_metrics(spark, data_dir)
    return coverage.sentiment_move_summary(_articles(spark, data_dir), metrics)


def mention_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a signal for each ticker mentioned in each article."""
    return mentions.mention_signals(
        _articles(spark, data_dir), read_metrics(spark, data_dir)
    )


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into connected components based on repeated co-mentions in articles."""
    return mentions.peer_groups(_articles(spark, data_dir))


def news_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-adjusted returns around news days, by sentiment and signal strength."""
    return event_study.news_event_study(
        _articles(spark, data_dir), read_metrics(spark, data_dir)
    )


def learn_article_sentiment(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a sentiment model on labelled articles before `cutoff` and predict on the rest."""
    articles = _articles(spark, data_dir)
    is_training = sentiment.is_labelled() & (col("published_utc") < instant(cutoff))
    model = sentiment.train_sentiment(articles.filter(is_training))
    held_out = sentiment.predict_sentiment(
        model, articles.filter(~is_training.eqNullSafe(True))
    )
    predictions = materialize(
        held_out.select("id", "sentiment", "predicted", "confidence")
    )
    evaluation = sentiment.measure_accuracy(predictions)
    log.info(
        "sentiment accuracy on %d held-out articles: %s, against %s for the commonest label",
        evaluation.articles,
        evaluation.accuracy,
        evaluation.baseline,
    )
    return predictions
