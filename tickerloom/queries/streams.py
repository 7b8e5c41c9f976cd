"""Streaming jobs that process all available input files and then stop."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.encoders import get_configured_encoder
from tickerloom.plans.user_state import with_request_ids
from tickerloom.queries.context import AS_OF, CAPPED_CHUNKING, create_scratch_store
from tickerloom.queries.landing import parse_quotes
from tickerloom.schemas import (
    ARTICLES,
    CHUNKS,
    METRICS,
    NEWS_RESPONSES,
    NOTES,
    PRICE_BARS,
    PRICE_RESPONSES,
    SIGNALS,
    USER_REQUESTS,
    VISITS,
    WATCHLIST,
)
from tickerloom.settings import LOOKBACK_DAYS
from tickerloom.sources.inputs import Inputs
from tickerloom.streaming import news, prices, requests, signals


def stream_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars from the price stream and return the resulting table."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, PRICE_BARS)
    prices.stream_bars_upsert(store, inputs.stream(PRICE_RESPONSES)).awaitTermination()
    return store.table(PRICE_BARS).read()


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the price stream and return metrics computed over the full history."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, PRICE_BARS)
    prices.stream_metrics(store, inputs.stream(PRICE_RESPONSES)).awaitTermination()
    return store.table(METRICS).read().drop(METRICS.stamp)


def stream_move_alerts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Process the price stream and return the price move alerts that remain active."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, WATCHLIST, VISITS)
    responses = inputs.stream(PRICE_RESPONSES)
    prices.stream_move_alerts(
        store, responses, dates=_get_lookback_range(as_of)
    ).awaitTermination()
    return store.table(prices.MOVE_ALERTS).read()


def stream_signals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Process the price and news streams and return the resulting signals."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    streams = inputs.stream(PRICE_RESPONSES), inputs.stream(NEWS_RESPONSES)
    signals.stream_signals(
        store, *streams, dates=_get_lookback_range(as_of)
    ).awaitTermination()
    return store.table(SIGNALS).read().drop(SIGNALS.stamp)


def stream_news_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert articles from the news stream and return the resulting table."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, ARTICLES)
    news.stream_news_upsert(store, inputs.stream(NEWS_RESPONSES)).awaitTermination()
    return store.table(ARTICLES).read()


def stream_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk and embed the news stream into an initially empty table and return the chunks."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    responses = inputs.stream(NEWS_RESPONSES)
    encoder = get_configured_encoder(spark)
    news.stream_search_index(
        store, responses, CAPPED_CHUNKING, encoder
    ).awaitTermination()
    return (
        store.table(CHUNKS)
        .read()
        .withColumnRenamed("id", "chunk_id")
        .drop(CHUNKS.stamp)
    )


def stream_news_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct articles and total deliveries per ticker and day in the news stream."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    news.stream_news_counts(store, inputs.stream(NEWS_RESPONSES)).awaitTermination()
    return store.table(news.NEWS_COUNTS).read()


def stream_watchlist_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the user request stream to the watchlist and return its final state."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, WATCHLIST)
    load_quotes = partial(parse_quotes, spark, data_dir)
    requests.stream_watchlist_state(
        store, inputs.stream(USER_REQUESTS), load_quotes
    ).awaitTermination()
    return store.table(WATCHLIST).read()


def stream_append_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append notes from the user request stream and return them with their request IDs."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, NOTES)
    requests.stream_append_notes(store, inputs.stream(USER_REQUESTS)).awaitTermination()
    notes = store.table(with_request_ids(NOTES)).read()
    return notes.filter("request_id IS NOT NULL").select("request_id", *NOTES.columns)


def _get_lookback_range(as_of: date) -> prices.DateRange:
    return as_of - timedelta(LOOKBACK_DAYS), as_of
