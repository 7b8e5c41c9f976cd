"""Queries that parse and ingest raw provider responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import ingest
from tickerloom.plans import refresh
from tickerloom.queries.context import (
    AS_OF,
    build_refresh_settings,
    create_scratch_store,
)
from tickerloom.schemas import NEWS_RESPONSES, PRICE_RESPONSES
from tickerloom.sources import responses
from tickerloom.sources.inputs import Inputs


def parse_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse price responses into one typed row per bar, without deduplicating."""
    return responses.parse_bars(Inputs(spark, data_dir).read(PRICE_RESPONSES))


def parse_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse news responses into one typed row per article, without deduplicating."""
    return responses.parse_news(Inputs(spark, data_dir).read(NEWS_RESPONSES))


def parse_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous close from each quote lookup, or null if the lookup failed."""
    return responses.parse_quotes(Inputs(spark, data_dir).read(PRICE_RESPONSES))


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten paginated archive responses into items, following each cursor as far as possible."""
    return responses.flatten_pages(Inputs(spark, data_dir).read(NEWS_RESPONSES))


def latest_news(spark: SparkSession, data_dir: str, per_ticker: int = 10) -> DataFrame:
    """Return the latest articles received for each ticker."""
    records = responses.extract_article_records(
        Inputs(spark, data_dir).read_spread(NEWS_RESPONSES)
    )
    latest_articles = ingest.latest_news(
        responses.filter_valid_records(records), per_ticker
    )
    return latest_articles.select("ticker", "rank", "id", "title", "published_utc")


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid responses and elements with the failure reason, so they can be refetched."""
    inputs = Inputs(spark, data_dir)
    prices = inputs.read_spread(PRICE_RESPONSES)
    news = inputs.read_spread(NEWS_RESPONSES)
    return refresh.quarantine_responses(
        create_scratch_store(inputs), prices, news
    ).drop("raw")


def ingest_bars(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Write one bar per ticker and day in the lookback window."""
    inputs = Inputs(spark, data_dir)
    prices = inputs.read_spread(PRICE_RESPONSES)
    return refresh.load_bars(
        create_scratch_store(inputs), prices, build_refresh_settings(spark, as_of)
    )


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per article, with its publication date and raw JSON."""
    inputs = Inputs(spark, data_dir)
    return refresh.load_news(
        create_scratch_store(inputs), inputs.read_spread(NEWS_RESPONSES)
    )
