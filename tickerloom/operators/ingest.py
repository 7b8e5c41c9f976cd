"""Deduplicate ingested records to one row per bar and per article.

Deduplication uses a total ordering, so results do not depend on duplicate rows or input order.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, isnull

from tickerloom.functions.text import summary_text
from tickerloom.functions.times import instant, utc_date
from tickerloom.operators.ranking import first_per_key, top_n
from tickerloom.settings import LOOKBACK_DAYS
from tickerloom.sources.responses import (
    extract_article_records,
    extract_bar_records,
    filter_valid_records,
)


def in_lookback(as_of: date, days: int = LOOKBACK_DAYS) -> Column:
    """Test whether `bar_date` is between `as_of` minus `days` calendar days and `as_of`, inclusive."""
    return col("bar_date").between(as_of - timedelta(days), as_of)


def lookback_bars(bars: DataFrame, as_of: date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Filter bars to the lookback window."""
    return bars.filter(in_lookback(as_of, days))


def _invalid_record_keys(deliveries: DataFrame) -> list[Column]:
    """Return extra key columns unique to each invalid record, so that deduplication retains it."""
    if "reason" not in deliveries.columns:
        return []
    return [
        expr(f"IF(reason IS NULL, NULL, {name})")
        for name in ("response_id", "position")
    ]


def dedupe_bars(deliveries: DataFrame) -> DataFrame:
    """Keep the latest record per ticker and day. Rows with a null `response_id` rank last."""
    order_by = [
        isnull("response_id"),
        desc("fetched_at"),
        desc("response_id"),
        desc("position"),
    ]
    return first_per_key(
        deliveries, ["ticker", "bar_date", *_invalid_record_keys(deliveries)], order_by
    )


def dedupe_news(deliveries: DataFrame) -> DataFrame:
    """Keep the latest record per article, breaking `fetched_at` ties by ascending ticker."""
    order_by = [desc("fetched_at"), "ticker", desc("response_id"), desc("position")]
    return first_per_key(
        deliveries, ["id", *_invalid_record_keys(deliveries)], order_by
    )


def with_publication_date(articles: DataFrame) -> DataFrame:
    """Drop articles without an ID, and add `bar_date`: the UTC date of publication, if known."""
    return articles.filter("id IS NOT NULL").withColumn(
        "bar_date", utc_date("published_utc")
    )


def with_source_text(articles: DataFrame) -> DataFrame:
    """Add `source_text`, built from the title and description."""
    return articles.withColumn("source_text", summary_text("title", "description"))


def ingest_bars(
    responses: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Parse raw price responses into one bar per ticker and day within the lookback window."""
    return dedupe_bars(
        lookback_bars(filter_valid_records(extract_bar_records(responses)), as_of, days)
    )


def ingest_news(responses: DataFrame) -> DataFrame:
    """Parse raw news responses into one row per article, with its publication date."""
    return with_source_text(
        with_publication_date(
            dedupe_news(filter_valid_records(extract_article_records(responses)))
        )
    )


def latest_news(deliveries: DataFrame, per_ticker: int = 10) -> DataFrame:
    """Return the latest articles per ticker. Each is ranked under every ticker it was fetched for."""
    latest_first = [desc("fetched_at"), desc("response_id"), desc("position")]
    articles = first_per_key(
        deliveries.filter("id IS NOT NULL"), ["id", "ticker"], latest_first
    )
    return top_n(
        articles, ["ticker"], [desc_nulls_last("published_utc"), "id"], per_ticker
    )


def news_since(articles: DataFrame, since: datetime) -> DataFrame:
    """Return the articles published at or after `since`."""
    return articles.filter(col("published_utc") >= instant(since))
