"""Parse JSON responses from the price and news providers into typed rows.

A malformed element or body does not affect other elements or responses. The `extract_*_records`
functions keep both as rows with a `reason`, so one pass yields both valid and invalid records.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    desc,
    expr,
    forall,
    from_json,
    get,
    lit,
    posexplode,
    size,
    struct,
    timestamp_millis,
    transform,
    when,
)

from tickerloom.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    STRICT_JSON_OPTIONS,
    json_items,
    json_object,
    json_records,
    keep_if,
)
from tickerloom.functions.text import null_to_empty
from tickerloom.functions.times import parse_instant, utc_date
from tickerloom.operators.ranking import first_per_key, with_running_aggregates

# Schemas for a single element of the `results` array.
BAR_SCHEMA = (
    "struct<t: bigint, o: double, h: double, l: double, c: double, v: double, vw: double,"
    f" {CORRUPT_RECORD_COLUMN}: string>"
)
ARTICLE_SCHEMA = (
    "struct<id: string, title: string, description: string, author: string, article_url: string,"
    " publisher: struct<name: string>, keywords: array<string>, published_utc: string,"
    " insights: array<struct<sentiment: string, sentiment_reasoning: string>>>"
)
QUOTE_SCHEMA = "struct<c: double>"

# The last millisecond of the year 9999.
MAX_EPOCH_MILLIS = 253_402_300_799_999

# Response-level error reasons, reported with position -1.
RESPONSE_ERRORS = ("empty_body", "bad_json", "no_results")

RecordValidator = Callable[[Column], Column]


def extract_bar_records(
    responses: DataFrame, missing_as_zero: bool = True
) -> DataFrame:
    """Explode `bars` responses into one row per element, with `reason` and `raw` if invalid."""

    def get_numeric_field(field: str) -> Column:
        value = col(f"record.{field}")
        return coalesce(value, lit(0.0)) if missing_as_zero else value

    epoch_millis = when(col("reason").isNull(), col("record.t"))
    return _explode_elements(
        responses.filter("endpoint = 'bars'"), _parse_bar_elements()
    ).select(
        "response_id",
        "position",
        "fetched_at",
        "ticker",
        utc_date(timestamp_millis(epoch_millis)).alias("bar_date"),
        get_numeric_field("o").alias("open"),
        get_numeric_field("h").alias("high"),
        get_numeric_field("l").alias("low"),
        get_numeric_field("c").alias("close"),
        get_numeric_field("v").try_cast("bigint").alias("volume"),
        get_numeric_field("vw").alias("vwap"),
        "reason",
        "raw",
    )


def extract_article_records(responses: DataFrame) -> DataFrame:
    """Explode `news` responses into one row per element, with `reason` and `raw` if invalid."""
    insight = get("record.insights", 0)
    return _explode_elements(
        responses.filter("endpoint = 'news'"), _parse_article_elements()
    ).select(
        "response_id",
        "position",
        "fetched_at",
        "record.id",
        "ticker",
        null_to_empty("record.title").alias("title"),
        "record.description",
        "record.author",
        "record.article_url",
        col("record.publisher.name").alias("publisher_name"),
        coalesce("record.keywords", array()).alias("keywords"),
        insight["sentiment"].alias("sentiment"),
        insight["sentiment_reasoning"].alias("sentiment_reasoning"),
        parse_instant(col("record.published_utc")).alias("published_utc"),
        col("raw").alias("payload"),
        "reason",
        when(col("reason").isNotNull(), col("raw")).alias("raw"),
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records, without the `reason` and `raw` columns."""
    return records.filter("reason IS NULL").drop("reason", "raw")


def unusable(bars: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the distinct invalid bar and article records with their error reason and raw text."""

    def select_invalid(records: DataFrame, endpoint: str) -> DataFrame:
        return records.filter("reason IS NOT NULL").select(
            lit(endpoint).alias("endpoint"),
            "response_id",
            "position",
            "ticker",
            "reason",
            "raw",
        )

    return (
        select_invalid(bars, "bars")
        .unionByName(select_invalid(articles, "news"))
        .distinct()
    )


def parse_bars(responses: DataFrame, missing_as_zero: bool = True) -> DataFrame:
    """Deduplicate responses and return all valid bars."""
    return filter_valid_records(
        extract_bar_records(_deduplicate_responses(responses, "bars"), missing_as_zero)
    )


def parse_news(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and return all articles, including those without an id."""
    records = extract_article_records(_deduplicate_responses(responses, "news"))
    return records.filter("reason IS NULL OR reason = 'no_id'").drop("reason", "raw")


def parse_quotes(responses: DataFrame) -> DataFrame:
    """Extract the previous close from each `quote` response. Failed lookups have a null price."""
    first_result = get(json_records(col("body"), "results"), 0)
    close = from_json(
        keep_if(first_result, _is_object), QUOTE_SCHEMA, STRICT_JSON_OPTIONS
    )["c"]
    quotes = responses.filter("endpoint = 'quote'").select(
        "response_id",
        col("ticker").alias("symbol"),
        "fetched_at",
        close.try_cast("decimal(12,2)").alias("price"),
    )
    return quotes.dropDuplicates(["response_id"])


def flatten_pages(responses: DataFrame) -> DataFrame:
    """Flatten cursor-paginated `archive` responses, numbering each fetch's items in page order.

    A fetch is read from page 0 until a page is missing, is malformed or has no `next_cursor`. So
    page p is included if and only if it parses and all p earlier pages have a next cursor.
    """
    fetch_key = ["ticker", "fetched_at"]
    archive_responses = responses.filter("endpoint = 'archive' AND page >= 0")
    pages = first_per_key(
        archive_responses, [*fetch_key, "page"], [desc("response_id")]
    ).select(
        *fetch_key,
        "page",
        json_items(col("body"), "items").alias("items"),
        json_object(col("body"), "next_cursor: string")["next_cursor"].alias("cursor"),
    )
    has_next_cursor = (null_to_empty("cursor") != "").cast("bigint")
    item_count = coalesce(array_size("items"), lit(0)).cast("bigint")
    running_totals = with_running_aggregates(
        pages,
        fetch_key,
        ["page"],
        F.sum,
        {"links": has_next_cursor, "items_so_far": item_count},
    )
    reachable_pages = running_totals.filter(
        col("links") - has_next_cursor == col("page")
    )
    items = reachable_pages.withColumn(
        "items_before", col("items_so_far") - item_count
    ).select(
        *fetch_key,
        "page",
        "items_before",
        posexplode("items").alias("position", "item"),
    )
    item_id = when(
        _is_object(col("item")),
        from_json("item", "id string", STRICT_JSON_OPTIONS)["id"],
    )
    return items.select(
        *fetch_key,
        expr("items_before + position + 1").alias("item_number"),
        "page",
        "position",
        item_id.alias("item_id"),
        "item",
    )


def _deduplicate_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.filter(col("endpoint") == endpoint).dropDuplicates(["response_id"])


def _is_object(raw: Column) -> Column:
    return raw.startswith("{")


def _bar_error_reason(bar: Column) -> Column:
    return (
        when(bar.isNull(), "not_object")
        .when(bar["t"].isNull() | ~bar["t"].between(0, MAX_EPOCH_MILLIS), "bad_time")
        .when(bar[CORRUPT_RECORD_COLUMN].isNotNull(), "bad_number")
    )


def _article_error_reason(article: Column) -> Column:
    return when(article.isNull(), "not_object").when(article["id"].isNull(), "no_id")


def _response_error_reason(body: Column) -> Column:
    return (
        when(null_to_empty(body) == "", "empty_body")
        .when(json_object(body, "results: string").isNull(), "bad_json")
        .otherwise("no_results")
    )


def _build_element(record: Column, raw: Column, reason: Column) -> Column:
    return struct(record.alias("record"), raw.alias("raw"), reason.alias("reason"))


def _parse_elements_individually(schema: str, validator: RecordValidator) -> Column:
    def parse(raw: Column) -> Column:
        record = when(_is_object(raw), from_json(raw, schema, STRICT_JSON_OPTIONS))
        return struct(record.alias("record"), raw.alias("raw"))

    parsed = transform(json_records(col("body"), "results"), parse)
    return transform(
        parsed, lambda p: _build_element(p["record"], p["raw"], validator(p["record"]))
    )


def _elements_or_error(elements: Column, schema: str) -> Column:
    """Return the elements, or a single response-level error element if there are none."""
    body = col("body")
    error_element = _build_element(
        lit(None).cast(schema), body, _response_error_reason(body)
    )
    return coalesce(keep_if(elements, lambda arr: size(arr) > 0), array(error_element))


@cache
def _parse_bar_elements() -> Column:
    """Parse fully valid bodies (the common case) in one pass, and the rest element by element."""
    parsed_bars = json_object(col("body"), f"results: array<{BAR_SCHEMA}>")["results"]
    valid_bars = keep_if(
        parsed_bars,
        lambda bars: forall(bars, lambda bar: _bar_error_reason(bar).isNull()),
    )
    null_string = lit(None).cast("string")
    elements = coalesce(
        transform(
            valid_bars, lambda bar: _build_element(bar, null_string, null_string)
        ),
        _parse_elements_individually(BAR_SCHEMA, _bar_error_reason),
    )
    return _elements_or_error(elements, BAR_SCHEMA)


@cache
def _parse_article_elements() -> Column:
    return _elements_or_error(
        _parse_elements_individually(ARTICLE_SCHEMA, _article_error_reason),
        ARTICLE_SCHEMA,
    )


def _explode_elements(responses: DataFrame, elements: Column) -> DataFrame:
    """Explode responses into one row per element.

    All parsing happens inside the generator. In a projection above it, Spark would duplicate the
    parsing expression in every pushed-down filter.
    """
    exploded = responses.select(
        "response_id",
        "fetched_at",
        "ticker",
        posexplode(elements).alias("index", "element"),
    )
    position = when(col("element.reason").isin(*RESPONSE_ERRORS), -1).otherwise(
        col("index")
    )
    return exploded.select(
        "response_id", position.alias("position"), "fetched_at", "ticker", "element.*"
    )
