"""DuckDB SQL equivalents of the queries in `landing`."""

from tickerloom.queries.common_sql import IN_LOOKBACK, try_parse_json, utc_date

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def _select_responses(table: str, endpoint: str) -> str:
    return f"""(
        SELECT *, {try_parse_json("body")} AS document
        FROM (SELECT DISTINCT * FROM {table} WHERE endpoint = '{endpoint}'))"""


def _unnest_results(table: str, endpoint: str) -> str:
    return f"""(
        SELECT endpoint, response_id, fetched_at, ticker, unnest(results) AS element,
               CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS position
        FROM (SELECT *, json_extract(document, '$.results[*]') AS results
              FROM {_select_responses(table, endpoint)}))"""


def _extract_number(field: str) -> str:
    return f"coalesce(TRY_CAST(element ->> '{field}' AS DOUBLE), 0)"


_HAS_BAD_NUMBER = " OR ".join(
    f"nullif(json_type(element, '{field}'), 'NULL') NOT IN {_NUMBER_TYPES}"
    for field in ("o", "h", "l", "c", "v", "vw")
)

_VALIDATED_BARS = f"""(
    SELECT *, CASE
        WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN NOT coalesce(json_type(element, 't') IN ('UBIGINT', 'BIGINT')
            AND TRY_CAST(element ->> 't' AS BIGINT) BETWEEN 0 AND 253402300799999, false)
            THEN 'bad_time'
        WHEN {_HAS_BAD_NUMBER} THEN 'bad_number' END AS reason
    FROM {_unnest_results("price_responses", "bars")})"""

PARSE_BARS = f"""
SELECT response_id, position, fetched_at, ticker,
       CAST(make_timestamp(TRY_CAST(element ->> 't' AS BIGINT) * 1000) AS DATE) AS bar_date,
       {_extract_number("o")} AS open, {_extract_number("h")} AS high, {_extract_number("l")} AS low,
       {_extract_number("c")} AS close, TRY_CAST(trunc({_extract_number("v")}) AS BIGINT) AS volume,
       {_extract_number("vw")} AS vwap
FROM {_VALIDATED_BARS} WHERE reason IS NULL"""

PARSE_NEWS = rf"""
SELECT response_id, position, fetched_at, element ->> 'id' AS id, ticker,
       coalesce(element ->> 'title', '') AS title, element ->> 'description' AS description,
       element ->> 'author' AS author, element ->> 'article_url' AS article_url,
       element ->> '$.publisher.name' AS publisher_name, element ->> '$.keywords[*]' AS keywords,
       element ->> '$.insights[0].sentiment' AS sentiment,
       element ->> '$.insights[0].sentiment_reasoning' AS sentiment_reasoning,
       TRY_CAST(CASE
           WHEN regexp_matches(published, '^[\d-]{{10}}$') THEN published || 'T00:00:00Z'
           WHEN regexp_matches(published, '^[\d-]{{10}}T[\d:.]+$') THEN published || 'Z'
           WHEN regexp_matches(published, '^[\d-]{{10}}T') THEN published
       END AS TIMESTAMPTZ) AS published_utc,
       CAST(element AS VARCHAR) AS payload
FROM (SELECT *, element ->> 'published_utc' AS published FROM {_unnest_results("news_responses", "news")})
WHERE json_type(element) = 'OBJECT'"""

PARSE_QUOTES = f"""
SELECT response_id, ticker AS symbol, fetched_at,
       CASE WHEN json_type(document, '$.results[0].c') IN {_NUMBER_TYPES}
            THEN TRY_CAST(document ->> '$.results[0].c' AS DECIMAL(12, 2)) END AS price
FROM {_select_responses("price_responses", "quote")}"""

FLATTEN_PAGES = f"""
WITH RECURSIVE landed AS (
    SELECT * FROM {_select_responses("news_responses", "archive")}
    QUALIFY row_number() OVER (PARTITION BY ticker, fetched_at, page ORDER BY response_id DESC) = 1
), readable AS (
    SELECT ticker, fetched_at, page, document FROM landed WHERE json_type(document) = 'OBJECT'
), followed AS (
    SELECT * FROM readable WHERE page = 0
    UNION ALL
    SELECT r.* FROM followed f
    JOIN readable r ON r.ticker = f.ticker AND r.fetched_at = f.fetched_at AND r.page = f.page + 1
    WHERE (f.document ->> 'next_cursor') != ''
), items AS (
    SELECT ticker, fetched_at, page, unnest(items) AS item,
           CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position
    FROM (SELECT *, json_extract(document, '$.items[*]') AS items FROM followed)
)
SELECT ticker, fetched_at,
       row_number() OVER (PARTITION BY ticker, fetched_at ORDER BY page, position) AS item_number,
       page, position, item ->> 'id' AS item_id, coalesce(CAST(item AS VARCHAR), 'null') AS item
FROM items"""

LATEST_NEWS = f"""
WITH delivered AS (
    SELECT * FROM ({PARSE_NEWS}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, id ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
)
SELECT ticker, CAST(row_number() OVER (
           PARTITION BY ticker ORDER BY published_utc DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, title, published_utc
FROM delivered QUALIFY rank <= 10"""

QUARANTINE_RESPONSES = f"""
SELECT * FROM (
    SELECT endpoint, response_id, -1 AS position, ticker, CASE
        WHEN coalesce(body, '') = '' THEN 'empty_body'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN len(json_extract(document, '$.results[*]')) = 0 THEN 'no_results' END AS reason
    FROM (FROM {_select_responses("price_responses", "bars")}
          UNION ALL FROM {_select_responses("news_responses", "news")})
    UNION ALL
    SELECT endpoint, response_id, position, ticker, reason FROM {_VALIDATED_BARS}
    UNION ALL
    SELECT endpoint, response_id, position, ticker, CASE
        WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN (element ->> 'id') IS NULL THEN 'no_id' END
    FROM {_unnest_results("news_responses", "news")}
) WHERE reason IS NOT NULL"""

LAST_BAR_DELIVERY = """row_number() OVER (
    PARTITION BY ticker, bar_date ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1"""

INGEST_BARS = f"""
SELECT ticker, bar_date, open, high, low, close, volume, vwap
FROM ({PARSE_BARS}) WHERE {IN_LOOKBACK} QUALIFY {LAST_BAR_DELIVERY}"""

LAST_ARTICLE_DELIVERY = """row_number() OVER (
    PARTITION BY id ORDER BY fetched_at DESC, ticker, response_id DESC, position DESC) = 1"""

INGEST_NEWS = f"""
SELECT * EXCLUDE (response_id, position, fetched_at), {utc_date("published_utc")} AS bar_date,
       concat_ws('. ', nullif(title, ''), nullif(description, '')) AS source_text
FROM ({PARSE_NEWS}) WHERE id IS NOT NULL QUALIFY {LAST_ARTICLE_DELIVERY}"""
