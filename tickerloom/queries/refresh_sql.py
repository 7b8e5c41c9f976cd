"""DuckDB SQL equivalents of the queries in `refresh`."""

from tickerloom.queries.common_sql import FIXED_NOW, normalize_symbol, utc_date
from tickerloom.queries.landing_sql import (
    INGEST_BARS,
    INGEST_NEWS,
    LAST_BAR_DELIVERY,
    PARSE_BARS,
)
from tickerloom.queries.news_sql import NEWS_PRICE_SIGNALS, build_signals_sql
from tickerloom.queries.passages_sql import CHUNK_ARTICLES, build_chunks_sql
from tickerloom.queries.prices_sql import TICKER_METRICS, build_metrics_sql

TICKER_UNIVERSE = f"""
WITH watched AS (SELECT DISTINCT {normalize_symbol("symbol")} AS clean FROM watchlist WHERE clean != '')
SELECT clean AS symbol, row_number() OVER (ORDER BY clean) AS position, 'watchlist' AS source
FROM watched
UNION ALL
SELECT *, 'fallback' FROM (VALUES ('AAPL', 1), ('MSFT', 2), ('NVDA', 3))
WHERE NOT EXISTS (FROM watched)"""

REFRESH_METRICS = build_metrics_sql(f"({INGEST_BARS})")

REFRESH_SIGNALS = build_signals_sql(f"({INGEST_NEWS})", REFRESH_METRICS)

LARGEST_MOVES = f"""
SELECT CAST(row_number() OVER (
           ORDER BY abs_return DESC NULLS LAST, article_id) AS INTEGER) AS rank, *
FROM ({REFRESH_SIGNALS}) QUALIFY rank <= 10"""

_RUN_TABLES = {
    "price_bars": INGEST_BARS,
    "ticker_metrics": REFRESH_METRICS,
    "ticker_news_documents": INGEST_NEWS,
    "news_price_signals": REFRESH_SIGNALS,
    "ticker_news_chunk_embeddings": build_chunks_sql(INGEST_NEWS),
}

MARKET_REFRESH = f"""
WITH universe AS (SELECT symbol AS ticker FROM ({TICKER_UNIVERSE})),
     price_responses AS (FROM main.price_responses SEMI JOIN universe USING (ticker)),
     news_responses AS (FROM main.news_responses SEMI JOIN universe USING (ticker))
""" + " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count
        FROM ({table_sql})"""
    for table_name, table_sql in _RUN_TABLES.items()
)

UPSERT_BARS = f"""
WITH changes AS (SELECT *, {FIXED_NOW} AS ingested_at FROM ({INGEST_BARS}))
FROM changes UNION ALL FROM price_bars ANTI JOIN changes USING (ticker, bar_date)"""

UPSERT_METRICS = f"""
WITH changes AS (SELECT *, {FIXED_NOW} AS computed_at FROM ({REFRESH_METRICS})), held AS (
    SELECT m.*, ingested_at FROM ({TICKER_METRICS}) m JOIN price_bars USING (ticker, bar_date)
)
FROM changes UNION ALL FROM held ANTI JOIN changes USING (ticker, bar_date)"""

UPSERT_NEWS = f"""
WITH changes AS (
    SELECT * EXCLUDE (bar_date, source_text), {FIXED_NOW} AS synced_at FROM ({INGEST_NEWS})
)
SELECT s.* REPLACE (c.title AS title, c.description AS description, c.sentiment AS sentiment,
                    c.synced_at AS synced_at)
FROM ticker_news_documents s JOIN changes c USING (id)
UNION ALL FROM ticker_news_documents ANTI JOIN changes USING (id)
UNION ALL FROM changes ANTI JOIN ticker_news_documents USING (id)"""

UPSERT_CHANGED_NEWS = f"""
SELECT m.* REPLACE (coalesce(s.synced_at, m.synced_at) AS synced_at)
FROM ({UPSERT_NEWS}) m LEFT JOIN ticker_news_documents s
  ON s.id = m.id AND s.title = m.title AND s.description IS NOT DISTINCT FROM m.description
 AND s.sentiment IS NOT DISTINCT FROM m.sentiment"""

UPSERT_SIGNALS = f"""
WITH changes AS (SELECT *, {FIXED_NOW} AS computed_at FROM ({REFRESH_SIGNALS})), held AS (
    SELECT s.*, synced_at AS computed_at
    FROM ({NEWS_PRICE_SIGNALS}) s JOIN ticker_news_documents d ON d.id = s.article_id
)
SELECT s.* REPLACE (c.daily_return AS daily_return, c.abs_return AS abs_return,
                    c.signal_strength AS signal_strength, c.computed_at AS computed_at)
FROM held s JOIN changes c USING (article_id, bar_date)
UNION ALL FROM held ANTI JOIN changes USING (article_id, bar_date)
UNION ALL FROM changes ANTI JOIN held USING (article_id, bar_date)"""

_NEW_CHUNK_IDS = (
    f"SELECT article_id || ':' || chunk_index AS id FROM ({CHUNK_ARTICLES})"
)

# Table name -> (merge key, SQL for existing rows, SQL for incoming changes).
_MERGES = {
    "price_bars": ("ticker, bar_date", "FROM price_bars", INGEST_BARS),
    "ticker_metrics": ("ticker, bar_date", TICKER_METRICS, REFRESH_METRICS),
    "ticker_news_documents": ("id", "FROM ticker_news_documents", INGEST_NEWS),
    "news_price_signals": ("article_id, bar_date", NEWS_PRICE_SIGNALS, REFRESH_SIGNALS),
    "ticker_news_chunk_embeddings": (
        "id",
        "FROM ticker_news_chunk_embeddings",
        _NEW_CHUNK_IDS,
    ),
}

PUBLISH_REFRESH = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, count(*) FILTER (is_held IS NULL) AS inserted,
               count(*) FILTER (is_held AND is_changed) AS updated,
               count(*) FILTER (is_changed IS NULL) AS untouched, count(*) AS row_count
        FROM (SELECT {merge_key}, true AS is_held FROM ({existing_sql}))
        FULL JOIN (SELECT {merge_key}, true AS is_changed FROM ({changes_sql})) USING ({merge_key})"""
    for table_name, (merge_key, existing_sql, changes_sql) in _MERGES.items()
)

DAILY_REFRESH_RESUME = build_metrics_sql(f"""(
    WITH delivered AS (
        SELECT ticker, bar_date, close, volume FROM ({PARSE_BARS})
        WHERE bar_date BETWEEN {utc_date("fetched_at")} - 90 AND {utc_date("fetched_at")}
        QUALIFY {LAST_BAR_DELIVERY}
    )
    FROM delivered UNION ALL
    SELECT ticker, bar_date, close, volume
    FROM price_bars ANTI JOIN delivered USING (ticker, bar_date))""")

ADJUST_SPLIT_HISTORY = f"""
WITH delivered AS ({INGEST_BARS}), restated AS (
    SELECT ticker, quantile_disc(d.close / s.close, 0.5) AS ratio
    FROM delivered d JOIN price_bars s USING (ticker, bar_date) WHERE d.close > 0 AND s.close > 0
    GROUP BY ticker HAVING count(*) >= 5 AND (ratio < 0.9 OR ratio > 1.1)
), adjusted AS (
    SELECT *, 1e0 AS factor FROM delivered UNION ALL
    SELECT ticker, bar_date, open * factor, high * factor, low * factor, close * factor,
           if(ratio IS NULL, volume, TRY_CAST(trunc(volume / ratio) AS BIGINT)),
           vwap * factor, factor
    FROM (SELECT *, coalesce(ratio, 1) AS factor FROM price_bars LEFT JOIN restated USING (ticker))
    ANTI JOIN delivered USING (ticker, bar_date)
)
SELECT a.*, daily_return, drawdown_from_high
FROM adjusted a JOIN ({build_metrics_sql("adjusted")}) USING (ticker, bar_date)"""

BOOTSTRAP_STORE = """
SELECT 'price_bars' AS table_name, 9 AS column_count, count(*) AS row_count FROM price_bars
UNION ALL SELECT 'ticker_metrics', 11, 0
UNION ALL SELECT 'ticker_news_documents', 13, count(*) FROM ticker_news_documents
UNION ALL SELECT 'news_price_signals', 10, 0
UNION ALL SELECT 'ticker_news_chunk_embeddings', 8, count(*) FROM ticker_news_chunk_embeddings
UNION ALL SELECT 'watchlist', 4, count(*) FROM watchlist
UNION ALL SELECT 'user_visits', 2, count(*) FROM user_visits
UNION ALL SELECT 'research_notes', 6, count(*) FROM research_notes
UNION ALL SELECT 'analysis_reports', 8, count(*) FROM analysis_reports"""

INSERT_NEW_ARTICLES = f"""
SELECT *, false AS was_written FROM ticker_news_documents
UNION ALL SELECT * EXCLUDE (bar_date, source_text), {FIXED_NOW}, true
FROM ({INGEST_NEWS}) ANTI JOIN ticker_news_documents USING (id)"""
