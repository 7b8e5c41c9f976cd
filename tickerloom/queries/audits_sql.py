"""DuckDB SQL equivalents of the queries in `audits`."""

from tickerloom.queries.common_sql import IN_LOOKBACK, select_requests
from tickerloom.queries.landing_sql import INGEST_BARS, PARSE_BARS, PARSE_NEWS
from tickerloom.queries.news_sql import NEWS_PRICE_SIGNALS
from tickerloom.queries.prices_sql import TICKER_METRICS, build_metrics_sql

STORE_STATS = f"""
SELECT count(*) AS bars, count(*) AS metrics,
       (SELECT count(*) FROM ticker_news_documents) AS articles,
       (SELECT count(*) FROM ticker_news_chunk_embeddings) AS chunks,
       (SELECT count(*) FROM ({NEWS_PRICE_SIGNALS}) WHERE abs_return >= 0.03) AS signals,
       max(bar_date) AS latest_bar
FROM price_bars"""

CONSTRAINT_VIOLATIONS = f"""
WITH bars AS ({PARSE_BARS}), news AS ({PARSE_NEWS}), adds AS {select_requests("add_symbol")},
vectors AS (
    SELECT embedding FROM search_requests
    UNION ALL SELECT embedding FROM ticker_news_chunk_embeddings
)
SELECT 'bars' AS batch, 'duplicate_key' AS rule, count(*) AS checked,
       count(*) - count(DISTINCT (ticker, bar_date)) AS violations FROM bars
UNION ALL SELECT 'news', 'null_required', count(*), count(*) - count(id) FROM news
UNION ALL SELECT 'news', 'duplicate_key', count(*), count(id) - count(DISTINCT id) FROM news
UNION ALL SELECT 'watchlist', 'null_required', count(*), count(*) - count(symbol) FROM adds
UNION ALL SELECT 'watchlist', 'duplicate_key', count(*),
    count(symbol) - count(DISTINCT (email, symbol)) FILTER (symbol IS NOT NULL) FROM adds
UNION ALL SELECT 'watchlist', 'too_long', count(*),
    count(*) FILTER (length(symbol) > 10 OR length(email) > 255) FROM adds
UNION ALL SELECT 'reports', 'null_required', count(*),
    count(*) FILTER (symbol IS NULL OR question IS NULL OR answer IS NULL)
    FROM {select_requests("save_report")}
UNION ALL SELECT 'vectors', 'null_required', count(*), count(*) - count(embedding) FROM vectors
UNION ALL SELECT 'vectors', 'wrong_dimension', count(*),
    count(*) FILTER (len(embedding) != 384) FROM vectors"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM r.{name} THEN '{name}' END"
    for name in ("open", "high", "low", "close", "volume", "vwap")
)

BAR_REVISIONS = f"""
WITH run AS ({INGEST_BARS})
SELECT ticker, bar_date, 'revised' AS change_type,
       list_filter([{_CHANGED_COLUMNS}], lambda name: name IS NOT NULL) AS changed_columns,
       s.close AS old_close, r.close AS new_close
FROM price_bars s JOIN run r USING (ticker, bar_date) WHERE len(changed_columns) > 0
UNION ALL
SELECT ticker, bar_date, 'new', [], NULL, close
FROM run ANTI JOIN price_bars USING (ticker, bar_date)
UNION ALL
SELECT ticker, bar_date, 'missing', [], close, NULL
FROM price_bars ANTI JOIN run USING (ticker, bar_date)
WHERE {IN_LOOKBACK} AND ticker IN (SELECT ticker FROM run)"""


def _count_mismatches(column: str) -> str:
    return f"""count(*) FILTER ((s.{column} IS NULL) != (h.{column} IS NULL)
                                OR abs(s.{column} - h.{column}) > 0.000001)"""


METRIC_WARMUP_DRIFT = f"""
SELECT ticker, count(*) AS slice_rows, {_count_mismatches("ma_20")} AS ma_20_diffs,
       {_count_mismatches("volatility_20d")} AS volatility_diffs,
       {_count_mismatches("drawdown_from_high")} AS drawdown_diffs,
       max(abs(s.drawdown_from_high - h.drawdown_from_high)) AS max_drawdown_gap
FROM ({build_metrics_sql(f"(FROM price_bars WHERE {IN_LOOKBACK})")}) s
JOIN ({TICKER_METRICS}) h USING (ticker, bar_date) GROUP BY ticker"""

INDEX_HEALTH = """
WITH article_counts AS (
    SELECT ticker, count(*) AS articles, count(*) FILTER (NOT is_indexed) AS unindexed_articles
    FROM (SELECT *, id IN (SELECT article_id FROM ticker_news_chunk_embeddings) AS is_indexed
          FROM ticker_news_documents)
    GROUP BY ticker
), chunk_counts AS (
    SELECT c.ticker, count(*) AS chunks, count(*) FILTER (d.id IS NULL) AS orphan_chunks,
           count(*) FILTER (embedded_at < synced_at) AS stale_chunks,
           count(*) FILTER (list_min(embedding) = 0 AND list_max(embedding) = 0) AS zero_vectors,
           count(DISTINCT model_name) AS models
    FROM ticker_news_chunk_embeddings c LEFT JOIN ticker_news_documents d ON d.id = c.article_id
    GROUP BY c.ticker
)
SELECT ticker, coalesce(COLUMNS(* EXCLUDE (ticker)), 0)
FROM (FROM article_counts FULL JOIN chunk_counts USING (ticker))"""

UNIVERSE_FRESHNESS = """
WITH sessions AS (SELECT DISTINCT bar_date FROM price_bars), spans AS (
    SELECT ticker AS symbol, min(bar_date) AS first_bar, max(bar_date) AS last_bar, count(*) AS bars
    FROM price_bars GROUP BY ticker
), gaps AS (
    SELECT symbol, last_bar,
           (SELECT count(*) FROM sessions WHERE bar_date > last_bar) AS sessions_behind,
           (SELECT count(*) FROM sessions WHERE bar_date BETWEEN first_bar AND last_bar) - bars
               AS missing_sessions
    FROM spans
)
SELECT symbol, watchers, last_bar, sessions_behind, missing_sessions,
       (SELECT max(published_utc) FROM ticker_news_documents
        WHERE ticker = w.symbol) AS last_article
FROM (SELECT symbol, count(*) AS watchers FROM watchlist GROUP BY symbol) w
LEFT JOIN gaps USING (symbol)"""
