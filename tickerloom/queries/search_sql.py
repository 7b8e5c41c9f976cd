"""DuckDB SQL equivalents of the queries in `search`, using brute-force scoring."""

from tickerloom.queries.common_sql import normalize_symbol, rounded, strip_whitespace
from tickerloom.queries.news_sql import NEWS_PRICE_SIGNALS, STRONGEST_FIRST
from tickerloom.queries.prices_sql import METRICS_BY_RECENCY

_REQUESTS = f"(SELECT *, coalesce({normalize_symbol('ticker')}, '') AS wanted FROM search_requests)"

_RANK = """CAST(row_number() OVER (
    PARTITION BY query_id ORDER BY similarity DESC NULLS LAST, chunk_id) AS INTEGER)"""

_RANKED_CHUNKS = f"""(
    WITH usable AS MATERIALIZED (
        FROM {_REQUESTS}
        WHERE len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384
          AND len(list_filter(embedding, lambda x: x != 0)) > 0
    ), scored AS (
        SELECT query_id, query_text, wanted, c.id AS chunk_id, c.ticker, article_id, chunk_text,
               CASE WHEN list_min(c.embedding) != 0 OR list_max(c.embedding) != 0 THEN
                   list_cosine_similarity(CAST(q.embedding AS DOUBLE[]),
                                          CAST(c.embedding AS DOUBLE[]))
               END AS similarity
        FROM usable q JOIN ticker_news_chunk_embeddings c ON wanted IN ('', c.ticker)
    )
    SELECT s.*, {_RANK} AS rank, title, article_url, publisher_name, published_utc, sentiment
    FROM scored s LEFT JOIN ticker_news_documents d ON d.id = s.article_id)"""

SEARCH_NEWS = f"""
SELECT query_id, rank, chunk_id, ticker, article_id, chunk_text, similarity,
       title, article_url, published_utc, sentiment
FROM {_RANKED_CHUNKS} WHERE rank <= 5"""

BOUNDED_VECTOR_TOPK = f"""
SELECT query_id, rank, chunk_id, ticker, article_id, similarity
FROM {_RANKED_CHUNKS} WHERE rank <= 5 AND similarity IS NOT NULL"""

SEARCH_NEWS_GRADED = f"""
SELECT query_id, rank, chunk_id, ticker, article_id, score AS similarity,
       CASE WHEN score >= 0.55 THEN 'strong' WHEN score >= 0.40 THEN 'related' ELSE 'weak' END
           AS grade,
       substring(chunk_text, 1, 420) AS snippet,
       title, article_url, publisher_name, published_utc, sentiment
FROM (SELECT *, {rounded("similarity", 4)} AS score FROM {_RANKED_CHUNKS} WHERE rank <= 8)
WHERE {strip_whitespace("query_text")} != ''"""


def _hash_words(table: str, key_col: str, text_col: str) -> str:
    """Build SQL for the non-zero components of each text's feature-hashed vector."""
    return rf"""(
        SELECT {key_col}, CAST('0x' || md5(token)[1:8] AS BIGINT) % 384 AS component,
               sum(1 - 2 * (CAST('0x' || md5(token)[9:10] AS INTEGER) % 2)) AS weight
        FROM (SELECT *, unnest(regexp_extract_all(lower({text_col}), '[\pL\p{{Nd}}]+')) AS token
              FROM {table})
        GROUP BY ALL HAVING weight != 0)"""


SEARCH_NEWS_LEXICAL = f"""
WITH query_words AS {_hash_words("search_requests", "query_id", "query_text")},
chunk_words AS {_hash_words("ticker_news_chunk_embeddings", "id", "chunk_text")},
queries AS (
    SELECT query_id, wanted, sqrt(sum(weight * weight)) AS norm
    FROM query_words JOIN {_REQUESTS} USING (query_id) GROUP BY ALL
), chunks AS (
    SELECT id, ticker, article_id, sqrt(sum(weight * weight)) AS norm
    FROM chunk_words JOIN ticker_news_chunk_embeddings USING (id) GROUP BY ALL
), dots AS (
    SELECT query_id, id, sum(q.weight * c.weight) AS dot
    FROM query_words q JOIN chunk_words c USING (component) GROUP BY ALL
), scored AS (
    SELECT q.query_id, c.id AS chunk_id, ticker, article_id,
           round(coalesce(dot, 0) / (q.norm * c.norm), 6) AS similarity
    FROM queries q JOIN chunks c ON wanted IN ('', c.ticker)
    LEFT JOIN dots ON dots.query_id = q.query_id AND dots.id = c.id
)
SELECT query_id, {_RANK} AS rank, chunk_id, s.ticker, article_id, similarity, title, article_url
FROM scored s LEFT JOIN ticker_news_documents d ON d.id = s.article_id QUALIFY rank <= 5"""

REJECTED_SEARCHES = f"""
SELECT query_id,
       CASE WHEN coalesce({strip_whitespace("query_text")}, '') = '' THEN 'blank_text' END AS text_fault,
       CASE WHEN embedding IS NULL THEN 'no_vector'
            WHEN len(embedding) != 384 THEN 'wrong_dimension'
            WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 384 THEN 'not_finite'
            WHEN len(list_filter(embedding, lambda x: x != 0)) = 0 THEN 'zero_vector'
       END AS vector_fault
FROM search_requests WHERE coalesce(text_fault, vector_fault) IS NOT NULL"""

RESEARCH_BRIEFS = f"""
WITH hits AS (FROM {_RANKED_CHUNKS} WHERE rank <= 5 AND wanted != ''), sources AS (
    SELECT query_id, list(article_url ORDER BY best) AS citations
    FROM (SELECT query_id, article_url, min(rank) AS best FROM hits WHERE article_url != ''
          GROUP BY ALL)
    GROUP BY query_id
), periods AS (
    SELECT ticker, first(close ORDER BY rank) AS latest_close, first(trend ORDER BY rank) AS trend,
           sum(daily_return) AS period_return
    FROM {METRICS_BY_RECENCY} WHERE rank <= 30 GROUP BY ticker
), strongest AS (
    SELECT ticker, article_id AS signal_article_id, bar_date AS signal_date,
           daily_return AS signal_return
    FROM ({NEWS_PRICE_SIGNALS}) WHERE signal_strength != 'routine'
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY {STRONGEST_FIRST}) = 1
)
SELECT query_id, ticker, latest_close, trend, period_return, signal_article_id, signal_date,
       signal_return, similarity AS top_similarity, coalesce(citations, []) AS citations
FROM hits LEFT JOIN sources USING (query_id) LEFT JOIN periods USING (ticker)
LEFT JOIN strongest USING (ticker) WHERE rank = 1"""

PRUNE_VECTOR_INDEX = """
SELECT id AS chunk_id, article_id, ticker FROM ticker_news_chunk_embeddings
WHERE article_id IN (SELECT id FROM ticker_news_documents)
  AND len(list_filter(embedding, lambda x: x != 0)) > 0"""
