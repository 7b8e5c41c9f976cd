"""DuckDB SQL equivalents of the queries in `users`."""

from tickerloom.queries.common_sql import (
    try_parse_json,
    percent,
    select_requests,
    strip_whitespace,
    utc_date,
)
from tickerloom.queries.landing_sql import PARSE_QUOTES
from tickerloom.queries.news_sql import NEWS_PRICE_SIGNALS
from tickerloom.queries.prices_sql import (
    CLOSE_SERIES,
    METRICS_BY_RECENCY,
    TICKER_METRICS,
)

WATCHLIST_DASHBOARD = f"""
SELECT w.*, bar_date, close, daily_return, trend, volatility_20d, drawdown_from_high,
       coalesce(close, CAST(latest_price AS DOUBLE)) AS shown_price,
       if(trend IS NULL, 'pending', 'scored') AS status, direction
FROM watchlist w
LEFT JOIN (FROM {METRICS_BY_RECENCY} WHERE rank = 1) m ON m.ticker = w.symbol
LEFT JOIN ({CLOSE_SERIES}) s ON s.ticker = w.symbol"""

WATCHLIST_COVERAGE = """
SELECT email, count(*) AS total, count(*) FILTER (has_bars) AS scored,
       count(*) FILTER (NOT has_bars) AS pending,
       coalesce(list(symbol ORDER BY symbol) FILTER (NOT has_bars), []) AS pending_symbols
FROM (SELECT *, symbol IN (SELECT ticker FROM price_bars) AS has_bars FROM watchlist)
GROUP BY email"""

LIST_WATCHLIST = """
SELECT *, CAST(row_number() OVER (PARTITION BY email ORDER BY symbol) AS INTEGER) AS position
FROM watchlist"""

EXPORT_WATCHLISTS_JSON = f"SELECT *, 5 AS field_count FROM ({LIST_WATCHLIST})"


def unseen(source_sql: str) -> str:
    """Build SQL for each user's watchlist moves of at least 3% since their last visit date, if any."""
    return f"""(
    SELECT email, last_seen_at AS since, e.*
    FROM watchlist w LEFT JOIN user_visits USING (email) JOIN ({source_sql}) e ON e.ticker = w.symbol
    WHERE abs(daily_return) >= 0.03
      AND (last_seen_at IS NULL OR bar_date >= {utc_date("last_seen_at")}))"""


def _build_digest_section_sql(section: str, source_sql: str, columns: str) -> str:
    return f"""
    SELECT email, '{section}' AS section, CAST(row_number() OVER (PARTITION BY email
               ORDER BY abs(daily_return) DESC, ticker, bar_date, {columns}) AS INTEGER) AS rank,
           since, ticker, bar_date, daily_return, {columns},
           {percent("daily_return")} AS daily_return_pct
    FROM {unseen(source_sql)} QUALIFY rank <= 20"""


MOVES_SINCE_VISIT = _build_digest_section_sql("move", TICKER_METRICS, "close, trend")

HEADLINES_SINCE_VISIT = _build_digest_section_sql(
    "headline", NEWS_PRICE_SIGNALS, "article_id, title, signal_strength"
)

VISIT_DIGEST = f"""
SELECT email, section, rank, since, ticker, bar_date, daily_return, daily_return_pct,
       close, trend, article_id, title, signal_strength
FROM (({MOVES_SINCE_VISIT}) UNION ALL BY NAME ({HEADLINES_SINCE_VISIT}))"""

ADVANCE_VISITS = f"""
WITH visited AS (
    SELECT email, max(requested_at) AS last_seen_at FROM {select_requests("visit")} GROUP BY email
)
FROM visited UNION ALL FROM user_visits ANTI JOIN visited USING (email)"""

_SYMBOL_REJECTION_REASON = r"""CASE
    WHEN coalesce(clean, '') = '' THEN 'blank' WHEN length(clean) > 10 THEN 'too_long'
    WHEN surface = 'web' AND request_type = 'add_symbol' AND regexp_matches(clean, '\PL')
    THEN 'not_letters' END"""

VALIDATE_SYMBOLS = f"""
SELECT request_id, surface, coalesce(clean, '') AS symbol,
       {_SYMBOL_REJECTION_REASON} IS NULL AS accepted, {_SYMBOL_REJECTION_REASON} AS reason
FROM {select_requests("add_symbol")}"""


def _build_watchlist_replay_sql(*request_types: str) -> str:
    return f"""
    WITH quotes AS ({PARSE_QUOTES}), steps AS (
        SELECT email, clean AS symbol, request_type, requested_at,
               row_number() OVER (ORDER BY requested_at, request_id) AS step,
               CASE WHEN request_type = 'add_symbol' AND surface = 'web' THEN (
                   SELECT price FROM quotes q
                   WHERE q.symbol = r.clean AND q.fetched_at <= r.requested_at
                   ORDER BY fetched_at DESC, response_id DESC LIMIT 1) END AS price
        FROM {select_requests(*request_types)} r
        WHERE request_type = 'remove_symbol' OR {_SYMBOL_REJECTION_REASON} IS NULL
        UNION ALL SELECT email, symbol, 'stored', updated_at, 0, latest_price FROM watchlist
    ), since_removal AS (
        FROM steps QUALIFY step > max(if(request_type = 'remove_symbol', step, -1))
            OVER (PARTITION BY email, symbol)
    )
    SELECT email, symbol, last(price ORDER BY step) FILTER (price IS NOT NULL) AS latest_price,
           coalesce(max(requested_at) FILTER (request_type = 'add_symbol'),
                    first(requested_at ORDER BY step)) AS updated_at
    FROM since_removal GROUP BY email, symbol"""


ADD_WATCHLIST = _build_watchlist_replay_sql("add_symbol")

SEED_WATCHLIST = _build_watchlist_replay_sql("preset_symbol")

REPLAY_WATCHLIST_REQUESTS = _build_watchlist_replay_sql(
    "add_symbol", "preset_symbol", "remove_symbol"
)

REMOVE_WATCHLIST = f"""
SELECT request_id, r.email, clean AS symbol,
       CAST(w.email IS NOT NULL AND row_number() OVER (
           PARTITION BY r.email, clean ORDER BY requested_at, request_id) = 1 AS INTEGER) AS removed
FROM {select_requests("remove_symbol")} r
LEFT JOIN watchlist w ON w.email = r.email AND w.symbol = r.clean"""

LIST_NOTES = f"""
SELECT request_id, CAST(row_number() OVER (
           PARTITION BY request_id ORDER BY created_at DESC, n.note_id) AS INTEGER) AS rank,
       n.note_id, ticker, n.note_text, author, created_at
FROM {select_requests("get_notes")} r JOIN research_notes n USING (email)
WHERE coalesce(clean, '') IN ('', ticker)
QUALIFY rank <= coalesce(row_limit, if(surface = 'web', 50, 20))"""

APPEND_NOTES = f"""
FROM research_notes UNION ALL
SELECT (SELECT coalesce(max(note_id), 0) FROM research_notes)
           + row_number() OVER (ORDER BY requested_at, request_id),
       email, coalesce(clean, ''), {strip_whitespace("note_text")}, if(surface = 'web', 'human', 'agent'),
       requested_at
FROM {select_requests("save_note")}
WHERE {strip_whitespace("note_text")} != '' AND (surface != 'web' OR clean != '')"""

DELETE_NOTES = f"""
SELECT request_id, r.email, r.note_id,
       n.note_id IS NOT NULL AND row_number() OVER (
           PARTITION BY r.email, r.note_id ORDER BY requested_at, request_id) = 1 AS deleted
FROM {select_requests("delete_note")} r
LEFT JOIN research_notes n ON n.email = r.email AND n.note_id = r.note_id"""

_DECODED_CITATIONS = f"""
    if(json_type({try_parse_json("citations")}) = 'VARCHAR' AND json_valid({try_parse_json("citations")} ->> '$'),
       {try_parse_json("citations")} ->> '$', citations)"""

LIST_REPORTS = f"""
SELECT * REPLACE ({_DECODED_CITATIONS} AS citations), CAST(row_number() OVER (
           PARTITION BY email ORDER BY created_at DESC, report_id) AS INTEGER) AS rank
FROM analysis_reports QUALIFY rank <= 25"""

APPEND_REPORTS = f"""
FROM analysis_reports UNION ALL
SELECT (SELECT coalesce(max(report_id), 0) FROM analysis_reports)
           + row_number() OVER (ORDER BY requested_at, request_id),
       'desk@accounts.example', clean, question, answer,
       CASE WHEN coalesce(citations, '') = '' THEN '[]' WHEN json_valid(citations) THEN citations
            ELSE CAST(to_json([citations]) AS VARCHAR) END,
       'analyst-2', requested_at
FROM {select_requests("save_report")}
WHERE symbol IS NOT NULL AND question IS NOT NULL AND answer IS NOT NULL"""

_REMAINING_NOTES = f"""
WITH saves AS (
    SELECT request_id, (SELECT coalesce(max(note_id), 0) FROM research_notes)
               + row_number() OVER (ORDER BY requested_at, request_id) AS note_id
    FROM {select_requests("save_note")}
    WHERE {strip_whitespace("note_text")} != '' AND (surface != 'web' OR clean != '')
)
SELECT n.* FROM ({APPEND_NOTES}) n LEFT JOIN saves s USING (note_id)
WHERE NOT EXISTS (
    FROM user_requests d
    WHERE d.request_type = 'delete_note' AND d.email = n.email AND d.note_id = n.note_id
      AND (s.request_id IS NULL OR (d.requested_at, d.request_id) > (n.created_at, s.request_id))
) AND NOT EXISTS (
    FROM note_retractions r
    WHERE r.email = n.email AND r.saved_request_id = s.request_id AND r.requested_at >= n.created_at
)"""

APPLY_USER_REQUESTS = f"""
SELECT table_name, email, symbol, note_id, report_id, latest_price, updated_at, last_seen_at,
       ticker, note_text, author, question, answer, citations, model_name, created_at
FROM (SELECT 'watchlist' AS table_name, * FROM ({REPLAY_WATCHLIST_REQUESTS})
      UNION ALL BY NAME SELECT 'user_visits' AS table_name, * FROM ({ADVANCE_VISITS})
      UNION ALL BY NAME SELECT 'research_notes' AS table_name, * FROM ({_REMAINING_NOTES})
      UNION ALL BY NAME SELECT 'analysis_reports' AS table_name, * FROM ({APPEND_REPORTS}))"""

CITATION_SOURCES = f"""
WITH elements AS (
    SELECT report_id, ticker, unnest(items) AS item,
           CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position
    FROM (SELECT *, json_extract({try_parse_json(_DECODED_CITATIONS)}, '$[*]') AS items
          FROM analysis_reports)
), cited AS (
    SELECT *, item ->> '$' AS citation FROM elements WHERE json_type(item) = 'VARCHAR'
)
SELECT report_id, position, citation, id AS article_id, publisher_name,
       d.ticker = c.ticker AS same_ticker
FROM cited c LEFT JOIN ticker_news_documents d ON d.article_url = nullif(citation, '')
QUALIFY row_number() OVER (PARTITION BY report_id, position ORDER BY id) = 1"""
