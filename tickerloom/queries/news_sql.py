"""DuckDB SQL equivalents of the queries in `news`."""

from tickerloom.queries.common_sql import (
    try_parse_json,
    percent,
    select_requests,
    classify_strength,
    utc_date,
)
from tickerloom.queries.prices_sql import TICKER_METRICS

DATED_ARTICLES = (
    f"(SELECT *, {utc_date('published_utc')} AS bar_date FROM ticker_news_documents)"
)

STRONGEST_FIRST = """
    list_position(['strong', 'material', 'routine'], signal_strength),
    abs_return DESC NULLS FIRST, bar_date DESC, article_id"""

_DISPLAY_COLUMNS = f"""
    article_id, ticker, bar_date, title, sentiment, daily_return,
    {percent("daily_return")} AS daily_return_pct, volume_zscore_20d, signal_strength"""

_MENTIONS = f"""(
    SELECT id, ticker FROM ticker_news_documents
    UNION
    SELECT id, listed ->> '$' FROM (
        SELECT id, unnest(json_extract({try_parse_json("payload")}, '$.tickers[*]')) AS listed
        FROM ticker_news_documents)
    WHERE json_type(listed) = 'VARCHAR')"""


def build_signals_sql(dated_articles: str, metrics_sql: str) -> str:
    """Build SQL that computes signals by joining an articles subquery to a metrics query."""
    return f"""
    SELECT id AS article_id, ticker, bar_date, title, sentiment, daily_return,
           abs(daily_return) AS abs_return, volume_zscore_20d,
           {classify_strength("daily_return")} AS signal_strength
    FROM {dated_articles} JOIN ({metrics_sql}) USING (ticker, bar_date)"""


NEWS_SINCE = """
SELECT id, ticker, title, publisher_name, sentiment, published_utc
FROM ticker_news_documents WHERE published_utc >= TIMESTAMPTZ '2025-06-01 00:00:00+00'"""

NEWS_PRICE_SIGNALS = build_signals_sql(DATED_ARTICLES, TICKER_METRICS)

COLOCATED_SIGNALS = NEWS_PRICE_SIGNALS

TOP_SIGNALS = f"""
SELECT CAST(row_number() OVER (ORDER BY {STRONGEST_FIRST}) AS INTEGER) AS rank, {_DISPLAY_COLUMNS}
FROM ({NEWS_PRICE_SIGNALS}) WHERE abs_return >= 0.03 QUALIFY rank <= 10"""

TICKER_SIGNALS = f"""
SELECT request_id, CAST(row_number() OVER (
           PARTITION BY request_id ORDER BY {STRONGEST_FIRST}) AS INTEGER) AS rank, {_DISPLAY_COLUMNS}
FROM {select_requests("get_signals")} r JOIN ({NEWS_PRICE_SIGNALS}) s
  ON if(coalesce(r.clean, '') = '', s.signal_strength != 'routine', s.ticker = r.clean)
QUALIFY rank <= coalesce(row_limit, if(surface = 'web', 15, 10))"""

SIGNAL_BOARD = f"""
WITH signals AS ({NEWS_PRICE_SIGNALS}), lists AS (
    SELECT 'market' AS scope, '' AS list, * FROM signals WHERE signal_strength != 'routine'
    UNION ALL SELECT 'ticker', ticker, * FROM signals
)
SELECT scope, article_id, CAST(row_number() OVER board AS INTEGER) AS rank,
       ticker, bar_date, title, daily_return, signal_strength,
       coalesce(lag(ticker) OVER board = ticker AND lag(bar_date) OVER board = bar_date, false)
           AS is_repeat,
       CASE WHEN signal_strength = 'strong' AND NOT is_repeat
            THEN if(daily_return > 0, 'up', 'down') END AS direction
FROM lists WINDOW board AS (PARTITION BY scope, list ORDER BY {STRONGEST_FIRST})
QUALIFY rank <= 15"""

SENTIMENT_DISCONNECTS = f"""
WITH moves AS (
    SELECT *, sum(daily_return) OVER (PARTITION BY ticker ORDER BY bar_date
        ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS prior_return
    FROM ({TICKER_METRICS})
)
SELECT ticker, bar_date, close, daily_return, prior_return, count(*) AS articles,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative,
       list(id ORDER BY id) FILTER (sentiment = if(daily_return < 0, 'positive', 'negative'))
           AS opposing_ids
FROM moves JOIN {DATED_ARTICLES} USING (ticker, bar_date)
WHERE abs(daily_return) >= 0.06
GROUP BY ticker, bar_date, close, daily_return, prior_return
HAVING if(daily_return < 0, positive > negative, negative > positive)"""

UNMATCHED_NEWS = f"""
WITH dropped AS (
    SELECT id, ticker, bar_date AS day,
           (SELECT min(bar_date) FROM price_bars b WHERE b.ticker = a.ticker) AS first_bar,
           (SELECT min(bar_date) FROM price_bars b
            WHERE b.ticker = a.ticker AND b.bar_date > a.bar_date) AS next_bar_date
    FROM {DATED_ARTICLES} a ANTI JOIN price_bars USING (ticker, bar_date)
)
SELECT id AS article_id, d.ticker,
       CASE WHEN day IS NULL THEN 'no_time' WHEN first_bar IS NULL THEN 'no_bars'
            WHEN day < first_bar THEN 'before_first_bar'
            WHEN next_bar_date IS NULL THEN 'after_last_bar' ELSE 'no_session' END AS reason,
       next_bar_date, daily_return,
       CASE WHEN next_bar_date IS NOT NULL THEN {classify_strength("daily_return")} END AS signal_strength
FROM dropped d
LEFT JOIN ({TICKER_METRICS}) m ON m.ticker = d.ticker AND m.bar_date = next_bar_date"""

SENTIMENT_MOVE_SUMMARY = f"""
SELECT publisher_name, s.sentiment, count(*) AS signals,
       count(*) FILTER (signal_strength = 'strong') AS strong,
       count(*) FILTER (signal_strength = 'material') AS material,
       count(*) FILTER (daily_return > 0) AS up_moves,
       count(*) FILTER (daily_return < 0) AS down_moves, avg(abs_return) AS mean_abs_return
FROM ({NEWS_PRICE_SIGNALS}) s JOIN ticker_news_documents d ON d.id = s.article_id GROUP BY ALL"""

MENTION_SIGNALS = f"""
SELECT a.id AS article_id, n.ticker, a.bar_date, n.ticker = a.ticker AS is_primary,
       list_filter(json_extract({try_parse_json("payload")}, '$.insights[*]'),
                   lambda insight: (insight ->> 'ticker') = n.ticker
       )[1] ->> 'sentiment' AS sentiment,
       daily_return, {classify_strength("daily_return")} AS signal_strength
FROM {_MENTIONS} n JOIN {DATED_ARTICLES} a ON a.id = n.id
JOIN ({TICKER_METRICS}) m ON m.ticker = n.ticker AND m.bar_date = a.bar_date"""

PEER_GROUPS = f"""
WITH RECURSIVE mentions AS {_MENTIONS}, linked AS (
    SELECT a.ticker, b.ticker AS partner
    FROM mentions a JOIN mentions b ON a.id = b.id AND a.ticker != b.ticker
    GROUP BY ALL HAVING count(*) >= 2
), reachable AS (
    SELECT DISTINCT ticker, ticker AS peer FROM mentions
    UNION
    SELECT r.ticker, l.partner FROM reachable r JOIN linked l ON l.ticker = r.peer
)
SELECT ticker, min(peer) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM linked l WHERE l.ticker = r.ticker) AS links
FROM reachable r GROUP BY ticker"""

NEWS_EVENT_STUDY = f"""
WITH sessions AS (
    SELECT ticker, bar_date, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS session,
           change - avg(change) OVER (PARTITION BY bar_date) AS excess
    FROM (SELECT *, CASE WHEN close > 0 THEN daily_return END AS change FROM ({TICKER_METRICS}))
), news_days AS (
    SELECT ticker, bar_date, signal_strength,
           count(*) FILTER (sentiment = 'positive')
               - count(*) FILTER (sentiment = 'negative') AS lean
    FROM ({NEWS_PRICE_SIGNALS}) GROUP BY ALL
), means AS (
    SELECT ['negative', 'neutral', 'positive'][sign(lean) + 2] AS tone,
           signal_strength, CAST(s.session - e.session AS INTEGER) AS session_offset,
           count(*) AS events, avg(s.excess) AS mean_excess,
           stddev_samp(s.excess) / sqrt(count(*)) AS std_error
    FROM news_days JOIN sessions e USING (ticker, bar_date) JOIN sessions s USING (ticker)
    WHERE s.session - e.session BETWEEN -5 AND 20 AND s.excess IS NOT NULL GROUP BY ALL
)
SELECT *, sum(mean_excess) OVER (
           PARTITION BY tone, signal_strength ORDER BY session_offset) AS cumulative_excess
FROM means"""
