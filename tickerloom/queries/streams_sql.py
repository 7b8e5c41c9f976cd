"""DuckDB SQL equivalents of the final tables produced by the jobs in `streams`."""

from tickerloom.queries.common_sql import classify_strength, utc_date
from tickerloom.queries.landing_sql import (
    LAST_ARTICLE_DELIVERY,
    LAST_BAR_DELIVERY,
    PARSE_BARS,
    PARSE_NEWS,
)
from tickerloom.queries.prices_sql import build_metrics_sql
from tickerloom.queries.refresh_sql import REFRESH_METRICS, REFRESH_SIGNALS
from tickerloom.queries.users_sql import REPLAY_WATCHLIST_REQUESTS, unseen

STREAM_BARS_UPSERT = f"""
WITH delivered AS (
    SELECT ticker, bar_date, open, high, low, close, volume, vwap, fetched_at AS ingested_at
    FROM ({PARSE_BARS}) QUALIFY {LAST_BAR_DELIVERY}
)
FROM delivered UNION ALL FROM price_bars ANTI JOIN delivered USING (ticker, bar_date)"""

STREAM_METRICS = build_metrics_sql(f"({STREAM_BARS_UPSERT})")

STREAM_MOVE_ALERTS = f"""
SELECT email, ticker, bar_date, close, daily_return, {classify_strength("daily_return")} AS signal_strength
FROM {unseen(REFRESH_METRICS)}"""

STREAM_SIGNALS = REFRESH_SIGNALS

STREAM_NEWS_UPSERT = f"""
WITH delivered AS (FROM ({PARSE_NEWS}) WHERE id IS NOT NULL),
newest AS (FROM delivered QUALIFY {LAST_ARTICLE_DELIVERY}), inserted AS (
    FROM ticker_news_documents UNION ALL
    SELECT * EXCLUDE (response_id, position, fetched_at), fetched_at
    FROM delivered ANTI JOIN ticker_news_documents USING (id)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at, ticker, response_id, position) = 1
)
SELECT i.* REPLACE (n.title AS title, n.description AS description, n.sentiment AS sentiment,
                    n.fetched_at AS synced_at)
FROM inserted i JOIN newest n USING (id)
UNION ALL FROM inserted ANTI JOIN newest USING (id)"""

STREAM_NEWS_COUNTS = f"""
SELECT ticker, {utc_date("published_utc")} AS bar_date, count(DISTINCT id) AS articles,
       count(*) AS deliveries, min(fetched_at) AS first_fetched_at
FROM ({PARSE_NEWS}) WHERE id IS NOT NULL AND published_utc IS NOT NULL GROUP BY ALL"""

STREAM_WATCHLIST_STATE = REPLAY_WATCHLIST_REQUESTS
