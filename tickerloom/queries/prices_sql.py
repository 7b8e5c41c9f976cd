"""DuckDB SQL equivalents of the queries in `prices`."""

from tickerloom.queries.common_sql import (
    IN_LOOKBACK,
    normalize_symbol,
    percent,
    select_requests,
    rounded,
    classify_strength,
    utc_date,
)


def build_metrics_sql(bars: str) -> str:
    """Build SQL that computes metrics from a table or subquery of bars."""
    return f"""
    SELECT ticker, bar_date, close, daily_return,
           avg(close) OVER last_5 AS ma_5, avg(close) OVER last_20 AS ma_20,
           stddev_samp(daily_return) OVER last_20 * sqrt(252) AS volatility_20d,
           CASE WHEN min(volume) OVER last_20 < max(volume) OVER last_20
                THEN (volume - avg(volume) OVER last_20) / stddev_samp(volume) OVER last_20
           END AS volume_zscore_20d,
           CASE WHEN peak > 0 THEN (close - peak) / peak END AS drawdown_from_high,
           CASE WHEN ma_5 > ma_20 THEN 'up' WHEN ma_5 < ma_20 THEN 'down' ELSE 'flat' END AS trend
    FROM (
        SELECT *, lag(close) OVER history AS previous, max(close) OVER history AS peak,
               CASE WHEN previous > 0 THEN (close - previous) / previous END AS daily_return
        FROM {bars} WINDOW history AS (PARTITION BY ticker ORDER BY bar_date))
    WINDOW last_5 AS (PARTITION BY ticker ORDER BY bar_date ROWS 4 PRECEDING),
           last_20 AS (PARTITION BY ticker ORDER BY bar_date ROWS 19 PRECEDING)"""


TICKER_METRICS = build_metrics_sql("price_bars")

METRICS_BY_RECENCY = f"""(
    SELECT CAST(row_number() OVER (
               PARTITION BY ticker ORDER BY bar_date DESC) AS INTEGER) AS rank, *
    FROM ({TICKER_METRICS}))"""

_PERCENT_COLUMNS = ", ".join(
    f"{percent(name)} AS {name}_pct"
    for name in ("daily_return", "volatility_20d", "drawdown_from_high")
)

LOOKBACK_BARS = f"SELECT * FROM price_bars WHERE {IN_LOOKBACK}"

LATEST_METRICS = f"SELECT * EXCLUDE (rank), {_PERCENT_COLUMNS} FROM {METRICS_BY_RECENCY} WHERE rank = 1"

GRADE_MOVES = f"""
SELECT ticker, bar_date, daily_return, abs(daily_return) AS abs_return,
       {classify_strength("daily_return")} AS signal_strength
FROM ({TICKER_METRICS})"""

METRICS_DIGEST = f"""
SELECT CAST(row_number() OVER (ORDER BY bar_date DESC, ticker) AS INTEGER) AS rank,
       ticker, bar_date, {rounded("close", 2)} AS close, {percent("daily_return")} AS pct,
       {rounded("ma_5", 2)} AS ma_5, {rounded("ma_20", 2)} AS ma_20,
       {percent("volatility_20d", 1)} AS vol_pct, trend
FROM ({TICKER_METRICS}) QUALIFY rank <= 15"""

CLOSE_SERIES = f"""
SELECT ticker, closes, CAST(len(closes) AS INTEGER) AS points,
       CASE WHEN len(closes) < 2 THEN 'insufficient' WHEN closes[-1] > closes[1] THEN 'up'
            WHEN closes[-1] < closes[1] THEN 'down' ELSE 'flat' END AS direction
FROM (
    SELECT ticker, coalesce(list(close ORDER BY bar_date) FILTER (close IS NOT NULL), []) AS closes
    FROM {METRICS_BY_RECENCY} WHERE rank <= 20 GROUP BY ticker)"""

TREND_CROSSOVERS = f"""
WITH metrics AS ({TICKER_METRICS}), reversals AS (
    SELECT * FROM metrics WHERE trend != 'flat'
    QUALIFY trend != lag(trend) OVER (PARTITION BY ticker ORDER BY bar_date)
), spans AS (
    SELECT *, lead(bar_date) OVER (PARTITION BY ticker ORDER BY bar_date) AS next_crossover
    FROM reversals
)
SELECT ticker, bar_date, trend, close,
       (SELECT count(*) FROM price_bars b
        WHERE b.ticker = s.ticker AND b.bar_date >= s.bar_date
          AND (s.next_crossover IS NULL OR b.bar_date < s.next_crossover)) AS sessions_held,
       next_crossover,
       (SELECT count(*) FROM ticker_news_documents d
        WHERE d.ticker = s.ticker AND {utc_date("d.published_utc")} = s.bar_date) AS articles
FROM spans s"""

RECENT_METRICS = f"""
SELECT request_id, m.*, {_PERCENT_COLUMNS}
FROM {select_requests("get_metrics")} r JOIN {METRICS_BY_RECENCY} m ON m.ticker = r.clean
WHERE rank <= coalesce(row_limit, if(surface = 'web', 60, 30))"""

COMPARE_TICKERS = f"""
WITH listed AS (
    SELECT DISTINCT request_id, coalesce(row_limit, 30) AS n, {normalize_symbol("piece")} AS ticker
    FROM (SELECT *, unnest(string_split(symbol, ',')) AS piece FROM {select_requests("compare")})
), periods AS (
    SELECT request_id, ticker, first(close ORDER BY rank) AS latest_close,
           first(trend ORDER BY rank) AS trend,
           first(volatility_20d ORDER BY rank) AS volatility_20d,
           sum(daily_return ORDER BY rank) AS period_return, count(*) AS trading_days
    FROM listed JOIN {METRICS_BY_RECENCY} USING (ticker) WHERE rank <= n GROUP BY ALL
)
SELECT request_id, ticker, CAST(row_number() OVER (PARTITION BY request_id
           ORDER BY period_return DESC NULLS LAST, ticker) AS INTEGER) AS rank,
       latest_close, trend, volatility_20d, {percent("volatility_20d")} AS volatility_20d_pct,
       period_return, trading_days
FROM periods"""
