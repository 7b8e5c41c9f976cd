"""Watchlist dashboard views, computed in batch for all users.

To serve one user, pass a watchlist filtered to that user.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    sort_array,
    unix_date,
    when,
)

from tickerloom.functions.times import utc_date
from tickerloom.operators.features import ticker_snapshot, with_percent
from tickerloom.operators.joins import semi_join_keys, salted_join
from tickerloom.operators.ranking import number_rows, top_n
from tickerloom.operators.signals import grade_moves, is_notable
from tickerloom.schemas import WATCHLIST
from tickerloom.scratch import materialize, stage
from tickerloom.settings import MOVE_THRESHOLD

DIGEST_LENGTH = 20

# Date bucket size. Only entries in the same period as a visit are compared with it row by row.
PERIOD_DAYS = 30
_TYPICAL_PERIODS = 100

_IS_UNSEEN = "unix_date(bar_date) >= first_day"

_LATEST_METRIC_COLUMNS = (
    "bar_date",
    "close",
    "daily_return",
    "trend",
    "volatility_20d",
    "drawdown_from_high",
)


def list_watchlist(watchlist: DataFrame) -> DataFrame:
    """Add each symbol's `position` in its user's watchlist, sorted by code point."""
    numbered = number_rows(watchlist, ["email"], ["symbol"], "position")
    return numbered.withColumn("position", col("position").cast("int"))


def watchlist_snapshot(watchlist: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each watched symbol with its latest metrics, display price and recent direction.

    Symbols without bars are retained with status 'pending'.
    """
    latest_metrics = ticker_snapshot(metrics, *_LATEST_METRIC_COLUMNS).select(
        col("ticker").alias("symbol"), *_LATEST_METRIC_COLUMNS, "direction"
    )
    return salted_join(
        watchlist, latest_metrics, ["symbol"], spread_by="email", how="left"
    ).selectExpr(
        *WATCHLIST.columns,
        *_LATEST_METRIC_COLUMNS,
        "coalesce(close, double(latest_price)) AS shown_price",
        "IF(trend IS NULL, 'pending', 'scored') AS status",
        "direction",
    )


def watchlist_coverage(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Count each user's watched symbols that have bars, and list those pending a refresh."""
    scored_symbols = (
        bars.selectExpr("ticker AS symbol")
        .distinct()
        .withColumn("is_scored", lit(True))
    )
    pending_symbol = when(isnull("is_scored"), col("symbol"))
    return (
        salted_join(
            watchlist, scored_symbols, ["symbol"], spread_by="email", how="left"
        )
        .groupBy("email")
        .agg(
            count("*").alias("total"),
            count("is_scored").alias("scored"),
            count(pending_symbol).alias("pending"),
            sort_array(collect_list(pending_symbol)).alias("pending_symbols"),
        )
    )


def moves_since_visit(
    watchlist: DataFrame,
    visits: DataFrame,
    metrics: DataFrame,
    threshold: float = MOVE_THRESHOLD,
    limit: int = DIGEST_LENGTH,
) -> DataFrame:
    """Return the largest notable moves of each user's tickers since their last visit date."""
    return _top_entries_since_visit(
        watchlist, visits, _move_entries(metrics, threshold), limit
    ).drop("article_id")


def headlines_since_visit(
    watchlist: DataFrame,
    visits: DataFrame,
    signals: DataFrame,
    limit: int = DIGEST_LENGTH,
) -> DataFrame:
    """Return the strongest headlines for each user's tickers since their last visit date."""
    return _top_entries_since_visit(
        watchlist, visits, _headline_entries(signals, limit), limit
    )


def visit_digest(
    watchlist: DataFrame,
    visits: DataFrame,
    metrics: DataFrame,
    signals: DataFrame,
    threshold: float = MOVE_THRESHOLD,
    limit: int = DIGEST_LENGTH,
) -> DataFrame:
    """Build the 'move' and 'headline' sections of each user's digest in a single pass."""
    entries = _move_entries(metrics, threshold).unionByName(
        _headline_entries(signals, limit), allowMissingColumns=True
    )
    return _top_entries_since_visit(watchlist, visits, entries, limit).select(
        "email",
        "section",
        "rank",
        "since",
        "ticker",
        "bar_date",
        "daily_return",
        "daily_return_pct",
        "close",
        "trend",
        "article_id",
        "title",
        "signal_strength",
    )


def move_alerts(
    watchlist: DataFrame,
    visits: DataFrame,
    metrics: DataFrame,
    threshold: float = MOVE_THRESHOLD,
) -> DataFrame:
    """Return all notable moves of each user's tickers since their last visit date."""
    columns = ["ticker", "bar_date", "close", "daily_return", "signal_strength"]
    moves = grade_moves(metrics, threshold).filter(is_notable()).select(*columns)
    alerts = salted_join(
        _with_visit_cursor(watchlist, visits), moves, ["ticker"], spread_by="email"
    )
    return alerts.filter(_IS_UNSEEN).select("email", *columns)


def _with_visit_cursor(watchlist: DataFrame, visits: DataFrame) -> DataFrame:
    """Join each watched ticker to its user's visit cursor. Users with no visit get all history."""
    cursors = visits.selectExpr("email", "last_seen_at AS since")
    first_day = coalesce(unix_date(utc_date("since")), lit(-(2**31)))
    return materialize(
        watchlist.selectExpr("email", "symbol AS ticker")
        .join(cursors, "email", "left")
        .withColumn("first_day", first_day)
    )


def _largest_move_order() -> list[Column | str]:
    return [F.abs("daily_return").desc(), "ticker", "bar_date", "article_id"]


def _move_entries(metrics: DataFrame, threshold: float) -> DataFrame:
    return metrics.filter(F.abs("daily_return") >= threshold).selectExpr(
        "'move' AS section",
        "ticker",
        "bar_date",
        "daily_return",
        "close",
        "trend",
        "string(NULL) AS article_id",
    )


def _headline_entries(signals: DataFrame, limit: int) -> DataFrame:
    """Keep the top `limit` notable signals per ticker and day; no others can reach a digest."""
    notable_signals = signals.filter(is_notable()).selectExpr(
        "'headline' AS section",
        "ticker",
        "bar_date",
        "daily_return",
        "article_id",
        "title",
        "signal_strength",
    )
    return top_n(
        notable_signals, ["ticker", "bar_date"], _largest_move_order(), limit
    ).drop("rank")


def _top_entries_since_visit(
    watchlist: DataFrame, visits: DataFrame, entries: DataFrame, limit: int
) -> DataFrame:
    """Return each user's top `limit` entries per section since their last visit date.

    Joining every watcher to every entry of a popular ticker would be quadratic. A user's top
    entries are a subset of the per-ticker top entries, which depend only on the visit date. These
    are computed once per ticker and date, so each watcher joins to at most `limit` per section.

    All lists share one sort order, so the global row number `place` is enough to filter and rank.
    Prices and titles are joined back at the end to keep them out of the intermediate shuffles.
    """
    watchers = _with_visit_cursor(watchlist, visits)
    cursor_key = ["ticker", "first_day"]
    cursors = stage(
        watchers.select(
            *cursor_key, _period_index("first_day").alias("period")
        ).distinct()
    )
    entries = stage(semi_join_keys(entries, cursors.select("ticker")))
    numbered_entries = stage(number_rows(entries, [], _largest_move_order(), "place"))
    unseen = (
        _candidates_by_period(numbered_entries, cursors, limit)
        .join(cursors, ["ticker", "period"])
        .filter(_IS_UNSEEN)
    )
    # `first_day` determines `period`, but including both lets the ranking reuse the join's partitioning.
    top_per_cursor = top_n(unseen, [*cursor_key, "period", "section"], ["place"], limit)
    candidate_lookup = top_per_cursor.select(*cursor_key, "section", "place")
    candidates = salted_join(
        watchers, candidate_lookup, cursor_key, spread_by="email", fan_out=limit
    )
    ranked = top_n(candidates, ["email", "section"], ["place"], limit)
    digest = ranked.select("email", "rank", "since", "place").join(
        numbered_entries, "place"
    )
    columns = ["email", "section", "rank", "since", *entries.drop("section").columns]
    return with_percent(digest.select(*columns), "daily_return")


def _period_index(epoch_day_sql: str) -> Column:
    return expr(f"floor({epoch_day_sql} / {PERIOD_DAYS})")


def _candidates_by_period(
    numbered_entries: DataFrame, cursors: DataFrame, limit: int
) -> DataFrame:
    """For each visit `period`, return its own entries plus the top entries across later periods."""
    period = _period_index("unix_date(bar_date)").alias("period")
    period_entries = numbered_entries.select(
        "ticker", "section", "bar_date", "place", period
    )

    def select_top_entries(df: DataFrame) -> DataFrame:
        return top_n(df, ["ticker", "period", "section"], ["place"], limit).drop("rank")

    visit_periods = cursors.selectExpr("ticker", "period AS visited").distinct()
    fan_out = limit * _TYPICAL_PERIODS
    joined = salted_join(
        visit_periods,
        select_top_entries(period_entries),
        ["ticker"],
        spread_by="visited",
        fan_out=fan_out,
    )
    later_entries = (
        joined.filter("period > visited")
        .withColumn("period", col("visited"))
        .drop("visited")
    )
    return period_entries.unionByName(select_top_entries(later_entries))
