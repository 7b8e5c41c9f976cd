"""Operational and data quality reports on the store."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tickerloom.functions.vectors import has_direction
from tickerloom.operators.features import with_features
from tickerloom.operators.ingest import lookback_bars
from tickerloom.operators.joins import salted_join
from tickerloom.operators.signals import is_notable
from tickerloom.schemas import PRICE_BARS
from tickerloom.scratch import materialize
from tickerloom.settings import LOOKBACK_DAYS


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct tickers in each table."""
    return union_by_name(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("ticker").alias("ticker_count"),
        )
        for name, df in tables.items()
    )


def store_stats(
    bars: DataFrame,
    metrics: DataFrame,
    articles: DataFrame,
    chunks: DataFrame,
    signals: DataFrame,
) -> DataFrame:
    """Return one row with each table's row count (notable signals only) and the latest bar date."""
    tables = {
        "bars": bars,
        "metrics": metrics,
        "articles": articles,
        "chunks": chunks,
        "signals": signals.filter(is_notable()),
    }
    tagged = union_by_name(
        df.select(
            lit(name).alias("source"), *(["bar_date"] if name == "metrics" else [])
        )
        for name, df in tables.items()
    )
    return tagged.agg(
        *(count_if(col("source") == name).alias(name) for name in tables),
        F.max("bar_date").alias("latest_bar"),
    )


def bar_revisions(
    stored: DataFrame, incoming: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Preview a merge by listing the 'new', 'revised' and 'missing' bars in the lookback window.

    A stored bar counts as missing only if the incoming data has another bar for the same ticker.
    """
    value_columns = PRICE_BARS.updatable

    def prepare_join_side(bars: DataFrame, alias: str) -> DataFrame:
        recent = lookback_bars(bars, as_of, days)
        return recent.select("ticker", "bar_date", struct(*value_columns).alias(alias))

    joined = prepare_join_side(stored, "old").join(
        prepare_join_side(incoming, "new"), ["ticker", "bar_date"], "full"
    )
    was_fetched = bool_or(isnotnull("new")).over(Window.partitionBy("ticker"))
    change_type = (
        when(isnull("old"), "new")
        .when(isnull("new"), when(was_fetched, "missing"))
        .when(expr("old != new"), "revised")
    )
    changed_columns = [
        when(expr(f"change_type = 'revised' AND NOT old.{name} <=> new.{name}"), name)
        for name in value_columns
    ]
    changes = joined.withColumn("change_type", change_type).filter(
        "change_type IS NOT NULL"
    )
    return changes.select(
        "ticker",
        "bar_date",
        "change_type",
        array_compact(array(*changed_columns)).alias("changed_columns"),
        col("old.close").alias("old_close"),
        col("new.close").alias("new_close"),
    )


def metric_warmup_drift(
    bars: DataFrame, as_of: date, days: int = LOOKBACK_DAYS, tolerance: float = 1e-6
) -> DataFrame:
    """Count mismatches between lookback-only and full-history features for each ticker.

    Features are computed, filtered to the lookback window and recomputed with a single shuffle.
    """
    feature_columns = ("ma_20", "volatility_20d", "drawdown_from_high")
    baseline = with_features(bars, col("bar_date") >= as_of - timedelta(days)).select(
        "ticker", "bar_date", "close", "volume", struct(*feature_columns).alias("full")
    )

    def abs_diff(name: str) -> Column:
        return F.abs(col(name) - col(f"full.{name}"))

    def count_mismatches(name: str) -> Column:
        return count_if(
            (isnull(name) != isnull(f"full.{name}")) | (abs_diff(name) > tolerance)
        )

    return (
        with_features(lookback_bars(baseline, as_of, days))
        .groupBy("ticker")
        .agg(
            count("*").alias("slice_rows"),
            count_mismatches("ma_20").alias("ma_20_diffs"),
            count_mismatches("volatility_20d").alias("volatility_diffs"),
            count_mismatches("drawdown_from_high").alias("drawdown_diffs"),
            F.max(abs_diff("drawdown_from_high")).alias("max_drawdown_gap"),
        )
    )


def index_health(articles: DataFrame, chunks: DataFrame) -> DataFrame:
    """Count unindexed articles, orphan and stale chunks, zero vectors and models per ticker.

    Each chunk is reduced to a few flags before the join to avoid shuffling vectors.
    """
    flags = chunks.select(
        "id",
        "article_id",
        "ticker",
        "model_name",
        "embedded_at",
        has_direction("embedding").alias("has_direction"),
    )
    synced = articles.selectExpr("id AS article_id", "synced_at")
    chunk_stats = salted_join(
        flags, synced, ["article_id"], spread_by="id", how="left"
    ).selectExpr(
        "ticker",
        "1 AS chunks",
        "int(synced_at IS NULL) AS orphan_chunks",
        "int(embedded_at < synced_at) AS stale_chunks",
        "int(NOT has_direction) AS zero_vectors",
        "model_name",
    )
    indexed = chunks.selectExpr("article_id AS id", "true AS is_indexed").distinct()
    article_stats = articles.join(indexed, "id", "left").selectExpr(
        "ticker", "1 AS articles", "int(is_indexed IS NULL) AS unindexed_articles"
    )
    stats = union_by_name([article_stats, chunk_stats])
    count_columns = [
        name for name in stats.columns if name not in ("ticker", "model_name")
    ]
    return stats.groupBy("ticker").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns),
        count_distinct("model_name").alias("models"),
    )


def universe_freshness(
    watchlist: DataFrame, bars: DataFrame, articles: DataFrame
) -> DataFrame:
    """Report watcher count, price staleness and gaps, and latest article time per watched symbol.

    A session is a date on which any ticker has a bar.
    """
    # One row per date keeps both this unpartitioned window and the broadcasts below small.
    calendar = materialize(
        bars.select("bar_date")
        .distinct()
        .withColumn("age", row_number().over(Window.orderBy(desc("bar_date"))) - 1)
    )

    def build_age_lookup(name: str) -> DataFrame:
        return broadcast(
            calendar.selectExpr(f"bar_date AS {name}", f"bigint(age) AS {name}_age")
        )

    prices = (
        bars.groupBy(col("ticker").alias("symbol"))
        .agg(
            F.min("bar_date").alias("first_bar"),
            F.max("bar_date").alias("last_bar"),
            count("*").alias("bars"),
        )
        .join(build_age_lookup("first_bar"), "first_bar")
        .join(build_age_lookup("last_bar"), "last_bar")
    )
    news = articles.groupBy(col("ticker").alias("symbol")).agg(
        F.max("published_utc").alias("last_article")
    )
    watcher_counts = watchlist.groupBy("symbol").agg(count("*").alias("watchers"))
    return (
        watcher_counts.join(prices, "symbol", "left")
        .join(news, "symbol", "left")
        .selectExpr(
            "symbol",
            "watchers",
            "last_bar",
            "last_bar_age AS sessions_behind",
            "first_bar_age - last_bar_age + 1 - bars AS missing_sessions",
            "last_article",
        )
    )
