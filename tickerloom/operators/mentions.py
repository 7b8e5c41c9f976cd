"""Ticker mentions in articles: per-ticker signals and co-mention peer groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tickerloom.functions.json_text import json_records, json_strings
from tickerloom.operators.components import connected_components
from tickerloom.operators.joins import salted_join
from tickerloom.operators.signals import with_same_day_move
from tickerloom.scratch import materialize
from tickerloom.settings import MOVE_THRESHOLD

# Ticker sets larger than this are reduced before pair expansion, which is quadratic.
LARGE_TICKER_SET_SIZE = 16


def _with_mentions(articles: DataFrame) -> DataFrame:
    """Add `mentioned` (each article's distinct tickers) and `insights` parsed from the payload."""

    def parse_insight(raw: Column) -> Column:
        return when(
            raw.startswith("{"), from_json(raw, "ticker string, sentiment string")
        )

    # Parse fields and elements separately so that a malformed one does not affect the others.
    payload_tickers = array_except(json_strings(col("payload"), "tickers"), lit([None]))
    return articles.withColumns(
        {
            "mentioned": array_union(
                array("ticker"), coalesce(payload_tickers, array())
            ),
            "insights": transform(
                json_records(col("payload"), "insights"), parse_insight
            ),
        }
    )


def mention_signals(
    articles: DataFrame, metrics: DataFrame, threshold: float = MOVE_THRESHOLD
) -> DataFrame:
    """Return one signal per article and mentioned ticker, with that ticker's sentiment."""
    parsed = _with_mentions(articles).selectExpr(
        "id",
        "published_utc",
        "mentioned",
        "ticker AS stored_under",
        "insights.ticker AS subjects",
        "insights.sentiment AS sentiments",
    )
    mentions = parsed.withColumn("ticker", explode("mentioned")).selectExpr(
        "id",
        "published_utc",
        "ticker",
        "ticker = stored_under AS is_primary",
        "get(sentiments, int(array_position(subjects, ticker)) - 1) AS sentiment",
    )
    return with_same_day_move(mentions, metrics, threshold).select(
        "article_id",
        "ticker",
        "bar_date",
        "is_primary",
        "sentiment",
        "daily_return",
        "signal_strength",
    )


def peer_groups(articles: DataFrame, min_articles: int = 2) -> DataFrame:
    """Group tickers by connected component of the co-mention graph.

    Two tickers share an edge if at least `min_articles` articles mention both. `group_id` is the
    smallest ticker in the component, and `links` is the ticker's degree.

    Only small ticker sets are expanded directly into pairs. Tickers that appear in exactly the same
    large sets form an equivalence class, and only its representative is paired. A repeated list of
    thousands therefore collapses to one ticker, whichever small sets its members also appear in.
    """
    # Compute the set ID before `explode`; in the same step it would be hashed once per ticker.
    ticker_sets = materialize(
        _with_mentions(articles)
        .groupBy(sort_array("mentioned").alias("tickers"))
        .agg(count("*").alias("articles"), md5(to_json("tickers")).alias("lineup"))
    )
    is_large = size("tickers") > LARGE_TICKER_SET_SIZE
    large_set_members = ticker_sets.filter(is_large).selectExpr(
        "lineup", "articles", "explode(tickers) AS ticker"
    )
    pairs = materialize(_count_co_mentions(ticker_sets.filter(~is_large)))
    degrees = ticker_sets.selectExpr("explode(tickers) AS ticker", "0L AS links")
    edges = small_set_edges = pairs.filter(col("articles") >= min_articles).select(
        "low", "high"
    )
    if not large_set_members.isEmpty():
        ticker_classes = materialize(
            _with_equivalent_tickers(large_set_members, min_articles)
        )
        small_set_edges = materialize(
            _additional_small_set_edges(
                pairs, large_set_members, ticker_classes, min_articles
            )
        )
        large_set_edges, large_set_degrees = _large_set_edges(
            large_set_members, ticker_classes, min_articles
        )
        edges = small_set_edges.union(large_set_edges)
        degrees = degrees.union(large_set_degrees)

    members = materialize(
        degrees.union(small_set_edges.selectExpr("explode(array(low, high))", "1L"))
        .groupBy("ticker")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(edges).toDF("root", "ticker"), "ticker", "left")
        .selectExpr("ticker", "coalesce(root, ticker) AS group_id", "links")
    )
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    grouped = salted_join(members, sizes, ["group_id"], spread_by="ticker")
    return grouped.select("ticker", "group_id", "group_size", "links")


def _large_set_edges(
    large_set_members: DataFrame, ticker_classes: DataFrame, min_articles: int
) -> tuple[DataFrame, DataFrame]:
    """Return connectivity-preserving edges and each ticker's degree, using large sets only."""
    representatives = ticker_classes.filter(
        expr("ticker = first") & (col("articles") >= min_articles)
    )
    reduced_sets = (
        salted_join(
            large_set_members,
            representatives.select("ticker"),
            ["ticker"],
            spread_by="lineup",
        )
        .groupBy("lineup", "articles")
        .agg(sort_array(collect_list("ticker")).alias("tickers"))
        .groupBy("tickers")
        .agg(F.sum("articles").alias("articles"))
    )
    edges = materialize(_co_mention_edges(materialize(reduced_sets), min_articles))
    directed_edges = edges.selectExpr(
        "stack(2, low, high, high, low) AS (first, ticker)"
    )
    neighbour_counts = (
        salted_join(
            directed_edges,
            representatives.select("ticker", "twins"),
            ["ticker"],
            spread_by="first",
        )
        .groupBy("first")
        .agg(F.sum("twins").alias("partners"))
    )
    ticker_counts = salted_join(
        ticker_classes, neighbour_counts, ["first"], spread_by="ticker", how="left"
    )
    star_edges = ticker_classes.filter("ticker != first").select("first", "ticker")
    return edges.union(star_edges), ticker_counts.selectExpr(
        "ticker", "twins - 1 + coalesce(partners, 0)"
    )


def _additional_small_set_edges(
    pairs: DataFrame,
    large_set_members: DataFrame,
    ticker_classes: DataFrame,
    min_articles: int,
) -> DataFrame:
    """Return small-set pairs that reach `min_articles` overall, but not from large sets alone.

    For each pair, look up the more frequent ticker in the large sets of the less frequent one.
    """
    endpoints = pairs.selectExpr("low", "high", "explode(array(low, high)) AS ticker")
    lookups = materialize(
        salted_join(
            endpoints,
            ticker_classes.select("ticker", "articles"),
            ["ticker"],
            spread_by="low, high",
        )
        .groupBy("low", "high")
        .agg(
            expr("min_by(ticker, struct(articles, ticker)) AS ticker"),
            count("*").alias("n"),
        )
        .filter("n = 2")
    )
    large_set_counts = (
        salted_join(
            lookups,
            large_set_members.select("ticker", "lineup"),
            ["ticker"],
            spread_by="low, high",
        )
        .withColumn("ticker", expr("IF(ticker = low, high, low)"))
        .join(large_set_members, ["ticker", "lineup"])
        .groupBy("low", "high")
        .agg(F.sum("articles").alias("in_lists"))
    )
    shortfall = min_articles - coalesce("in_lists", lit(0))
    pair_counts = pairs.join(large_set_counts, ["low", "high"], "left")
    return pair_counts.filter(shortfall.between(1, col("articles"))).select(
        "low", "high"
    )


def _with_equivalent_tickers(mentions: DataFrame, min_articles: int) -> DataFrame:
    """Return each ticker's article count, class representative (`first`) and class size (`twins`)."""
    # The equivalence class key is a 128-bit fingerprint of the sets that contain the ticker.
    # A ticker too rare to have any edge gets a class of its own.
    hashes = [bit_xor(xxhash64(lit(seed), "lineup")) for seed in range(2)]
    article_count = F.sum("articles")
    class_key = struct(*hashes, when(article_count < min_articles, col("ticker")))
    tickers = materialize(
        mentions.groupBy("ticker").agg(
            class_key.alias("company"), article_count.alias("articles")
        )
    )
    classes = tickers.groupBy("company").agg(F.min("ticker"), count("*"))
    classes = classes.toDF("company", "first", "twins")
    return salted_join(tickers, classes, ["company"], spread_by="ticker").drop(
        "company"
    )


def _co_mention_edges(ticker_sets: DataFrame, min_articles: int) -> DataFrame:
    """Return co-mention edges (`low` < `high`) from ticker sets and their article counts.

    A market wrap that mentions thousands of tickers must not yield millions of candidates. A set
    below `min_articles` can only contribute to edges whose tickers also co-occur elsewhere. Each
    ticker is therefore dropped from its largest such set during candidate generation, and that
    set's count is added back afterwards. This is the lossless prefix filter of set-similarity joins.
    """
    meets_threshold = col("articles") >= min_articles
    is_large_and_rare = (size("tickers") > LARGE_TICKER_SET_SIZE) & ~meets_threshold
    if ticker_sets.filter(is_large_and_rare).isEmpty():
        return (
            _count_co_mentions(ticker_sets)
            .filter(meets_threshold)
            .select("low", "high")
        )

    # Compute the set key before `explode`; in the same step it would be hashed once per ticker.
    set_key = expr("struct(size(tickers), sha2(to_json(tickers), 256), articles)")
    keyed_sets = ticker_sets.filter(is_large_and_rare).withColumn("lineup", set_key)
    members = materialize(
        keyed_sets.select("lineup", explode("tickers").alias("ticker"))
    )
    largest_sets = materialize(
        members.groupBy("ticker").agg(F.max("lineup").alias("lineup"))
    )
    reduced_sets = (
        members.join(largest_sets, ["ticker", "lineup"], "left_anti")
        .groupBy("lineup")
        .agg(sort_array(collect_list("ticker")).alias("tickers"))
        .select("tickers", "lineup.articles")
    )
    # Of the two tickers' largest sets, only the smaller can contain both tickers.
    return (
        _count_co_mentions(
            ticker_sets.filter(~is_large_and_rare).unionByName(reduced_sets)
        )
        .join(largest_sets.toDF("low", "of_low"), "low", "left")
        .join(largest_sets.toDF("high", "of_high"), "high", "left")
        .withColumn("lineup", expr("IF(of_low < of_high, of_low, of_high)"))
        .withColumn("ticker", expr("IF(of_low < of_high, high, low)"))
        .join(
            members.withColumn("more", col("lineup.articles")),
            ["ticker", "lineup"],
            "left",
        )
        .withColumn("articles", expr("articles + coalesce(more, 0)"))
        .filter(meets_threshold)
        .select("low", "high")
    )


def _count_co_mentions(ticker_sets: DataFrame) -> DataFrame:
    """Count the `articles` that mention both `low` and `high`.

    Pairs are generated within each row to avoid a self-join. Rebalancing between the two explodes
    spreads the work for a large set across tasks.
    """
    exploded = ticker_sets.select(
        "articles", "tickers", posexplode("tickers").alias("index", "low")
    )
    suffixes = exploded.filter("index + 1 < size(tickers)").selectExpr(
        "articles", "low", "slice(tickers, index + 2, size(tickers)) AS partners"
    )
    return (
        suffixes.hint("rebalance")
        .select("articles", "low", explode("partners").alias("high"))
        .groupBy("low", "high")
        .agg(F.sum("articles").alias("articles"))
    )
