"""A k-NN graph of passages, seeded by cell search and refined by NN-descent (Dong et al., 2011).

An exact search on a sample of passages provides ground truth, which is used to estimate how many
cells each passage must probe. If that number is small enough, one join builds the whole graph.

Otherwise NN-descent refines it, assuming that a neighbour's neighbour is likely to be a neighbour.
Each round runs a local join around every passage (the pivot), comparing its neighbours and some of
its reverse neighbours pairwise. This repeats until the sample's recall is high enough. When recall
plateaus, more cells are probed, so even unclustered vectors reach the target.
"""

import logging
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    every,
    explode,
    expr,
    get,
    lit,
    pmod,
    some,
    xxhash64,
)

from tickerloom.functions.matrices import (
    from_binary,
    positions_by_value,
    to_binary,
    to_matrix,
    normalize_rows,
)
from tickerloom.functions.pieces import sliced_arrow_udf
from tickerloom.functions.vectors import has_direction
from tickerloom.operators.cells import Cells, cell_lookup_array, with_nearest_cells
from tickerloom.operators.joins import salted_join
from tickerloom.operators.nearest import best_hits, nearest, nearest_by_regions, rescore
from tickerloom.operators.ranking import top_n
from tickerloom.scratch import materialize, stage

log = logging.getLogger(__name__)

# Number of passages sampled to measure recall against an exact search of all passages.
AUDITED_PASSAGES = 1_000

# Extra neighbours beyond `k` per sampled passage, to estimate what a search returns after a miss.
_RUNNERS_UP = 30

# Neighbours kept per passage during refinement. A local join compares up to twice as many.
DEGREE = 16

# Nearby pivots (the `host` column) share a tile, so each candidate vector is shuffled once per tile.
HOSTS_PER_TILE = 4_096
_MEETINGS_AT_ONCE = 128

FIRST_PROBES = 2
WIDENING = 3

# NN-descent continues while each round closes more than this fraction of the gap to full recall.
MIN_PROGRESS = 0.15

# Error tolerance for cosine similarity, since local joins use float16 vectors.
_ROUNDING = 1e-4

_EDGE = "probe_id string, chunk_id string, similarity double"


def related_passages(
    chunks: DataFrame,
    cells: Cells,
    k: int = 3,
    probes: int | None = None,
    min_recall: float = 0.9,
    max_loss: float = 0.025,
) -> DataFrame:
    """Return `k` approximate neighbours from other articles for each chunk with a non-zero vector.

    The reported cosine similarities are exact. The graph is refined until, with a margin of three
    standard errors, recall reaches `min_recall` and mean similarity is at most `max_loss` below an
    exact search. If `probes` is set, that many cells are searched and refinement is skipped.
    """
    passages = chunks.filter(has_direction("embedding")).selectExpr(
        "id AS chunk_id", "article_id", "embedding"
    )
    routed = stage(
        with_nearest_cells(passages, "embedding", cells, probes or FIRST_PROBES)
    )
    assigned = routed.withColumn("cell", get("cells", 0)).drop("cells")
    members = _prune_duplicate_vectors(assigned, cells, k)
    queries = routed.selectExpr(
        "chunk_id AS probe_id",
        "embedding AS vector",
        "article_id AS not_article",
        "cells",
    )
    count = routed.count()
    dimension = cells.centres.shape[1]
    if probes or cells.used <= FIRST_PROBES:
        graph = stage(_cell_neighbours(queries, members, cells, k))
    else:
        evaluator = _RecallEvaluator(
            queries.drop("cells"), members, count, k, dimension
        )
        graph = _refine_graph(queries, members, cells, evaluator, min_recall, max_loss)

    complete_ids = graph.filter(col("rank") == k).select("probe_id")
    if complete_ids.count() < count:
        incomplete_queries = materialize(
            queries.drop("cells").join(complete_ids, "probe_id", "left_anti")
        )
        exact = nearest(incomplete_queries, members.drop("cell"), k, dimension)
        graph = graph.join(complete_ids, "probe_id", "left_semi").unionByName(
            exact.drop("article_id")
        )
    return graph.selectExpr(
        "probe_id AS chunk_id", "rank", "chunk_id AS neighbor_id", "similarity"
    )


class _RecallEvaluator:
    """Evaluate graphs against the exact `k` neighbours of a sample drawn from `count` passages."""

    def __init__(
        self, queries: DataFrame, members: DataFrame, count: int, k: int, dimension: int
    ) -> None:
        self.k = k
        is_sampled = pmod(xxhash64("probe_id"), count) < AUDITED_PASSAGES
        self._sample = stage(queries.filter(is_sampled))
        self._near = stage(nearest(self._sample, members, k + _RUNNERS_UP, dimension))
        exact = self._near.filter(col("rank") <= k)
        min_similarity_expr = "min(similarity) OVER (PARTITION BY probe_id) AS floor"
        self._best = stage(
            exact.selectExpr(
                "probe_id", "rank", "similarity AS best", min_similarity_expr
            )
        )

    def forecast(self, cells: Cells, probes: int) -> tuple[float, float]:
        """Estimate the worst-case `judge` result for a search of the `probes` nearest cells."""
        routed = with_nearest_cells(self._sample, "vector", cells, probes)
        routes = materialize(routed.select("probe_id", "cells"))
        reachable = self._near.join(routes, "probe_id").filter(
            "array_contains(cells, cell)"
        )
        return self.judge(
            best_hits(reachable.select("probe_id", "chunk_id", "similarity"), self.k)
        )

    def judge(self, graph: DataFrame) -> tuple[float, float]:
        """Return a lower confidence bound on recall and an upper one on mean similarity loss."""
        margin = "3 * stddev_pop({}) / sqrt(count(*))"
        sampled_edges = graph.join(
            broadcast(self._best), ["probe_id", "rank"], "left_semi"
        )
        return (
            self._best.join(sampled_edges, ["probe_id", "rank"], "left")
            .fillna({"similarity": -1.0})
            .groupBy("probe_id")
            .agg(
                expr(f"avg(int(similarity > floor - {_ROUNDING})) AS recall"),
                expr("avg(best - similarity) AS loss"),
            )
            .selectExpr(
                f"coalesce(avg(recall) - {margin.format('recall')}, 1)",
                f"coalesce(avg(loss) + {margin.format('loss')}, 0)",
            )
            .first()
        )


def _find_probe_count(
    cells: Cells, evaluator: _RecallEvaluator, min_recall: float, max_loss: float
) -> int | None:
    """Return a probe count that meets the targets without NN-descent, or None if it is too high."""
    probes = FIRST_PROBES
    max_probes = min(cells.used // 8, 4 * math.isqrt(cells.used))
    while probes <= max_probes:
        recall, loss = evaluator.forecast(cells, probes)
        if recall >= min_recall and loss <= max_loss:
            return probes
        probes = math.ceil(1.5 * probes)
    return None


def _refine_graph(
    queries: DataFrame,
    members: DataFrame,
    cells: Cells,
    evaluator: _RecallEvaluator,
    min_recall: float,
    max_loss: float,
) -> DataFrame:
    """Return each passage's top `k` neighbours, refined to meet the recall and loss targets."""

    def search_cells(probes: int, k: int) -> DataFrame:
        if probes == FIRST_PROBES:
            return _cell_neighbours(queries, members, cells, k)
        rerouted = with_nearest_cells(queries, "vector", cells, probes)
        return _cell_neighbours(stage(rerouted), members, cells, k)

    required_probes = _find_probe_count(cells, evaluator, min_recall, max_loss)
    degree, probes, previous_recall, rounds = (
        max(DEGREE, evaluator.k),
        required_probes or FIRST_PROBES,
        None,
        0,
    )
    graph = stage(
        search_cells(probes, evaluator.k if required_probes else degree).withColumn(
            "is_new", lit(True)
        )
    )
    while probes < cells.used:
        recall, loss = evaluator.judge(graph)
        log.info(
            "%d probes and %d rounds give a recall of %.3f or more",
            probes,
            rounds,
            recall,
        )
        if recall >= min_recall and loss <= max_loss:
            break
        if previous_recall is None or recall - previous_recall > MIN_PROGRESS * (
            1 - previous_recall
        ):
            previous_recall, rounds = recall, rounds + 1
            candidate_edges = _nn_descent_round(graph, queries, cells, degree)
        else:
            previous_recall, probes = None, probes * WIDENING
            candidate_edges = search_cells(probes, degree).drop("rank")
        edges = graph.drop("rank").unionByName(
            candidate_edges.withColumn("is_new", lit(True))
        )
        merged = edges.groupBy("probe_id", "chunk_id").agg(
            F.max("similarity").alias("similarity"), every("is_new").alias("is_new")
        )
        graph = stage(best_hits(merged, degree))
    top_edges = graph.filter(col("rank") <= evaluator.k).drop("is_new")
    if not rounds:
        return top_edges
    vectors = queries.selectExpr("probe_id AS chunk_id", "vector AS embedding")
    return stage(
        rescore(top_edges.select("probe_id", "chunk_id"), queries, vectors, evaluator.k)
    )


def _cell_neighbours(
    queries: DataFrame, members: DataFrame, cells: Cells, k: int
) -> DataFrame:
    return nearest_by_regions(queries, members, cells, k).drop("article_id", "cell")


def _nn_descent_round(
    graph: DataFrame, queries: DataFrame, cells: Cells, degree: int
) -> DataFrame:
    """Run one round of local joins and return edges that improve on a passage's worst neighbour.

    Each pivot uses only its `degree` closest reverse neighbours. Neighbourhoods without a new edge
    are skipped.
    """
    edges = graph.drop("rank")
    reverse_edges = best_hits(
        edges.toDF("chunk_id", "probe_id", "similarity", "is_new"), degree
    )
    pivot = xxhash64("probe_id").alias("host")
    nearest_cell = col("cells")[0]
    salt = pmod(
        pivot, cell_lookup_array(cells.sizes // HOSTS_PER_TILE + 1)[nearest_cell]
    )
    tile = (
        salt * len(cells.sizes)
        + cell_lookup_array(cells.regions(HOSTS_PER_TILE))[nearest_cell]
    )
    candidates = stage(
        edges.unionByName(reverse_edges.drop("rank"))
        .groupBy(pivot)
        .agg(collect_set("chunk_id").alias("guests"), some("is_new").alias("is_due"))
        .filter("is_due")
        .join(queries.select(pivot, tile.alias("tile")), "host")
        .select("tile", "host", explode("guests").alias("probe_id"))
        .repartition("tile")
        .groupBy("tile", "probe_id")
        .agg(collect_set("host").alias("hosts"))
    )
    thresholds = graph.filter(col("rank") == degree).selectExpr(
        "probe_id", "similarity AS floor"
    )
    packed_vector = sliced_arrow_udf(_halved, "binary")("vector").alias("unit")
    node_attributes = queries.select("probe_id", "not_article", packed_vector).join(
        thresholds, "probe_id", "left"
    )
    return (
        salted_join(candidates, node_attributes, ["probe_id"], spread_by="tile")
        .groupBy("tile")
        .applyInArrow(lambda rows: _local_join_tile(rows, degree), _EDGE)
    )


def _halved(vectors: pa.Array) -> pa.Array:
    return to_binary(normalize_rows(to_matrix(vectors)).astype(np.float16))


def _local_join_tile(tile: pa.Table, degree: int) -> pa.Table:
    """Run a tile's local joins and keep the top `degree` candidate edges per passage."""
    tile = tile.sort_by("probe_id")
    pivots = tile["hosts"].combine_chunks()
    candidate_rows = pc.list_parent_indices(pivots).to_numpy()
    neighbourhoods = positions_by_value(pivots.flatten().to_numpy()).values()
    # Pad neighbourhoods to equal width by repeating entries; the pairs are deduplicated below.
    width = max(map(len, neighbourhoods))
    padded_rows = candidate_rows[
        np.stack([np.resize(positions, width) for positions in neighbourhoods])
    ]
    articles = tile["not_article"].combine_chunks().dictionary_encode()
    articles = articles.indices.fill_null(-1).to_numpy()
    thresholds = tile["floor"].fill_null(-2.0).to_numpy()

    candidate_edges = []
    for batch_rows in np.array_split(
        padded_rows, math.ceil(len(padded_rows) / _MEETINGS_AT_ONCE)
    ):
        float16_vectors = from_binary(tile["unit"].take(batch_rows.ravel()), np.float16)
        unit_vectors = float16_vectors.astype(np.float32).reshape(*batch_rows.shape, -1)
        batch_articles = articles[batch_rows]
        scores = unit_vectors @ unit_vectors.swapaxes(1, 2)
        is_better = scores > thresholds[batch_rows][:, :, None]
        group, src, dst = np.nonzero(
            is_better & (batch_articles[:, :, None] != batch_articles[:, None])
        )
        pairs = batch_rows[group, src] << 32 | batch_rows[group, dst]
        candidate_edges.append(
            _top_distinct_pairs(pairs, scores[group, src, dst], degree)
        )
    pairs, similarity = _top_distinct_pairs(
        *map(np.concatenate, zip(*candidate_edges)), degree
    )
    endpoints = (tile["probe_id"].take(rows) for rows in (pairs >> 32, pairs % 2**32))
    return pa.table(
        [*endpoints, similarity.astype(np.float64)],
        ["probe_id", "chunk_id", "similarity"],
    )


def _top_distinct_pairs(
    pairs: np.ndarray, similarity: np.ndarray, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate packed pairs and keep the top `degree` per source (the upper 32 bits)."""
    pairs, first_indices = np.unique(pairs, return_index=True)
    sources = pairs >> 32
    similarity = similarity[first_indices]
    ranks = np.arange(len(pairs)) - sources.searchsorted(sources)
    top_indices = np.lexsort((-similarity, sources))[ranks < degree]
    return pairs[top_indices], similarity[top_indices]


def _prune_duplicate_vectors(members: DataFrame, cells: Cells, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any top-`k` result.

    A heavily duplicated passage would otherwise cause a quadratic number of comparisons. Ties go to
    the smallest IDs and each query excludes only one article, so keeping a vector's first `k` IDs
    per article, and the first 2`k` of those, gives the same neighbours.
    """
    if not cells.crowded:
        return members
    in_oversized_cell = col("cell").isin(cells.crowded)
    # Two hashes make a 128-bit fingerprint, far cheaper to sort by than the vector itself.
    fingerprint = {
        "_high": xxhash64("embedding"),
        "_low": xxhash64(lit(1), "embedding"),
    }
    fingerprinted = members.filter(in_oversized_cell).withColumns(fingerprint)
    per_article = top_n(
        fingerprinted, [*fingerprint, "article_id"], ["chunk_id"], k
    ).drop("rank")
    pruned = top_n(per_article, list(fingerprint), ["chunk_id"], 2 * k).select(
        *members.columns
    )
    return members.filter(~in_oversized_cell).unionByName(materialize(pruned))
