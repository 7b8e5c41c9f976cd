"""Exact branch-and-bound vector search that prunes cells which cannot contain a better chunk.

All members of a cell lie within an angular radius of its centroid. By the triangle inequality, no
member is closer to a query than the angle to the centroid minus that radius. Each query gets an
initial top `k` from its nearest cells, and other cells are scored only if their bound matches or
beats the worst of those hits. Coarse cells are bounded the same way, which prunes all of their
fine cells at once.

Pruning depends on the data: the tighter the clusters, the more cells are skipped.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tickerloom.functions.matrices import to_lists, to_matrix, normalize_rows
from tickerloom.functions.workers import broadcast_per_worker
from tickerloom.operators.approx_search import VectorIndex, route
from tickerloom.operators.cells import Router
from tickerloom.operators.nearest import best_hits, nearest
from tickerloom.operators.search import as_hits, as_probes
from tickerloom.scratch import materialize

INITIAL_PROBES = 2


def bounded_vector_topk(
    index: VectorIndex, queries: DataFrame, k: int = 5, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each query's exact top `k` indexed chunks, ties included, with `carry` columns.

    `chunks_scored` is the total size of the cells that could not be pruned for the query.
    """
    if index.compression:
        raise ValueError("an exact search needs an index that holds its vectors")
    probes = as_probes(queries, index.dimension)
    values_per_query = index.dimension + index.cells.used
    members = index.members.select(
        "chunk_id", "ticker", "article_id", *carry, "embedding", "cell"
    )
    routed = materialize(route(probes, index, k, INITIAL_PROBES))
    initial_hits = materialize(
        nearest(routed, members, k, index.dimension + max(INITIAL_PROBES, k))
    )
    thresholds = initial_hits.filter(col("rank") == k).selectExpr(
        "probe_id", "similarity AS floor"
    )
    rerouted = materialize(
        _remaining_candidate_cells(routed.join(thresholds, "probe_id", "left"), index)
    )
    remaining_hits = nearest(
        rerouted.select(*routed.columns), members, k, values_per_query
    )
    hits = best_hits(initial_hits.union(remaining_hits).drop("rank"), k)
    scored_counts = rerouted.selectExpr("probe_id AS query_id", "chunks_scored")
    return as_hits(hits, carry).join(scored_counts, "query_id")


def _remaining_candidate_cells(probes: DataFrame, index: VectorIndex) -> DataFrame:
    """Replace the visited `cells` with unvisited ones that may reach a similarity of `floor`.

    A null `floor` means all eligible chunks have already been scored for that query.
    """
    sizes = index.cells.sizes
    min_cosines = np.ones(len(index.cells.sizes))
    cell_minimums = index.members.groupBy("cell").agg(F.min("similarity")).toArrow()
    min_cosines[cell_minimums[0].to_numpy()] = cell_minimums[1].to_numpy()
    get_searcher = broadcast_per_worker(
        probes.sparkSession, Router(index.cells.directions).bounded(min_cosines)
    )

    def find_candidates(
        vectors: pa.Array, visited: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        active_rows = np.flatnonzero(thresholds.is_valid())
        unit_vectors = normalize_rows(to_matrix(vectors))[active_rows]
        rows, cells = get_searcher()(unit_vectors, thresholds.drop_null().to_numpy())
        visited_keys = (
            pc.list_parent_indices(visited).to_numpy() << 32 | visited.flatten()
        )
        new_keys = np.setdiff1d(active_rows[rows] << 32 | cells, visited_keys)
        all_keys = np.append(visited_keys, new_keys)
        n_scored = np.bincount(
            all_keys >> 32, sizes[all_keys % 2**32], len(vectors)
        ).astype(np.int64)
        cell_lists = to_lists(new_keys >> 32, new_keys.astype(np.int32), len(vectors))
        return pa.StructArray.from_arrays(
            [cell_lists, n_scored], ["cells", "chunks_scored"]
        )

    candidates = arrow_udf(find_candidates, "cells array<int>, chunks_scored bigint")(
        "vector", "cells", "floor"
    )
    return probes.withColumn("found", candidates).select(
        "probe_id", "vector", "only_ticker", "found.*"
    )
