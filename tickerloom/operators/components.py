"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from tickerloom.operators.joins import salted_join
from tickerloom.scratch import stage

# Number of edges a task buffers in memory at a time.
BLOCK_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (`low` < `high`) to one edge from each node to its component's minimum node.

    The iteration count is logarithmic in the longest chain. Each iteration is checkpointed to a
    table, so losing an executor recomputes only one step and query plans do not grow.
    """
    # Reading the first result back coalesces its small files, so the second pass gets full blocks.
    edges = _combine_edges_locally(_combine_edges_locally(edges.select("low", "high")))
    while not _has_converged(edges):
        edges = _combine_edges_locally(
            _small_star(_combine_edges_locally(_large_star(edges)))
        )
    return edges.distinct()


def _with_min_neighbour(neighbours: DataFrame) -> DataFrame:
    min_nodes = neighbours.groupBy("node").agg(
        F.min(least("node", "other")).alias("smallest")
    )
    return salted_join(neighbours, min_nodes, ["node"], spread_by="other")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = edges.selectExpr("stack(2, low, high, high, low) AS (node, other)")
    larger = _with_min_neighbour(neighbours).filter("other > node")
    return larger.selectExpr("smallest AS low", "other AS high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    smaller = _with_min_neighbour(edges.selectExpr("high AS node", "low AS other"))
    return smaller.selectExpr(
        "smallest AS low", "IF(other = smallest, node, other) AS high"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node points to at most one root and no root has a parent."""
    roots = edges.selectExpr("stack(2, high, low, low, low) AS (node, root)")
    conflicts = roots.groupBy("node").agg(
        expr("min(root) != max(root)").alias("undecided")
    )
    return conflicts.filter("undecided").isEmpty()


def _combine_edges_locally(edges: DataFrame) -> DataFrame:
    """Reduce each block of edges to one edge per node, like a map-side combine before a shuffle."""
    return stage(edges.mapInArrow(_reduce_edge_blocks, edges.schema))


def _reduce_edge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += batch.num_rows
        if n_edges >= BLOCK_EDGES:
            yield _local_components(pa.concat_batches(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _local_components(pa.concat_batches(buffer))


def _local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Find connected components in memory with a vectorized union-find.

    Links each root to its smallest adjacent root and compresses paths until no edge spans trees.
    """
    endpoints = pa.concat_arrays(edges.columns)
    nodes = endpoints.unique().sort()
    pairs = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    roots = np.arange(len(nodes))
    while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        pairs = roots[pairs]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(roots[leaves]), nodes.take(leaves)], schema=edges.schema
    )
