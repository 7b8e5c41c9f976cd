"""Approximate nearest neighbour search with an inverted file (IVF) index (Jégou et al., 2011).

Only candidate selection is approximate: every reported cosine similarity is exact, and no query
returns fewer hits than it would in an exact search.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, struct

from tickerloom.functions.matrices import positions_by_value, row_blocks, to_lists
from tickerloom.operators.cells import Cells, make_cell_ranker
from tickerloom.operators.joins import salted_join
from tickerloom.operators.nearest import nearest, rescore
from tickerloom.operators.quantization import Quantizer
from tickerloom.operators.search import as_hits, as_probes
from tickerloom.schemas import EMBEDDING_DIMENSION
from tickerloom.scratch import materialize

# Candidates per hit to shortlist from the quantized codes before exact rescoring.
SHORTLIST_PER_HIT = 10


@dataclass(frozen=True)
class Compression:
    """The quantizer of a compressed index, and a `fetch` callback to load chunks by `chunk_id`."""

    quantizer: Quantizer
    fetch: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. `members` holds the chunks and their `cell`, with `id` renamed to `chunk_id`.

    If `compression` is set, members store a quantized `code` instead of their vector and text.
    """

    cells: Cells
    members: DataFrame
    compression: Compression | None = None

    @property
    def dimension(self) -> int:
        return self.cells.centres.shape[1] or EMBEDDING_DIMENSION

    @property
    def default_probes(self) -> int:
        """Default probe count. It grows with the index, but the fraction of chunks scored falls."""
        return max(1, math.ceil(1.5 * math.sqrt(self.cells.used)))


def approx_vector_topk(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    probes: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each query's top `k` chunks from its `probes` nearest cells, with `carry` columns.

    Only cells with eligible chunks count, and more are probed until they contain `k` such chunks.
    Probing every cell gives an exact result unless the index is compressed, in which case the
    codes select a shortlist and only those chunks' vectors are fetched and rescored.
    """
    probes = index.default_probes if probes is None else probes
    if probes < 1:
        raise ValueError(f"probes must be positive, got {probes}")
    query_df = as_probes(queries, index.dimension)
    columns = ["chunk_id", "ticker", "article_id"]
    routed = route(query_df, index, k, probes)
    values_per_query = index.dimension + min(max(probes, k), index.cells.used)
    if index.compression is None:
        members = index.members.select(*columns, *carry, "embedding", "cell")
        return as_hits(nearest(routed, members, k, values_per_query), carry)
    decoded = index.compression.quantizer.decode("code").alias("embedding")
    members = index.members.select("chunk_id", "ticker", decoded, "cell")
    shortlists = nearest(routed, members, SHORTLIST_PER_HIT * k, values_per_query)
    pairs = materialize(shortlists.select("probe_id", "chunk_id"))
    chunks = index.compression.fetch(pairs.select("chunk_id")).select(
        *columns, *carry, "embedding"
    )
    return as_hits(rescore(pairs, query_df, chunks, k), carry)


def route(queries: DataFrame, index: VectorIndex, k: int, probes: int) -> DataFrame:
    """Add the `cells` to search for each query: the nearest ones that contain eligible chunks.

    Only queries with a ticker filter are joined to the list of cells containing that ticker.
    """
    rank_cells = make_cell_ranker(queries.sparkSession, index.cells)
    sizes = index.cells.sizes

    def select_cells(
        vectors: pa.Array, tickers: pa.Array, cells: pa.Array, counts: pa.Array
    ) -> pa.Array:
        query_rows, cell_ids = [], []
        ticker_codes = tickers.dictionary_encode().indices.fill_null(-1).to_numpy()
        for ticker_code, rows in positions_by_value(ticker_codes).items():
            eligible_counts = sizes if ticker_code < 0 else np.zeros_like(sizes)
            if cells[rows[0]].is_valid:
                eligible_counts[cells[rows[0]].values] = counts[rows[0]].values
            ranked = rank_cells(vectors.take(rows), max(probes, k), eligible_counts > 0)
            is_needed = (
                eligible_counts[ranked].cumsum(axis=1) - eligible_counts[ranked] < k
            )
            is_needed[:, :probes] = True
            query_rows.append(rows.repeat(is_needed.sum(axis=1)))
            cell_ids.append(ranked[is_needed])
        return to_lists(
            np.concatenate(query_rows), np.concatenate(cell_ids), len(vectors)
        )

    ticker_cells = (
        index.members.join(
            queries.selectExpr("only_ticker AS ticker"), "ticker", "left_semi"
        )
        .groupBy(col("ticker").alias("only_ticker"), "cell")
        .count()
        .groupBy("only_ticker")
        .agg(collect_list(struct("cell", "count")).alias("held"))
    )
    cells = arrow_udf(select_cells, "array<int>")(
        "vector", "only_ticker", "held.cell", "held.count"
    )
    joined = salted_join(
        queries, ticker_cells, ["only_ticker"], spread_by="probe_id", how="left"
    )
    return joined.select(*queries.columns, cells.alias("cells"))


def search_recall(index: VectorIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Measure recall and the fraction of chunks scored at 1, 2, 4, ... probes.

    Ticker filters are ignored. A true neighbour is returned if and only if its cell is probed, so
    one exact search plus each query's cells at each probe count gives the whole curve. Requires
    an uncompressed index.
    """
    n_cells = index.cells.used
    sizes = index.cells.sizes
    probe_counts = np.unique(
        np.minimum(2 ** np.arange(n_cells.bit_length() + 1), n_cells)
    ).tolist()
    rank_cells = make_cell_ranker(queries.sparkSession, index.cells)

    def compute_stats(block: pa.RecordBatch, n_probes: int) -> dict[str, int]:
        probed = rank_cells(block["vector"], n_probes)
        probed_keys = np.arange(len(block))[:, None] << 32 | probed
        true_keys = (
            pc.list_parent_indices(block["homes"]).to_numpy() << 32
            | block["homes"].flatten()
        )
        return {
            "probes": n_probes,
            "queries": len(block),
            "neighbours": len(true_keys),
            "found": np.isin(true_keys, probed_keys).sum(),
            "scored": sizes[probed].sum(),
        }

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows] for batch in batches for rows in row_blocks(len(batch), n_cells)
        ):
            yield pa.RecordBatch.from_pylist(
                [compute_stats(block, n) for n in probe_counts]
            )

    query_df = as_probes(queries.withColumn("ticker", lit("")), index.dimension)
    members = index.members.select("chunk_id", "ticker", "embedding", "cell")
    exact_hits = nearest(query_df, members, k, index.dimension)
    neighbour_cells = exact_hits.groupBy("probe_id").agg(
        collect_list("cell").alias("homes")
    )
    schema = (
        "probes bigint, queries bigint, neighbours bigint, found bigint, scored bigint"
    )
    return (
        query_df.join(neighbour_cells, "probe_id")
        .mapInArrow(evaluate_partition, schema)
        .groupBy(col("probes").cast("int").alias("probes"))
        .agg(
            lit(n_cells).alias("cells"),
            F.sum("queries").alias("queries"),
            (F.sum("found") / F.sum("neighbours")).alias("recall"),
            (F.sum("scored") / F.sum("queries") / int(sizes.sum())).alias(
                "share_scored"
            ),
        )
    )
