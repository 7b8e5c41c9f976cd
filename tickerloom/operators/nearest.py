"""The cosine k-nearest-neighbour join used by every search.

*Probes* are the queries, with columns `probe_id` and `vector`. Their optional filter columns are
`only_ticker` (if not null, match only that ticker) and `not_article` (exclude that article).
*Members* are the candidates, with `chunk_id`, `embedding` and the columns those filters need. Any
other member columns are passed through.

Each task scores a block of probes against a block of members with one matrix product and keeps a
running top `k` per probe, so the cross join is never materialized. Spark merges the partial results.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    desc_nulls_last,
    explode,
    expr,
    lit,
    transform,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tickerloom.functions.encoders import Encoder, embed, load_vectorizer
from tickerloom.functions.matrices import (
    best_columns,
    positions_by_value,
    round_half_away,
    row_dots,
    to_matrix,
    normalize_rows,
)
from tickerloom.functions.pieces import pieces
from tickerloom.functions.vectors import cosine
from tickerloom.operators.cells import Cells, cell_lookup_array
from tickerloom.operators.joins import salted_join
from tickerloom.operators.ranking import top_n
from tickerloom.scratch import materialize

# Probes are broadcast only if they contain at most this many values (32 MB).
MAX_BROADCAST_VALUES = 8_000_000

# Target maximum number of rows on each side (probes and members) of a tile.
TILE_ROWS = 16_384
MAX_SPLIT_CELLS = 100_000

# Maximum members from nearby cells packed into one tile. Their probes outnumber them.
REGION_ROWS = TILE_ROWS // 2

# Maximum number of members that a scan embeds at a time before scoring them.
_ENCODED_ROWS = 2_048

# Scores equal to this many decimal places are tied; ties go to the smaller chunk ID.
_TIE_PLACES = 10

# Sentinel below any cosine similarity, so that zero vectors rank last.
_NO_SCORE = -2.0

# Maps each cell to the row indices of its probes. None means an exhaustive search.
_Routes = dict[int, np.ndarray] | None


def nearest(
    probes: DataFrame,
    members: DataFrame,
    k: int,
    values_per_probe: int,
    decimals: int | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Return the `k` nearest members for each probe, with `similarity` and `rank`.

    If the probes have a `cells` column, only members whose `cell` is in it are searched. With
    `decimals`, similarities are rounded before ranking. With an `encoder`, members provide `text`
    instead of `embedding` and are scored by its unnormalized embedding.

    A small probe set is broadcast, and the members are scanned once without a shuffle. A larger
    one uses a tiled join.
    """
    max_broadcast_rows = MAX_BROADCAST_VALUES // values_per_probe
    collected_probes = probes.limit(max_broadcast_rows + 1).toArrow()
    if collected_probes.num_rows <= max_broadcast_rows:
        schema = _hit_schema(
            probes, members if encoder is None else members.drop("text")
        )
        return best_hits(
            _scan(collected_probes, members, schema, k, decimals, encoder), k
        )
    if encoder is not None:
        # Embed up front, since each member is replicated across several tiles.
        vector = embed("text", encoder, unit_length=False)
        members = members.withColumn("embedding", vector).drop("text")
    probes = materialize(probes)
    if "cells" in probes.columns:
        probes = probes.withColumn("_cell", explode("cells")).drop("cells")
        members = members.withColumn("_cell", col("cell"))
    elif "only_ticker" not in probes.columns:
        probes, members = (
            side.withColumn("_cell", lit(0)) for side in (probes, members)
        )
    else:
        # Filtered probes join on their ticker; unfiltered probes share the empty-string key.
        probes = probes.withColumn("_cell", expr("coalesce(only_ticker, '')"))
        members = members.withColumn(
            "_cell", expr("explode(array_distinct(array('', ticker)))")
        )
    return nearest_within_cells(probes, members, k, decimals)


def nearest_within_cells(
    probes: DataFrame, members: DataFrame, k: int, decimals: int | None = None
) -> DataFrame:
    """Like `nearest`, but compare each probe row only with members in the same `_cell`.

    Oversized cells are split on both sides into a grid of tiles, which bounds task memory
    regardless of skew. Both inputs are read twice.
    """
    sides = probes.selectExpr("_cell", "true AS is_probe").union(
        members.selectExpr("_cell", "false AS is_probe")
    )
    tile_counts = (
        sides.groupBy("_cell")
        .agg(
            expr(f"int(ceil(count_if(is_probe) / {TILE_ROWS})) AS _probe_tiles"),
            expr(f"int(ceil(count_if(NOT is_probe) / {TILE_ROWS})) AS _member_tiles"),
        )
        .filter("greatest(_probe_tiles, _member_tiles) > 1")
        .orderBy(expr("_probe_tiles + _member_tiles").desc(), "_cell")
        .limit(MAX_SPLIT_CELLS)
    )

    def assign_tiles(
        df: DataFrame, side: str, other_side: str, id_column: str
    ) -> DataFrame:
        return df.join(broadcast(tile_counts), "_cell", "left").selectExpr(
            *df.columns,
            f"int(pmod(xxhash64({id_column}), coalesce(_{side}_tiles, 1))) AS _{side}_tile",
            f"posexplode(array_repeat(0, coalesce(_{other_side}_tiles, 1))) AS (_{other_side}_tile, _copy)",
        )

    schema = _hit_schema(probes, members)
    tile_key = ["_cell", "_probe_tile", "_member_tile"]
    tiles = (
        assign_tiles(probes, "probe", "member", "probe_id")
        .groupBy(*tile_key)
        .cogroup(
            assign_tiles(members, "member", "probe", "chunk_id").groupBy(*tile_key)
        )
    )
    names = schema.names

    def score_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = [pa.table(batch) for batch in left.to_batches()] or [left]
        partial_hits = (
            _search_cells(part, _group_probes_by_cell(part), right, names, k, decimals)
            for part in parts
        )
        return _merge_top_k(chain.from_iterable(partial_hits), k)[0]

    return best_hits(tiles.applyInArrow(score_tile, schema), k)


def nearest_by_regions(
    probes: DataFrame, members: DataFrame, cells: Cells, k: int
) -> DataFrame:
    """Like `nearest`, but for very large probe sets with `cells`. Both inputs are read twice.

    A probe's cells are close together, so nearby cells are grouped into regions that share a tile.
    The probe's vector is then shuffled once per region instead of once per cell.
    """
    rows_per_core = (
        cells.sizes.sum() // probes.sparkSession.sparkContext.defaultParallelism
    )
    region_by_cell = cell_lookup_array(cells.regions(min(rows_per_core, REGION_ROWS)))
    probe_regions = array_distinct(
        transform("cells", lambda cell: region_by_cell[cell])
    )
    routed_probes = probes.withColumn("_cell", explode(probe_regions))
    return nearest_within_cells(
        routed_probes, members.withColumn("_cell", region_by_cell[col("cell")]), k
    )


def rescore(
    pairs: DataFrame, probes: DataFrame, members: DataFrame, k: int
) -> DataFrame:
    """Like `nearest`, but score only the given (`probe_id`, `chunk_id`) candidate pairs."""
    with_members = salted_join(pairs, members, ["chunk_id"], spread_by="probe_id")
    with_vectors = with_members.join(probes.select("probe_id", "vector"), "probe_id")
    scored = with_vectors.withColumn("similarity", cosine("vector", "embedding"))
    return best_hits(scored.select(*_hit_schema(probes, members).names), k)


def _hit_schema(probes: DataFrame, members: DataFrame) -> StructType:
    fields = [probes.schema["probe_id"], *members.drop("embedding", "_cell").schema]
    nullable_fields = [StructField(field.name, field.dataType) for field in fields]
    return StructType([*nullable_fields, StructField("similarity", DoubleType())])


def best_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per probe by `similarity`, with their `rank`."""
    return top_n(hits, ["probe_id"], [desc_nulls_last("similarity"), "chunk_id"], k)


def _scan(
    probes: pa.Table,
    members: DataFrame,
    schema: StructType,
    k: int,
    decimals: int | None,
    encoder: Encoder | None,
) -> DataFrame:
    """Score broadcast probes against each member batch, skipping members no probe can match."""
    probes_by_cell = _group_probes_by_cell(probes)
    if probes_by_cell is not None:
        probes = probes.drop_columns("cells")
        members = members.filter(
            f"cell IN ({', '.join(map(str, probes_by_cell)) or 'NULL'})"
        )
    if "only_ticker" in probes.column_names and probes["only_ticker"].null_count == 0:
        members = members.filter(
            col("ticker").isin(probes["only_ticker"].unique().to_pylist())
        )
    broadcast_probes = members.sparkSession.sparkContext.broadcast(
        (probes, probes_by_cell)
    )
    names = schema.names

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if encoder is not None:
            batches = _embed_batches(batches, encoder)
        partial_hits = (
            _search_cells(*broadcast_probes.value, pa.table(batch), names, k, decimals)
            for batch in batches
        )
        for hits in _merge_top_k(chain.from_iterable(partial_hits), k):
            yield from hits.to_batches()

    return members.mapInArrow(score_batches, schema)


def _embed_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    """Yield members in small batches, with an `embedding` computed from their `text`.

    A separate UDF would need a second Python worker per task and hold full batches of vectors.
    """
    vectorize = load_vectorizer(encoder, unit_length=False)
    for batch in batches:
        for start in range(0, len(batch), _ENCODED_ROWS):
            sub_batch = batch.slice(start, _ENCODED_ROWS)
            vectors = pa.concat_arrays(
                [vectorize(texts) for texts in pieces([sub_batch["text"]])]
            )
            yield sub_batch.append_column("embedding", vectors)


def _group_probes_by_cell(probes: pa.Table) -> _Routes:
    if "cells" not in probes.column_names:
        return None
    cells = probes["cells"].combine_chunks()
    probe_rows = pc.list_parent_indices(cells).to_numpy().astype(np.int32)
    positions_by_cell = positions_by_value(cells.flatten().to_numpy())
    return {
        cell: probe_rows[positions] for cell, positions in positions_by_cell.items()
    }


def _search_cells(
    probes: pa.Table,
    probes_by_cell: _Routes,
    members: pa.Table,
    names: list[str],
    k: int,
    decimals: int | None,
) -> Iterator[pa.Table]:
    """Yield each probe's top `k` members per searched cell. Always yields at least one table."""
    if probes_by_cell is None or not members.num_rows:
        yield _search_members(probes, members, names, k, decimals)
        return
    probes = probes.combine_chunks()
    members = members.combine_chunks()
    for cell, rows in positions_by_value(members["cell"].to_numpy()).items():
        cell_probes = probes.take(probes_by_cell.get(cell, rows[:0]))
        yield _search_members(cell_probes, members.take(rows), names, k, decimals)


def _merge_top_k(partial_hits: Iterable[pa.Table], k: int) -> list[pa.Table]:
    """Merge hits into at most one table of per-probe top `k`, pruning when the buffer doubles."""
    buffer = []
    for hits in partial_hits:
        buffer.append(hits)
        if sum(map(len, buffer)) >= 2 * len(buffer[0]):
            buffer = [_top_k_hits(pa.concat_tables(buffer), k)]
    return [_top_k_hits(pa.concat_tables(buffer), k)] if len(buffer) > 1 else buffer


def _top_k_hits(hits: pa.Table, k: int) -> pa.Table:
    """Return the top `k` hits per probe, unsorted, since sorting would copy their text columns."""
    sort_keys = [
        ("probe_id", "ascending"),
        ("similarity", "descending"),
        ("chunk_id", "ascending"),
    ]
    order = pc.sort_indices(hits, sort_keys).to_numpy()
    group_starts = pc.rank(
        hits["probe_id"].combine_chunks(), tiebreaker="min"
    ).to_numpy()
    is_top_k = np.empty(len(hits), bool)
    is_top_k[order] = np.arange(1, len(hits) + 1) < group_starts[order] + k
    return hits.filter(pa.array(is_top_k))


def _search_members(
    probes: pa.Table, members: pa.Table, names: list[str], k: int, decimals: int | None
) -> pa.Table:
    """Return the top `k` members for each probe as a table with the columns in `names`."""
    probe_rows = member_rows = np.empty(0, np.int64)
    similarity = np.empty(0)
    if probes.num_rows and members.num_rows:
        probe_rows, member_rows, similarity = _top_k_pairs(probes, members, k, decimals)
    return (
        members.select(names[1:-1])
        .take(member_rows)
        .add_column(0, "probe_id", probes["probe_id"].take(probe_rows))
        .append_column("similarity", pa.array(similarity, mask=np.isnan(similarity)))
    )


def _top_k_pairs(
    probes: pa.Table, members: pa.Table, k: int, decimals: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Use zero-copy views of the Arrow buffers; only one slice at a time is copied to float64.
    left = to_matrix(probes["vector"])
    right = to_matrix(members["embedding"])
    if left.shape[1] != right.shape[1]:
        raise ValueError(
            f"queries have {left.shape[1]} components, chunks {right.shape[1]}"
        )
    is_zero_vector = ~right.any(axis=1)
    excluded_codes, article_codes = _shared_codes(
        probes, "not_article", members, "article_id"
    )
    id_order = pc.rank(
        members["chunk_id"].combine_chunks(), tiebreaker="first"
    ).to_numpy()

    def iter_score_blocks(
        probe_block: np.ndarray, member_rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        probe_vectors = normalize_rows(left[probe_block])
        for member_block in pieces([member_rows]):
            scores = probe_vectors @ normalize_rows(right[member_block]).T
            scores[:, is_zero_vector[member_block]] = _NO_SCORE
            scores *= 10.0 ** (_TIE_PLACES if decimals is None else decimals)
            np.rint(scores, out=scores)
            if article_codes is not None:
                scores[
                    excluded_codes[probe_block, None] == article_codes[member_block]
                ] = -np.inf
            # Non-finite embeddings never match; replace NaN so they cannot take a top-k slot.
            yield np.fmax(scores, -np.inf, out=scores)

    matches = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for probe_rows, member_rows in _group_by_ticker_filter(probes, members):
        member_rows = member_rows[np.argsort(id_order[member_rows])]
        for probe_block in pieces([probe_rows]):
            scores = iter_score_blocks(probe_block, member_rows)
            rows, columns = _streaming_top_k(
                scores, len(probe_block), min(k, len(member_rows))
            )
            matches.append((probe_block[rows], member_rows[columns]))
    rows, columns = map(np.concatenate, zip(*matches))
    # A matrix product may round identical vectors differently depending on their position.
    # Rescoring the top pairs row by row gives duplicates the same similarity in every task.
    pair_blocks = zip(pieces([rows]), pieces([columns]))
    similarity = np.concatenate(
        [
            row_dots(normalize_rows(left[left_rows]), normalize_rows(right[right_rows]))
            for left_rows, right_rows in pair_blocks
        ]
    )
    if decimals is not None:
        similarity = round_half_away(similarity, decimals)
    return (
        rows,
        columns,
        np.where(is_zero_vector[columns], np.nan, similarity.clip(-1.0, 1.0)),
    )


def _streaming_top_k(
    score_blocks: Iterable[np.ndarray], count: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like `best_columns`, but for a matrix of `count` rows streamed in column blocks."""
    top_scores = np.full((count, k), -np.inf)
    top_columns = np.zeros((count, k), np.int64)
    offset = 0
    for scores in score_blocks:
        improved_rows = np.flatnonzero(
            (scores.max(axis=1, keepdims=True) > top_scores).any(axis=1)
        )
        # Put the current top scores first so that ties go to earlier columns.
        candidate_scores = np.hstack([top_scores[improved_rows], scores[improved_rows]])
        rows, columns = best_columns(candidate_scores, k)
        target_rows = improved_rows[rows]
        slots = np.arange(len(rows)) - np.searchsorted(rows, rows)
        previous_columns = top_columns[target_rows, columns.clip(max=k - 1)]
        top_columns[target_rows, slots] = np.where(
            columns < k, previous_columns, offset + columns - k
        )
        top_scores[target_rows, slots] = candidate_scores[rows, columns]
        offset += scores.shape[1]
    rows, slots = np.nonzero(top_scores > -np.inf)
    return rows, top_columns[rows, slots]


def _group_by_ticker_filter(
    probes: pa.Table, members: pa.Table
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices of the probes and matching members for each ticker filter."""
    filter_codes, ticker_codes = _shared_codes(probes, "only_ticker", members, "ticker")
    all_member_rows = np.arange(members.num_rows)
    if filter_codes is None:
        return [(np.arange(probes.num_rows), all_member_rows)]
    members_by_ticker = positions_by_value(ticker_codes) | {-1: all_member_rows}
    probes_by_ticker = positions_by_value(filter_codes)
    return [
        (rows, members_by_ticker[ticker])
        for ticker, rows in probes_by_ticker.items()
        if ticker in members_by_ticker
    ]


def _shared_codes(
    probes: pa.Table, filter_column: str, members: pa.Table, member_column: str
) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Encode filter and member values with a shared dictionary. Null filters map to -1."""
    if filter_column not in probes.column_names:
        return None, None
    values = probes[filter_column].drop_null().unique()
    return (
        pc.index_in(probes[filter_column], values).fill_null(-1).to_numpy(),
        pc.index_in(members[member_column], values).fill_null(-2).to_numpy(),
    )
