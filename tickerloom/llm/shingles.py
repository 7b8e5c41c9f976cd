"""Word shingle sets, ordered by ascending document frequency across the corpus.

Counting shingles dominates the cost of a similarity join, so the shuffle uses packed arrays with
four bytes of each hash. Counts are therefore per truncated hash, or *cell*, in which two shingles
occasionally collide. A collision can only overestimate a shingle's frequency, and does so equally
for all texts, so it causes no false negatives.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, coalesce, desc, inline
from pyspark.sql.types import StructType

from tickerloom.llm.batches import pieces, run_starts, split_words
from tickerloom.llm.rows import DOCUMENT_KEY
from tickerloom.llm.signatures import signature
from tickerloom.operators.joins import salted_join
from tickerloom.scratch import stage

PIECE_BYTES = 4 * 2**20
SHINGLES_PER_BUCKET = 1_500_000

# Shingles found in at least this many texts of a chunk are counted map-side. The most frequent are
# broadcast and bypass the buckets, where they would be hot keys; all other shingles are bucketed.
COMMON_IN_PIECE = 4
MAX_COMMON = 1_000_000

# A token packs a shingle's frequency class above the low 55 bits of its hash. Bucketed shingles use
# classes up to 127. Counts for broadcast shingles are lower bounds, so their classes sort last.
_LAST_CLASS = 127
_HASH_BITS = 55
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PARCELS = "bucket int, cells binary, holders binary"
_SETS = (
    "n_shingles bigint, digest binary, tokens array<bigint>, signature array<bigint>"
)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes.

    A non-empty text with fewer than `size` words produces a single shingle.
    """
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = pc.ascii_lower(encoded.dictionary).cast(pa.large_binary())
    hashes = map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False))
    hashes = np.fromiter(hashes, np.uint64, len(vocabulary))[encoded.indices.to_numpy()]
    shingles = _window_hashes(hashes, size)

    def build_set(start: int, end: int) -> np.ndarray:
        if end - start < size:
            return _window_hashes(hashes[start:end], max(end - start, 1))
        sorted_shingles = np.sort(shingles[start : end - size + 1])
        return sorted_shingles[run_starts(sorted_shingles)]

    return [
        build_set(start, end)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]


def _window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for offset in range(size):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def ordered_sets(texts: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Replace `text` with its shingle set's `n_shingles`, `digest`, `tokens` and `signature`.

    `tokens` lists the shingles shared with another text, rarest first, and `signature` is their
    bitmap. Both are null if too few shingles are shared to reach the similarity threshold. The
    digest of an empty set is null.
    """
    common_shingles, counts, n_postings = _collect_shingle_stats(texts, size)
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        {
            "shingles": common_shingles,
            "classes": (_LAST_CLASS + _frequency_classes(counts)).astype(np.uint8),
        }
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    buckets = max(math.ceil(n_postings / SHINGLES_PER_BUCKET), parallelism)
    shared_cells = stage(_shared_cells(texts, size, common_broadcast, buckets))
    id_columns = ["doc_id", *DOCUMENT_KEY]

    def build_ordered_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, PIECE_BYTES):
            sets = shingle_sets(chunk["text"], size)
            tokens = [
                _tokens(
                    shingles, cells.values.to_numpy(), common_broadcast.value, buckets
                )
                for shingles, cells in zip(sets, chunk["cells"])
            ]
            candidates = [
                shared if len(shared) >= max(threshold * len(shingles), 1) else None
                for shared, shingles in zip(tokens, sets)
            ]
            digests = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ]
            signatures = [
                None if shared is None else signature(shared) for shared in candidates
            ]
            yield (
                chunk.select(id_columns)
                .append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
                .append_column("digest", pa.array(digests, pa.binary()))
                .append_column("tokens", pa.array(candidates, pa.list_(pa.int64())))
                .append_column("signature", pa.array(signatures, pa.list_(pa.int64())))
            )

    schema = StructType([*texts.select(*id_columns).schema, *StructType.fromDDL(_SETS)])
    joined = salted_join(
        texts, shared_cells, ["text_hash"], spread_by="id_hash", how="left"
    )
    joined = joined.withColumn("cells", coalesce("cells", array()))
    return stage(joined.mapInArrow(build_ordered_sets, schema))


def _collect_shingle_stats(
    texts: DataFrame, size: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the most frequent shingles sorted by hash, their counts, and the sum of set sizes."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, PIECE_BYTES):
            all_shingles = np.concatenate(shingle_sets(chunk["text"].unique(), size))
            shingles, counts = np.unique(all_shingles, return_counts=True)
            is_common = counts >= COMMON_IN_PIECE
            columns = [[len(all_shingles)], [shingles[is_common]], [counts[is_common]]]
            yield pa.record_batch(columns, names=["total", "shingle", "texts"])

    schema = "total bigint, shingle array<bigint>, texts array<bigint>"
    partial_counts = stage(texts.select("text").mapInArrow(count_shingles, schema))
    top_shingles = (
        partial_counts.select(inline(arrays_zip("shingle", "texts")))
        .groupBy("shingle")
        .agg(F.sum("texts").alias("texts"))
        .orderBy(desc("texts"), "shingle")
        .limit(MAX_COMMON)
        .toArrow()
        .sort_by("shingle")
    )
    n_postings = partial_counts.agg(F.sum("total")).first()[0] or 0
    return (
        top_shingles["shingle"].to_numpy(),
        top_shingles["texts"].to_numpy(),
        n_postings,
    )


def _shared_cells(
    texts: DataFrame, size: int, common_broadcast: Broadcast, buckets: int
) -> DataFrame:
    """Return the sorted `cells` that each `text_hash` shares with other texts.

    Each entry packs the cell into its high bits and the frequency class into its low 7 bits.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, PIECE_BYTES):
            text_hashes, first_indices = np.unique(
                chunk["text_hash"].to_numpy(), return_index=True
            )
            sets = shingle_sets(chunk["text"].take(first_indices), size)
            shingles = np.concatenate(sets)
            is_bucketed = _find_sorted(common_broadcast.value["shingles"], shingles) < 0
            text_hashes = np.repeat(text_hashes, [len(s) for s in sets])[is_bucketed]
            cells = _hash_to_cells(shingles[is_bucketed], buckets)
            yield _pack_by_bucket(cells >> 32, cells.astype("<u4"), text_hashes)

    def count_postings(parcels: pa.Table) -> pa.Table:
        packed_cells, text_hashes = _count_bucket(parcels)
        return pa.table(
            _pack_by_bucket(text_hashes % buckets, packed_cells, text_hashes)
        )

    def group_by_bucket(parcels: DataFrame) -> GroupedData:
        return parcels.repartitionById(buckets, "bucket").groupBy("bucket")

    postings = texts.select("text_hash", "text").mapInArrow(emit_postings, _PARCELS)
    shared_postings = group_by_bucket(postings).applyInArrow(count_postings, _PARCELS)
    return group_by_bucket(shared_postings).applyInArrow(
        _group_cells_by_text, "text_hash bigint, cells array<bigint>"
    )


def _count_bucket(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Count distinct texts per cell and return the postings of cells shared by multiple texts.

    The result is two parallel arrays: cells packed with their frequency class, and text hashes.
    """
    cells = _unpack(parcels["cells"], "<u4")
    text_hashes = _unpack(parcels["holders"], "<i8")
    order = np.argsort(cells)
    order = order[_run_sizes(cells[order]) > 1]
    order = order[np.lexsort((text_hashes[order], cells[order]))]
    order = order[run_starts(cells[order], text_hashes[order])]
    counts = _run_sizes(cells[order])
    order = order[counts > 1]
    counts = counts[counts > 1]
    shared_cells = (parcels["bucket"][0].as_py() << 32) + cells[order].astype(np.int64)
    return shared_cells << 7 | _frequency_classes(counts), text_hashes[order]


def _frequency_classes(counts: np.ndarray) -> np.ndarray:
    """Quantize counts on a log scale, with five classes per doubling."""
    return np.minimum(np.rint(5 * np.log2(counts)).astype(np.int64), _LAST_CLASS)


def _group_cells_by_text(parcels: pa.Table) -> pa.Table:
    packed_cells = _unpack(parcels["cells"], "<i8")
    text_hashes = _unpack(parcels["holders"], "<i8")
    order = np.lexsort((packed_cells, text_hashes))
    starts = run_starts(text_hashes[order])
    cell_lists = pa.ListArray.from_arrays(
        np.append(starts, len(order)), packed_cells[order]
    )
    return pa.table({"text_hash": text_hashes[order[starts]], "cells": cell_lists})


def _tokens(
    shingles: np.ndarray,
    reports: np.ndarray,
    common_lookup: dict[str, np.ndarray],
    buckets: int,
) -> np.ndarray:
    classes = np.append(reports & _LAST_CLASS, 0)[
        _find_sorted(reports >> 7, _hash_to_cells(shingles, buckets))
    ]
    indices = _find_sorted(common_lookup["shingles"], shingles)
    is_common = indices >= 0
    classes[is_common] = common_lookup["classes"][indices[is_common]]
    return np.sort(
        (classes << _HASH_BITS | shingles & (2**_HASH_BITS - 1))[classes > 0]
    )


def _hash_to_cells(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Map each shingle to a cell: a bucket id followed by the low 32 bits of its hash."""
    return shingles % (buckets << 32)


def _find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if len(sorted_values) == 0:
        return np.full(len(targets), -1)
    indices = np.minimum(sorted_values.searchsorted(targets), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == targets, indices, -1)


def _run_sizes(sorted_values: np.ndarray) -> np.ndarray:
    """Return the occurrence count for each element of a sorted array."""
    run_lengths = np.diff(run_starts(sorted_values), append=len(sorted_values))
    return np.repeat(run_lengths, run_lengths)


def _pack_by_bucket(
    buckets: np.ndarray, cells: np.ndarray, text_hashes: np.ndarray
) -> pa.RecordBatch:
    """Serialize cells and text hashes into binary columns, with one row per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = run_starts(buckets[order])
    packed = [
        pa.array(
            [run.tobytes() for run in np.split(values[order], starts)[1:]], pa.binary()
        )
        for values in (cells, text_hashes)
    ]
    bucket_ids = buckets[order[starts]].astype(np.int32)
    return pa.record_batch([bucket_ids, *packed], names=["bucket", "cells", "holders"])


def _unpack(packed: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
