"""Exact substring deduplication with a distributed, sparse suffix array.

The goal is that of Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
Shuffling every suffix would move each byte hundreds of times, so only a subset is sorted. Each
window of `length` bytes has a content-defined *anchor* (its minimizer), at the same offset in equal
windows. Consecutive windows with the same anchor form a minimizer segment, or *stretch*. Its `lead`
is the suffix starting at the anchor, and its `trail` is the bytes before the anchor, reversed. All
its windows contain the lead's prefix, the *core*, so a stretch with a unique core needs no sorting.

The remaining suffixes are range-partitioned into buckets using sampled boundaries, then sorted
within each bucket. Windows that start d bytes before their anchors are equal if their trails match
on the first d bytes and their leads on the first `length` - d bytes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    inline,
    struct,
    substring,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.functions.binding import let
from tickerloom.llm.batches import pieces, run_starts
from tickerloom.llm.multikey import sort_strings
from tickerloom.llm.rows import (
    DOCUMENT_KEY,
    select_with_passthrough,
    select_with_key,
    merge_spans,
    eager_shuffle_cleanup,
    restore_columns,
    total_length,
)
from tickerloom.llm.words import text_or_empty
from tickerloom.operators.joins import salted_join
from tickerloom.plans.together import run_concurrently
from tickerloom.scratch import stage
from tickerloom.session import session_setting

PIECE_BYTES = 2 * 2**20
WINDOWS_PER_BLOCK = 2**16
SUFFIXES_PER_BUCKET = 30_000

# Sampled suffixes are collected in full, so sample far fewer than Spark's default of 100.
SAMPLES_PER_BUCKET = 10
_SAMPLE_SETTING = "spark.sql.execution.rangeExchange.sampleSizePerPartition"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEY_FIELDS = dict.fromkeys(DOCUMENT_KEY, pa.int64())
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_STRETCH_FIELDS = {**_SPAN_FIELDS, "anchor": pa.int32()}
_SCANNED = pa.schema(
    {
        **_KEY_FIELDS,
        "digest": pa.binary(),
        "n_bytes": pa.int32(),
        "length": pa.int32(),
        "stretches": pa.list_(pa.struct({**_STRETCH_FIELDS, "core": pa.int64()})),
        "runs": pa.list_(pa.struct(_SPAN_FIELDS)),
    }
)
_COMPARED = pa.schema(
    _KEY_FIELDS | _STRETCH_FIELDS | {"lead": pa.binary(), "before": pa.binary()}
)


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, reported_length: int | None = None
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never span documents. Adds `n_bytes` (UTF-8), the maximal `removed_spans` (end exclusive),
    `n_removed` and `kept`, which is binary because a span may end inside a character.
    `repeated_spans` reports the equivalent spans for `reported_length`, if given, without removal.

    Null text is treated as empty, and text shorter than `length` is unchanged. Duplicate rows match
    each other, so all of them are emptied if they are long enough.
    """
    lengths = [length, length if reported_length is None else reported_length]
    if min(lengths) < 1:
        raise ValueError(f"lengths must be at least 1, not {min(lengths)}")
    text = text_or_empty().cast("binary")
    with eager_shuffle_cleanup(docs.sparkSession):
        texts = select_with_key(docs, text=text).where(F.length("text") >= min(lengths))
        spans_by_length = _find_repeated_spans(texts, set(lengths))
    df = select_with_passthrough(docs, text=text)
    for name, size in zip(("removed", "repeated"), lengths):
        df = df.join(
            spans_by_length[size].withColumnRenamed("spans", name), DOCUMENT_KEY, "left"
        )
    spans = coalesce("removed", array())
    return restore_columns(
        df,
        docs,
        n_bytes=F.length("text").cast("bigint"),
        removed_spans=spans,
        n_removed=total_length(spans),
        kept=let(col("text"), lambda data: _remove_spans(data, spans)),
        repeated_spans=coalesce("repeated", array()),
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring of `text` covered by each byte span."""

    def slice_span(data: Column, span: Column) -> Column:
        return substring(data, span["start"] + 1, span["end"] - span["start"]).cast(
            "string"
        )

    return let(
        text.cast("binary"),
        lambda data: transform(spans, lambda s: slice_span(data, s)),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(text))
    # array_join only accepts strings; the casts preserve the bytes.
    parts = zip_with(
        starts, ends, lambda a, b: substring(text, a + 1, b - a).cast("string")
    )
    return array_join(parts, "").cast("binary")


def _core_length(length: int) -> int:
    return math.ceil(length / 4)


def _find_repeated_spans(texts: DataFrame, lengths: set[int]) -> dict[int, DataFrame]:
    """Return each text's repeated `spans` by window length, deduplicating texts before sorting."""
    scanned = stage(_scan(texts, lengths))
    digests = scanned.where(col("length") == min(lengths))
    duplicate_digests = stage(
        digests.groupBy("digest")
        .agg(F.min("id_hash").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicate_docs = stage(
        salted_join(digests, duplicate_digests, ["digest"], spread_by="id_hash")
        .selectExpr(
            *DOCUMENT_KEY, "0 AS start", "n_bytes AS end", "id_hash = first AS is_first"
        )
        .distinct()
    )
    deduped = scanned.join(
        duplicate_docs.where("NOT is_first"), DOCUMENT_KEY, "left_anti"
    )
    suffixes = _candidate_suffixes(
        texts, stage(deduped.select(*DOCUMENT_KEY, "length", inline("stretches")))
    )

    def find_spans(length: int) -> DataFrame:
        has_length = col("length") == length
        span_dfs = [
            duplicate_docs.where(col("end") >= length),
            scanned.where(has_length).select(*DOCUMENT_KEY, inline("runs")),
            *_compare_all(suffixes.where(has_length).drop("length"), length),
        ]
        spans = (df.select(*DOCUMENT_KEY, "start", "end") for df in span_dfs)
        return stage(merge_spans(reduce(DataFrame.union, spans)))

    with session_setting(texts.sparkSession, _SAMPLE_SETTING, str(SAMPLES_PER_BUCKET)):
        steps = [partial(find_spans, length) for length in lengths]
        return dict(zip(lengths, run_concurrently(texts.sparkSession, steps)))


def _scan(texts: DataFrame, lengths: set[int]) -> DataFrame:
    """Compute `stretches` and `runs` of identical consecutive stretches per text and length.

    Periodic text has one stretch per repetition, so a short period would inflate the data hundreds
    of times. Only the first stretch of such a run is sorted.
    """

    def scan_row(row: dict, length: int) -> dict:
        text = row["text"]
        core_len = _core_length(length)
        previous = None
        stretches = []
        runs = {}
        for start, end, anchor in _minimizer_segments(text, length):
            if previous == (previous := text[start:end]):
                runs[stretches[-1][0]] = end
            else:
                core_hash = (
                    xxhash.xxh3_64_intdigest(text[anchor : anchor + core_len], length)
                    >> 1
                )
                stretches.append((start, end, anchor, core_hash))
        summary = {
            "digest": xxhash.xxh3_128_digest(text),
            "n_bytes": len(text),
            "length": length,
        }
        return row | summary | {"stretches": stretches, "runs": list(runs.items())}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, PIECE_BYTES):
            rows = [
                scan_row(row, length) for row in chunk.to_pylist() for length in lengths
            ]
            yield pa.RecordBatch.from_pylist(rows, _SCANNED)

    return texts.mapInArrow(scan_partition, from_arrow_schema(_SCANNED))


def _minimizer_segments(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, anchor) per stretch, anchoring at each window's leftmost minimum hash."""
    core_len = _core_length(length)
    n_candidates = length - core_len + 1
    unused_bits = np.uint64(64 - 8 * min(core_len, 8))
    for base in range(0, len(text) - length + 1, WINDOWS_PER_BLOCK):
        block = text[base : base + WINDOWS_PER_BLOCK + length - 1]
        count = len(block) - core_len + 1
        prefixes = (
            np.ndarray(count, "<u8", block + bytes(8), strides=(1,)) << unused_bits
        )
        minima = (prefixes * _ODD_MULTIPLIER).view(np.int64) & -(2**32) | np.arange(
            base, base + count
        )
        width = 1
        while step := min(width, n_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        starts = run_starts(minima)
        ends = np.append(starts[1:], len(minima)) + (base + length - 1)
        yield from zip(
            (starts + base).tolist(), ends.tolist(), (minima[starts] % 2**32).tolist()
        )


def _candidate_suffixes(texts: DataFrame, stretches: DataFrame) -> DataFrame:
    """Extract the `lead` and `before` bytes of each stretch whose core occurs more than once."""
    duplicate_cores = stage(
        stretches.groupBy("core").count().where("count > 1").select("core")
    )
    candidates = (
        salted_join(stretches, duplicate_cores, ["core"], spread_by="id_hash, anchor")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("length", "start", "anchor", "end")).alias("wanted"))
    )

    def slice_suffix(text: Column, stretch: Column) -> Column:
        start = stretch["start"]
        anchor = stretch["anchor"]
        end = stretch["end"]
        lead = substring(text, anchor + 1, end - anchor)
        before = substring(text, start + 1, anchor - start)
        fields = {
            "length": stretch["length"],
            "anchor": anchor,
            "lead": lead,
            "before": before,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    # Bind the text once, because every read of a binary column copies the entire value.
    parts = let(
        col("text"), lambda text: transform("wanted", lambda s: slice_suffix(text, s))
    )
    return stage(
        texts.join(stage(candidates), DOCUMENT_KEY).select(*DOCUMENT_KEY, inline(parts))
    )


def _compare_all(suffixes: DataFrame, length: int) -> Iterator[DataFrame]:
    """Yield the repeated spans found within buckets and across bucket boundaries.

    Range boundaries may split a frequent passage across buckets, which avoids skew. A match in
    another bucket is limited to the suffix's common prefix with its own bucket's first or last
    suffix. These parts are deduplicated and passed to a second round, which reverses them and sorts
    by the bytes before the core. The few still on a boundary are co-located by core in a third.
    """
    suffix_keys = [col("lead"), col("id_hash"), col("anchor")]
    core_keys = [substring("lead", 1, _core_length(length))]
    for round_idx, partition_keys in enumerate((suffix_keys, suffix_keys, core_keys)):
        n_buckets = math.ceil(suffixes.count() / SUFFIXES_PER_BUCKET)
        if n_buckets == 0:
            return
        partitioned = suffixes.repartitionByRange(n_buckets, *partition_keys)
        compared = stage(_compare(partitioned, length, is_turned=round_idx % 2 == 1))
        yield compared.where("start IS NOT NULL")
        suffixes = compared.where("lead IS NOT NULL").drop("start", "end")


def _compare(buckets: DataFrame, length: int, is_turned: bool) -> DataFrame:
    """Return each bucket's repeated spans and reversed boundary suffixes as separate rows."""
    core_len = _core_length(length)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        rows.sort(key=lambda row: len(row["before"]), reverse=True)
        leads = [row.pop("lead") for row in rows]
        trails = [row.pop("before")[::-1] for row in rows]
        matches = zip(*_match_windows(leads, trails, length))
        results = []
        for row, lead, trail, (left, right, boundary_len) in zip(
            rows, leads, trails, matches
        ):
            if right:
                left, right = (
                    (right - core_len, left + core_len) if is_turned else (left, right)
                )
                results.append(
                    row | {"start": row["anchor"] - left, "end": row["anchor"] + right}
                )
            if boundary_len:
                reversed_suffix = {
                    "lead": lead[:core_len][::-1] + trail,
                    "before": lead[core_len:boundary_len][::-1],
                }
                results.append(row | reversed_suffix)
        yield pa.RecordBatch.from_pylist(results, _COMPARED)

    return buckets.mapInArrow(compare_partition, from_arrow_schema(_COMPARED))


def _match_windows(
    leads: list[bytes], trails: list[bytes], length: int
) -> list[list[int]]:
    """Sort a bucket's stretches by lead and by trail, and return three lengths for each.

    These are the trail bytes and lead bytes covered by repeated windows, and the lead bytes to pass
    to the next round. A boundary window is passed on only by the first stretch that contains it.
    """
    by_lead = sort_strings(leads)
    by_trail = sort_strings(trails)
    boundary_lcp = by_lead.common_with_ends()
    lead_sizes, trail_sizes = (
        np.array([len(s) for s in side]) for side in (leads, trails)
    )
    left_lens, right_lens, boundary_lens = match_lens = np.zeros(
        (3, len(leads)), np.int64
    )
    for left_len in range(trail_sizes.max(), -1, -1):
        right_len = length - left_len
        candidates = np.flatnonzero(
            (trail_sizes >= left_len) & (lead_sizes >= right_len)
        )
        window_keys = by_lead.classes(right_len) << 32 | by_trail.classes(left_len)
        _, first_idx, inverse, counts = np.unique_all(window_keys[candidates])
        repeated_idx = candidates[counts[inverse] > 1]
        first_idx = candidates[first_idx]
        left_lens[repeated_idx] = np.maximum(left_lens[repeated_idx], left_len)
        right_lens[repeated_idx] = right_len
        boundary_lens[first_idx[boundary_lcp[first_idx] >= right_len]] = right_len
    return match_lens.tolist()
