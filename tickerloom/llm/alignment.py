"""Align two tokenizations of a corpus for distillation and vocabulary transfer.

Tokens from tokenizers A and B are split into *groups* wherever both end at the same byte offset.
A *link* is an A token and a B token whose byte ranges overlap.

Tasks process whole Arrow batches. They flatten the ID lists, compute token end offsets with
segmented prefix sums, and find group boundaries with a hash join on document and end offset. Each
task pre-aggregates its ID pair counts, and Spark sums them. Texts and tokens are never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count_if,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
)

from tickerloom.functions.workers import broadcast_per_worker
from tickerloom.llm.batches import lengths_to_offsets, pieces, run_starts
from tickerloom.llm.byte_tokens import ByteTokenizer, JointEncoder
from tickerloom.llm.words import text_or_empty
from tickerloom.scratch import stage

# Token byte lengths for each tokenizer, indexed by token ID.
Widths = tuple[np.ndarray, ...]

PIECE_BYTES = 2 * 2**20
PIECE_ID_BYTES = 2**17

# A task flushes its partial counts to Spark when it holds more ID pairs than this.
PARTIAL_PAIRS = 500_000

# Number of most frequent ID pairs to broadcast (17 MB). The rest are looked up with a join.
BROADCAST_PAIRS = 1_000_000

# Delimiters that can follow a token ID in the serialized groups.
_MARKS = _WITHIN_SIDE, _BETWEEN_SIDES, _BETWEEN_GROUPS, _AT_END = ",", "|", ";", ""

_ALIGNED = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
    "groups string, rare_pairs array<bigint>"
)


@dataclass(frozen=True)
class Alignment:
    """The result of aligning two tokenizations of a corpus.

    `pairs` has one row per linked `a_id` and `b_id`. Its `documents` column is the pair's document
    frequency, and `is_best` flags the most frequent pair for each A ID, including all ties.

    `documents` has one row per document: `doc_id`, the token counts `n_a` and `n_b`, `n_groups`,
    `n_links`, `n_best` (links whose pair is best) and `count_sum` (the pair document frequencies
    summed over all links). `groups` lists the token IDs in the format "a1,a2|b1;a3|b2,b3".
    """

    pairs: DataFrame
    documents: DataFrame


def align_tokenizers(docs: DataFrame, a: ByteTokenizer, b: ByteTokenizer) -> Alignment:
    """Encode each full text, prefixed with a space, with both tokenizers and align the tokens.

    A text has no tokens if it is null, empty, or fails to round-trip byte for byte through either
    tokenizer. Its counts are then 0 and its `groups` is empty. Every row is a document, so
    duplicates are counted. Other columns are ignored, and empty input produces empty output.
    """
    widths = tuple(
        pc.binary_length(tokenizer.token_bytes).to_numpy() for tokenizer in (a, b)
    )
    tokens = stage(_encode(docs, JointEncoder([a, b]), widths))
    pair_counts = stage(_count_pairs(tokens, widths))
    id_columns = {"a_id": expr("int(pair >> 32)"), "b_id": expr(f"int(pair % {2**32})")}
    pair_counts = pair_counts.withColumns(id_columns)
    # Small enough to broadcast: at most one row per ID in A's vocabulary.
    max_counts = broadcast(
        pair_counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    )
    pairs = pair_counts.join(max_counts, "a_id").withColumn(
        "is_best", expr("documents = highest")
    )
    doc_stats = _compute_document_stats(tokens, widths, pairs)
    if pair_counts.count() > BROADCAST_PAIRS:
        doc_stats = _add_rare_pairs(doc_stats, pairs)
    return Alignment(
        pairs.select(*id_columns, "documents", "is_best"), doc_stats.drop("rare_pairs")
    )


def _encode(docs: DataFrame, encoder: JointEncoder, widths: Widths) -> DataFrame:
    """Tokenize into ID columns `a` and `b`, packed as binary to avoid per-ID work in the JVM."""
    get_encoder = broadcast_per_worker(docs.sparkSession, encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, PIECE_BYTES):
            packed = map(_pack, get_encoder().encode(batch["text"]), widths)
            yield pa.record_batch([batch["doc_id"], *packed], ["doc_id", "a", "b"])

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(encode_batches, f"{_id_field(texts)}, a binary, b binary")


def _count_pairs(tokens: DataFrame, widths: Widths) -> DataFrame:
    """Count the `documents` in which each token ID `pair` is linked."""

    def merge_counts(partials: list[pa.Table]) -> pa.Table:
        by_pair = pa.concat_tables(partials).group_by("pair", use_threads=False)
        return by_pair.aggregate([("documents", "sum")]).rename_columns(
            ["pair", "documents"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in _iter_token_batches(batches, widths):
            links = _AlignedBatch(batch, widths).links()
            distinct_links = links.group_by(
                links.column_names, use_threads=False
            ).aggregate([])
            batch_counts = distinct_links.group_by("pair", use_threads=False).aggregate(
                [([], "count_all")]
            )
            partials.append(batch_counts.rename_columns(["pair", "documents"]))
            if sum(map(len, partials)) > 2 * PARTIAL_PAIRS:
                partials = [merge_counts(partials)]
            if len(partials[0]) > PARTIAL_PAIRS:
                yield from partials.pop(0).to_batches()
        if partials:
            yield from merge_counts(partials).to_batches()

    partial_counts = tokens.mapInArrow(count_partition, "pair bigint, documents bigint")
    return partial_counts.groupBy("pair").agg(F.sum("documents").alias("documents"))


def _compute_document_stats(
    tokens: DataFrame, widths: Widths, pairs: DataFrame
) -> DataFrame:
    """Compute per-document stats from the frequent pairs, listing other links in `rare_pairs`."""
    ranked_pairs = pairs.select("pair", "documents", "is_best").orderBy(
        desc("documents"), "pair"
    )
    lookup = ranked_pairs.limit(BROADCAST_PAIRS).toArrow().sort_by("pair")
    get_lookup = broadcast_per_worker(
        tokens.sparkSession, [column.to_numpy() for column in lookup.columns]
    )

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_pairs, doc_counts, is_best = get_lookup()
        id_strings = pa.array(np.arange(max(map(len, widths)))).cast(pa.string())
        labels = pa.concat_arrays(
            [pc.binary_join_element_wise(id_strings, sep, "") for sep in _MARKS]
        )
        for batch in _iter_token_batches(batches, widths):
            aligned = _AlignedBatch(batch, widths)
            links = aligned.links()
            doc_offsets = (
                links["document"].to_numpy().searchsorted(np.arange(len(batch) + 1))
            )
            link_pairs = links["pair"].combine_chunks()
            encoded = link_pairs.dictionary_encode()
            lookup_indices = frequent_pairs[:-1].searchsorted(encoded.dictionary)[
                encoded.indices
            ]
            is_frequent = frequent_pairs[lookup_indices] == link_pairs
            rare_offsets = lengths_to_offsets(~is_frequent)[doc_offsets].astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_a": pc.list_value_length(batch["a"]).cast(pa.int64()),
                    "n_b": pc.list_value_length(batch["b"]).cast(pa.int64()),
                    "n_groups": aligned.group_counts(),
                    "n_links": np.diff(doc_offsets),
                    "n_best": np.diff(
                        lengths_to_offsets(is_best[lookup_indices] & is_frequent)[
                            doc_offsets
                        ]
                    ),
                    "count_sum": np.diff(
                        lengths_to_offsets(doc_counts[lookup_indices] * is_frequent)[
                            doc_offsets
                        ]
                    ),
                    "groups": aligned.groups(labels),
                    "rare_pairs": pa.ListArray.from_arrays(
                        rare_offsets, link_pairs.filter(~is_frequent)
                    ),
                }
            )

    return tokens.mapInArrow(compute_stats, f"{_id_field(tokens)}, {_ALIGNED}")


def _add_rare_pairs(doc_stats: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the stats of pairs that were not broadcast. They are rare, so the join has no hot key."""
    doc_stats = stage(doc_stats.withColumn("row", monotonically_increasing_id()))
    rare_stats = (
        doc_stats.select("row", explode("rare_pairs").alias("pair"))
        .join(pairs, "pair")
        .groupBy("row")
        .agg(
            count_if("is_best").alias("more_best"), F.sum("documents").alias("more_sum")
        )
    )
    totals = {
        "n_best": expr("n_best + coalesce(more_best, 0)"),
        "count_sum": expr("count_sum + coalesce(more_sum, 0)"),
    }
    return (
        doc_stats.join(rare_stats, "row", "left")
        .withColumns(totals)
        .drop(*rare_stats.columns)
    )


def _id_field(rows: DataFrame) -> str:
    return f"doc_id {rows.schema['doc_id'].dataType.simpleString()}"


def _pack(lists: pa.ListArray, vocabulary: np.ndarray) -> pa.BinaryArray:
    ids = lists.values.to_numpy().astype(np.min_scalar_type(len(vocabulary)))
    buffers = [
        None,
        pa.py_buffer(lists.offsets.to_numpy() * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lists), buffers)


def _unpack(packed: pa.Array, vocabulary: np.ndarray) -> pa.ListArray:
    ids = np.frombuffer(
        b"".join(packed.to_pylist()), np.min_scalar_type(len(vocabulary))
    )
    offsets = lengths_to_offsets(pc.binary_length(packed).to_numpy()) // ids.itemsize
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))


def _iter_token_batches(
    batches: Iterable[pa.RecordBatch], widths: Widths
) -> Iterator[pa.RecordBatch]:
    """Yield unpacked slices of whole documents, sized so their hash tables fit in the CPU cache."""
    for batch in batches:
        starts = run_starts(
            lengths_to_offsets(pc.binary_length(batch["a"]))[:-1] // PIECE_ID_BYTES
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            doc_ids, *packed_columns = batch.slice(start, end - start).columns
            yield pa.record_batch(
                [doc_ids, *map(_unpack, packed_columns, widths)], batch.column_names
            )


class _TokenizedBatch:
    """One tokenizer's output for a batch, with each token keyed by document and end offset."""

    def __init__(self, lists: pa.ListArray, widths: np.ndarray) -> None:
        self.ids = pc.list_flatten(lists).to_numpy()
        self.documents = pc.list_parent_indices(lists).to_numpy()
        self.borders = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        byte_offsets = lengths_to_offsets(widths[self.ids])
        self.keys = (
            self.documents << 32
            | byte_offsets[1:] - byte_offsets[self.borders][self.documents]
        )

    def table(self, name: str) -> pa.Table:
        return pa.table(
            {"document_end": self.keys, name: np.arange(len(self.ids), dtype=np.int32)}
        )


class _AlignedBatch:
    """Both tokenizations of a batch, with the index of each group's last token on each side."""

    def __init__(self, tokens: pa.RecordBatch, widths: Widths) -> None:
        self.a, self.b = map(_TokenizedBatch, (tokens["a"], tokens["b"]), widths)
        left, right = self.a.table("a"), self.b.table("b")
        boundaries = left.join(
            right, "document_end", join_type="inner", use_threads=False
        )
        self.last_a, self.last_b = (
            np.sort(boundaries[name].to_numpy()) for name in "ab"
        )

    def group_counts(self) -> np.ndarray:
        return np.diff(self.last_a.searchsorted(self.a.borders))

    def links(self) -> pa.Table:
        """Return the `document` index and token ID `pair` of each link, in text order."""
        # An A token links to the B tokens between the previous A token's end offset and its own.
        last_overlap = self.b.keys.searchsorted(self.a.keys)
        next_start = last_overlap.copy()
        next_start[self.last_a] += 1
        first_overlap = np.append(0, next_start)[:-1]
        link_counts = last_overlap - first_overlap + 1
        a_indices = np.arange(len(link_counts)).repeat(link_counts)
        b_indices = (
            np.arange(len(a_indices))
            + (first_overlap - lengths_to_offsets(link_counts)[:-1])[a_indices]
        )
        pairs = self.a.ids[a_indices].astype(np.int64) << 32 | self.b.ids[b_indices]
        return pa.table({"document": self.a.documents[a_indices], "pair": pairs})

    def groups(self, labels: pa.StringArray) -> pa.StringArray:
        """Serialize each document's groups. `labels` holds every ID and delimiter combination."""
        label_offsets = {
            sep: len(labels) // len(_MARKS) * index for index, sep in enumerate(_MARKS)
        }
        a = self.a.ids + label_offsets[_WITHIN_SIDE]
        b = self.b.ids + label_offsets[_WITHIN_SIDE]
        last_in_doc = np.unique(self.b.borders)[1:] - 1
        a[self.last_a] = self.a.ids[self.last_a] + label_offsets[_BETWEEN_SIDES]
        b[self.last_b] = self.b.ids[self.last_b] + label_offsets[_BETWEEN_GROUPS]
        b[last_in_doc] = self.b.ids[last_in_doc] + label_offsets[_AT_END]

        group_sizes = np.diff(
            np.column_stack([self.last_a, self.last_b]), axis=0, prepend=-1
        )
        is_a = np.tile([True, False], len(group_sizes)).repeat(group_sizes.ravel())
        interleaved = np.empty(len(is_a), np.int32)
        interleaved[np.flatnonzero(is_a)], interleaved[np.flatnonzero(~is_a)] = a, b
        doc_offsets = (self.a.borders + self.b.borders).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(doc_offsets, labels.take(interleaved)), ""
        )
