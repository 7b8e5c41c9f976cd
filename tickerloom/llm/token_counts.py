"""Token counts per field or section, attributed by the tokens' character offsets.

Encoding sections separately produces different tokens at their boundaries than a model will see.
Instead, the full text is encoded once and each token is assigned to at most one section.
"""

import base64
import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.functions.workers import broadcast_per_worker
from tickerloom.llm.batches import expand_runs, lengths_to_offsets, pieces
from tickerloom.llm.words import text_or_empty

PIECE_BYTES = 2 * 2**20

# The standard byte-level BPE split pattern, rewritten to limit stack usage on very long runs.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|(?:\s{64}(?!\S))*\s+(?!\S)|\s++"
)

# Treats each line as a section, named after the capture group that matches it.
LINE_PATTERN = re.compile(
    r"(?P<heading>#+ .*)|(?P<list_item>[-*•] .*)|(?P<paragraph>.+)"
)

# Rules for assigning a token that overlaps several sections. Ties go to the earlier section.
BOUNDARY_RULES = ("largest_overlap", "first", "last")

_SECTION_FIELDS = {
    "name": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "n_tokens": pa.int64(),
}
_COUNTS_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "n_crossing": pa.int64(),
        "n_unassigned": pa.int64(),
        "sections": pa.list_(pa.struct(_SECTION_FIELDS)),
    }
)


class BytePairTokenizer:
    """A byte-level BPE tokenizer built from the `<base64 token> <rank>` lines of a tiktoken file."""

    def __init__(self, ranks: str, pattern: str = SPLIT_PATTERN) -> None:
        lines = map(str.split, ranks.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = pattern
        self._sizes = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self._sizes[list(self._ranks.values())] = [len(token) for token in self._ranks]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=self._pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points, widened to whole characters."""
        ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        byte_offsets = lengths_to_offsets(self._sizes[ids])
        if text.isascii():
            return byte_offsets[:-1], byte_offsets[1:]
        char_counts = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
        return char_counts[byte_offsets[:-1]] - 1, char_counts[byte_offsets[1:] - 1]


def join_fields(
    rows: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate fields into `text` and add their spans as `sections`. Treats null as empty."""
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    start, sections = lit(0), []
    for field, value in zip(fields, values):
        end = start + length(value)
        name = lit(field).alias("name")
        sections.append(struct(name, start.alias("start"), end.alias("end")))
        start = end + len(separator)
    text = concat_ws(separator, *values)
    return rows.withColumns({"text": text, "sections": array(*sections)})


def count_tokens(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    sections: re.Pattern | str = LINE_PATTERN,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_crossing`, `n_unassigned` and `sections` counts per document.

    `sections` is a pattern to match, or the name of an array column of (name, start, end) structs
    (code points, end exclusive). Sections are sorted and clipped to the text, and any overlap
    belongs to the earlier one. Sections with a null bound are dropped.

    A token that crosses a section boundary is assigned according to `rule`. A token that overlaps
    no section is unassigned, so the counts add up to `n_tokens`. Null text is treated as empty and
    has no tokens. Rows are processed independently, including duplicates, without a shuffle.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"rule must be one of {BOUNDARY_RULES}, not {rule!r}")
    get_tokenizer = broadcast_per_worker(docs.sparkSession, tokenizer)
    has_section_column = isinstance(sections, str)

    def count_row(row: dict) -> dict:
        text = row["text"]
        if has_section_column:
            raw_sections = [
                (s["name"], s["start"], s["end"]) for s in row["given"] or [] if s
            ]
        else:
            raw_sections = [
                (match.lastgroup, *match.span()) for match in sections.finditer(text)
            ]
        return _count_section_tokens(
            *get_tokenizer().spans(text), _make_disjoint(raw_sections, len(text)), rule
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, PIECE_BYTES):
            counts = pa.RecordBatch.from_pylist(
                [count_row(row) for row in chunk.to_pylist()], _COUNTS_SCHEMA
            )
            yield counts.add_column(0, chunk.schema.field("doc_id"), chunk["doc_id"])

    section_columns = [col(sections).alias("given")] if has_section_column else []
    texts = docs.select("doc_id", text_or_empty().alias("text"), *section_columns)
    schema = StructType([texts.schema["doc_id"], *from_arrow_schema(_COUNTS_SCHEMA)])
    return texts.mapInArrow(count_partition, schema)


def _make_disjoint(sections: list[tuple], text_length: int) -> list[tuple]:
    clipped, last_end = [], 0
    for name, start, end in sorted(
        (s for s in sections if None not in s[1:]), key=lambda s: s[1:]
    ):
        start = min(max(start, last_end), text_length)
        last_end = min(max(end, start), text_length)
        clipped.append((name, start, last_end))
    return clipped


def _count_section_tokens(
    starts: np.ndarray, ends: np.ndarray, sections: list[tuple], rule: str
) -> dict:
    """Interval-join sorted tokens with sorted disjoint sections, and count each token once."""
    section_starts, section_ends = (
        np.array([section[1:] for section in sections], np.int64).reshape(-1, 2).T
    )
    first_overlap = ends.searchsorted(section_starts, "right")
    end_overlap = starts.searchsorted(section_ends)
    end_overlap = np.where(section_starts < section_ends, end_overlap, first_overlap)
    first_inside = np.minimum(starts.searchsorted(section_starts), end_overlap)
    end_inside = np.maximum(ends.searchsorted(section_ends, "right"), first_inside)

    # Build (token, section) pairs for the tokens that cross either boundary of a section.
    n_crossing = np.append(first_inside - first_overlap, end_overlap - end_inside)
    token_idx = expand_runs(np.append(first_overlap, end_inside), n_crossing)
    section_idx = np.repeat(np.tile(np.arange(len(sections)), 2), n_crossing)
    overlaps = np.minimum(ends[token_idx], section_ends[section_idx]) - np.maximum(
        starts[token_idx], section_starts[section_idx]
    )
    sort_key = {
        "largest_overlap": -overlaps,
        "first": section_idx,
        "last": -section_idx,
    }[rule]
    order = np.lexsort((section_idx, sort_key, token_idx))
    assigned_sections = section_idx[order][
        np.unique(token_idx[order], return_index=True)[1]
    ]

    counts = (
        end_inside
        - first_inside
        + np.bincount(assigned_sections, minlength=len(sections))
    )
    return {
        "n_tokens": len(starts),
        "n_crossing": len(assigned_sections),
        "n_unassigned": len(starts) - int(counts.sum()),
        "sections": [
            (*section, count) for section, count in zip(sections, counts.tolist())
        ],
    }
