"""Builders for small test corpora. All texts are synthetic."""

import random
import re
import string
from collections import Counter
from itertools import cycle

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\x00",
    "no\xa0break\u2003here\x1fat\x85all",
    "ÉTÉ İstanbul \u212aelvin ΟΔΟΣ 😀😀 e\u0301 漢字",
]

# Column names that operators use internally.
CONFLICTING_COLUMNS = [
    *"id_hash text_hash _carried_0 _salt _place group range offset fraction total before".split(),
    *"words position start end digest component first place document weight".split(),
    "a.b",
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tu sha vel on ir dü".split()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_TO_LOWER)


def normalize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_prose(seed, n_words):
    """Generate sentences that pass the quality rules and vary by seed."""
    rng = random.Random(seed)

    def generate_word(position):
        if position % 4 == 1:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(rng.choices(_SYLLABLES, k=3))

    return "".join(
        generate_word(i) + (".\n" if i % 12 == 11 else " ") for i in range(n_words)
    ).strip()


def make_document_rows(texts, sources=("web",)):
    """Build one document row per text, cycling through `sources`, with ids starting at 0."""
    return [
        {
            "doc_id": i,
            "text": text,
            "lang": "en",
            "source": source,
            "n_chars": len(text or ""),
        }
        for i, (text, source) in enumerate(zip(texts, cycle(sources)))
    ]


def with_edge_case_rows(rows):
    """Add edge-case texts, nulls in every column, a duplicate row and a duplicate id."""
    edge_case_rows = [
        row | {"doc_id": -1 - row["doc_id"]}
        for row in make_document_rows(EDGE_CASE_TEXTS, ["web", None])
    ]
    return [
        *rows,
        *edge_case_rows,
        dict.fromkeys(DOCUMENT_SCHEMA.names),
        rows[0],
        rows[1] | {"doc_id": None, "lang": None},
        rows[1] | {"text": generate_prose("same id", 90)},
    ]


def create_documents_df(spark, rows, num_partitions=3):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    ).repartition(num_partitions)


def create_benchmark_df(spark, items):
    table = pa.Table.from_pylist(
        [{"item_id": item_id, "text": text} for item_id, text in items],
        pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    )
    return spark.createDataFrame(table)


def collected(result):
    return result.toArrow().to_pylist()


def to_multiset(rows, *columns):
    """Return a multiset of row tuples over `columns`, defaulting to the document columns."""
    return Counter(
        tuple(row[column] for column in columns or DOCUMENT_SCHEMA.names)
        for row in rows
    )


def runs(positions):
    """Merge a set of integers into maximal half-open spans of consecutive values."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]
