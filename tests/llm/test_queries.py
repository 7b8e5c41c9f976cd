"""Test the built-in corpus queries against reference SQL and hand-computed digest columns."""

import zlib
from hashlib import sha256

import pytest

from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import collected, create_documents_df, make_document_rows
from tickerloom.llm import queries, queries_sql

# The email and IP addresses are synthetic test data.
TEXT = "é MIT License, CC BY-NC # a@b.example 10.0.0.1 " + "z" * 401


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["near_duplicates", "benchmark_contamination"],
)
def test_queries_match_reference_sql(spark, data_root, query, statement):
    data_dir = data_root / "sf0.01"
    assert_same_table(
        query(spark, str(data_dir)).toArrow(), run_sql(statement, data_dir)
    )


def test_quality_verdicts_agree_with_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    quality_df = queries.quality_verdicts(spark, str(data_dir)).filter("n_words >= 50")
    rows = collected(quality_df.join(labels_df, "doc_id"))
    assert (
        sum(row["kept"] == bool(row["quality"]) for row in rows) >= 0.9 * len(rows) > 0
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (
            queries.interleaved_shards,
            {
                "size": 457,
                "text_crc32": zlib.crc32(TEXT.encode()),
                "law": "rows",
                "grown_shard": None,
            },
        ),
        (
            queries.quality_verdicts,
            {"n_words": 9, "n_symbols": 1, "base_failed": True, "kept": False},
        ),
        (queries.section_token_counts, {"n_crossing": 0, "n_unassigned": 0}),
        (
            queries.license_labels,
            {
                "n_base": 2,
                "first_word": 1,
                "last_word": 3,
                "base_labels": "cc-by,mit",
                "labels": "cc-by,cc-by-nc,mit",
            },
        ),
        (queries.source_mix, {"size": 9, "source_size": 9, "target": 9.0, "taken": 9}),
        (
            queries.personal_data,
            {
                "n_email": 1,
                "n_ip": 1,
                "n_card": 0,
                "spans": "email:26:37,ip:38:46",
                "base_sha256": sha256(b"email:26:37,ip:38:46").hexdigest(),
            },
        ),
        (
            queries.repeated_strings,
            {
                "n_removed": 401,
                "n_spans": 1,
                "kept_sha256": sha256(TEXT[:-401].encode()).hexdigest(),
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_output_for_single_document(spark, tmp_path, query, expected):
    create_documents_df(spark, make_document_rows([TEXT]), 1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (row,) = collected(query(spark, str(tmp_path)))
    assert {name: row[name] for name in expected} == expected


def test_null_text_is_packed_as_single_eos_token(spark, tmp_path):
    create_documents_df(spark, make_document_rows([None]), 1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    checksum = zlib.crc32(b"\x01\x00\x00\x00")
    expected = [{"doc_id": 0, "start": 0, "n_tokens": 1, "ids_crc32": checksum}]
    assert collected(queries.packed_token_ids(spark, str(tmp_path))) == expected
