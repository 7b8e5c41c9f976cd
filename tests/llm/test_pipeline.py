from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    to_multiset,
    create_benchmark_df,
    collected,
    create_documents_df,
    generate_prose,
    make_document_rows,
)


def test_pipeline_applies_all_stages(spark, tmp_path):
    question = generate_prose("question", 20)
    original = generate_prose("original", 200)
    clean_texts = [original, *(generate_prose(i, 60 + i) for i in range(59))]
    # Synthetic low-quality, duplicate and benchmark-contaminated documents.
    rejected_texts = [None, "too short", "buy now " * 90, original, original + " again"]
    rejected_texts.append(f"{generate_prose('leak', 70)} {question}")
    rows = make_document_rows(clean_texts + rejected_texts, ["a", "b", "c"])
    create_documents_df(spark, [*rows, rows[0]]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_benchmark_df(spark, [(1, question)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.dtypes == [
        *create_documents_df(spark, []).dtypes,
        ("shard", "int"),
        ("slot", "bigint"),
    ]
    sharded_rows = collected(result_df)
    word_counts = Counter()
    for row in sharded_rows:
        assert clean_texts[row["doc_id"]].startswith(row["text"]) and row[
            "n_chars"
        ] == len(row["text"])
        word_counts[row["source"]] += len(row["text"].split())
    total_words = sum(len(text.split()) for text in clean_texts)
    assert word_counts == pytest.approx(
        {"a": total_words * 5 / 8, "b": total_words * 2 / 8, "c": total_words / 8},
        abs=0.5,
    )
    assert {row["doc_id"] for row in sharded_rows} >= set(range(0, 60, 3))
    assert len(to_multiset(sharded_rows, "shard", "slot")) == len(sharded_rows)
    assert len(to_multiset(sharded_rows, "shard")) == 24
    assert (
        to_multiset(sharded_rows, *DOCUMENT_SCHEMA.names) - to_multiset(rows * 3)
    ).total() <= 3


def test_mix_does_not_require_n_chars_column(spark):
    docs_df = create_documents_df(
        spark, make_document_rows([generate_prose(seed, 70) for seed in range(5)], "ab")
    ).drop("n_chars")
    mixed_df = corpus_pipeline.mix(spark, docs_df, "")
    assert mixed_df.columns == docs_df.columns
    assert sum(len(row["text"].split()) for row in collected(mixed_df)) == 350
