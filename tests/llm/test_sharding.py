from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit

from tests.llm.corpora import (
    to_multiset,
    collected,
    create_documents_df,
    generate_prose,
    make_document_rows,
    with_edge_case_rows,
)
from tickerloom.llm import sharding
from tickerloom.llm.prefix_sums import random_fraction
from tickerloom.llm.rows import DOCUMENT_KEY, key_columns
from tickerloom.llm.sharding import interleave_shards, write_shards

SOURCES = ["hot"] * 6 + ["books", "books", "code", None]
ROWS = with_edge_case_rows(
    make_document_rows(
        [generate_prose(0, 50_000), *(f"text {i % 40}" for i in range(700))], SOURCES
    )
)


def test_shards_are_balanced_contiguous_and_stratified_by_source(
    spark, as_on_a_cluster
):
    sharded_rows = collected(interleave_shards(create_documents_df(spark, ROWS), 7))
    assert to_multiset(sharded_rows) == to_multiset(ROWS)
    shards = defaultdict(list)
    for row in sharded_rows:
        shards[row["shard"]].append(row)
    assert sorted(shards) == list(range(7))
    assert {len(rows) for rows in shards.values()} <= {
        len(ROWS) // 7,
        len(ROWS) // 7 + 1,
    }
    for rows in shards.values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
        for source, total in to_multiset(ROWS, "source").items():
            assert abs(to_multiset(rows, "source")[source] - total / 7) < 2


def test_shard_assignments_match_sort_by_fractional_rank(spark):
    docs_df = create_documents_df(
        spark, make_document_rows([f"text {i % 40}" for i in range(500)], SOURCES)
    )
    random_columns = {
        "draw": random_fraction(3, *DOCUMENT_KEY, "repeat"),
        "phase": random_fraction(3, "source"),
    }
    rows = collected(
        docs_df.withColumns(key_columns() | {"repeat": lit(1)}).withColumns(
            random_columns
        )
    )
    source_totals = Counter(row["source"] for row in rows)
    source_offsets = Counter()
    for row in sorted(rows, key=lambda row: row["draw"]):
        row["rank"] = (source_offsets[row["source"]] + row["phase"]) / source_totals[
            row["source"]
        ]
        source_offsets[row["source"]] += 1
    shard_sizes = Counter()
    for position, row in enumerate(sorted(rows, key=lambda row: row["rank"])):
        row["shard"] = position * 7 // len(rows)
        row["slot"] = shard_sizes[row["shard"]]
        shard_sizes[row["shard"]] += 1
    sharded_rows = collected(interleave_shards(docs_df, 7, seed=3))
    assert to_multiset(sharded_rows, "doc_id", "shard", "slot") == to_multiset(
        rows, "doc_id", "shard", "slot"
    )


def test_single_document_sources_do_not_skew_range_buckets(spark, monkeypatch):
    captured_dfs, original_rank = [], sharding._rank
    monkeypatch.setattr(
        sharding, "_rank", lambda df: captured_dfs.append(df) or original_rank(df)
    )
    source_expr = "IF(id % 2 = 0, 'big', string(id)) AS source"
    interleave_shards(
        spark.range(60_000).selectExpr("id AS doc_id", "'' AS text", source_expr), 24
    )
    bucket_counts = collected(
        captured_dfs[-1].groupBy(floor(col("fraction") * 32)).count()
    )
    assert max(row["count"] for row in bucket_counts) < 1.1 * 60_000 / 32


def test_order_depends_only_on_seed(spark, configure):
    def collect_assignments(rows, seed):
        sharded_rows = collected(
            interleave_shards(create_documents_df(spark, rows), 5, seed)
        )
        return to_multiset(sharded_rows, "doc_id", "text", "shard", "slot")

    baseline = collect_assignments(ROWS, seed=1)
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        collect_assignments(ROWS[::-1], seed=1)
        == baseline
        != collect_assignments(ROWS, seed=2)
    )


def test_repeated_documents_are_distributed_across_shards(spark):
    rows = make_document_rows([f"text {i}" for i in range(60)]) * 3
    sharded_rows = collected(interleave_shards(create_documents_df(spark, rows), 12))
    assert len(to_multiset(sharded_rows, "doc_id", "shard")) > 150


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        interleave_shards(create_documents_df(spark, ROWS), 3), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(len(ROWS) // 3))


def test_assigns_distinct_shards_when_fewer_rows_than_shards(spark):
    sharded_rows = collected(
        interleave_shards(create_documents_df(spark, ROWS[1:4]), 24)
    )
    assert to_multiset(sharded_rows, "shard", "slot") == {
        (0, 0): 1,
        (8, 0): 1,
        (16, 0): 1,
    }
    with pytest.raises(ValueError):
        interleave_shards(create_documents_df(spark, []), 0)
