from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    to_multiset,
    collected,
    create_documents_df,
    generate_prose,
    make_document_rows,
    split_on_whitespace,
    with_edge_case_rows,
)
from tickerloom.llm.mixing import cycle_weights, mix_sources, repeat_epochs
from tickerloom.llm.prefix_sums import random_fraction
from tickerloom.llm.rows import DOCUMENT_KEY, key_columns

# The emoji sorts last by code point, although in UTF-16 it would precede the fullwidth letter.
SOURCES = (
    ["hot"] * 30 + ["z"] * 6 + ["ｚ"] * 5 + ["😀"] * 5 + ["A", "a", "a", "a", None]
)
ROWS = with_edge_case_rows(
    make_document_rows([generate_prose(i, 5 + i % 37) for i in range(255)], SOURCES)
)
ROWS += make_document_rows(["", None], ["wordless"])


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        remaining = Fraction(sum(sizes.values()) - sum(capped_targets.values()))
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def words_by_source(rows, count_words):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += count_words(row)
    return totals


def test_each_source_is_sampled_to_its_target(spark, as_on_a_cluster):
    docs_df = create_documents_df(spark, ROWS)
    mixed_df = mix_sources(docs_df, cycle_weights(docs_df, [5, 2, 1]))
    rows = collected(mixed_df)
    sizes = words_by_source(ROWS, lambda row: len(split_on_whitespace(row["text"])))
    targets = expected_targets(sizes)
    assert (
        1
        < sum(targets[source] == 3 * size for source, size in sizes.items())
        < len(sizes) - 1
    )

    assert to_multiset(rows) == to_multiset(ROWS)
    for row in rows:
        assert row["size"] == len(split_on_whitespace(row["text"]))
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        epochs = round(row["target"]) // max(row["source_size"], 1)
        assert epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]
    sampled_words = words_by_source(rows, lambda row: row["taken"])
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    truncated_rows = [row for row in rows if row["taken"] % max(row["size"], 1)]
    assert set(to_multiset(truncated_rows, "source").values()) == {1}

    shuffled_df = docs_df.withColumns(key_columns()).orderBy(
        random_fraction(0, *DOCUMENT_KEY)
    )
    expected = collected(shuffled_df)
    remaining = Counter(sampled_words)
    for row in expected * 3:
        word_count = min(
            len(split_on_whitespace(row["text"])), remaining[row["source"]]
        )
        row["taken"] = row.get("taken", 0) + word_count
        remaining[row["source"]] -= word_count
    assert to_multiset(rows, "doc_id", "text", "taken") == to_multiset(
        expected, "doc_id", "text", "taken"
    )

    repeated_rows = collected(repeat_epochs(mixed_df))
    assert (
        words_by_source(
            repeated_rows, lambda row: len(split_on_whitespace(row["text"]))
        )
        == sampled_words
    )


def test_sampling_is_deterministic_across_partitionings(spark, configure):
    def collect_sample(rows, seed):
        docs_df = create_documents_df(spark, rows)
        mixed_df = mix_sources(docs_df, cycle_weights(docs_df, [1]), seed=seed)
        return to_multiset(collected(mixed_df), "doc_id", "taken")

    baseline = collect_sample(ROWS, 0)
    configure("spark.sql.shuffle.partitions", 3)
    assert collect_sample(ROWS[::-1], 0) == baseline != collect_sample(ROWS, 1)


def test_supports_custom_weights_and_size_column(spark):
    docs_df = create_documents_df(
        spark, make_document_rows(["x" * 10] * 40, ["a", "b", "unlisted", None])
    )
    values_sql = "('a', 1), ('a', 2), (NULL, 1), ('b', -1), ('gone', 9)"
    weights_df = spark.sql(f"VALUES {values_sql} AS weights(source, weight)")
    rows = collected(mix_sources(docs_df, weights_df, share=0.5, size=col("n_chars")))
    assert words_by_source(rows, lambda row: row["taken"]) == Counter(
        {"a": 150, None: 50}
    )
    rows = collected(
        mix_sources(docs_df, weights_df, share=9, max_epochs=2, size=col("n_chars"))
    )
    assert words_by_source(rows, lambda row: row["taken"]) == Counter(
        {"a": 200, None: 200}
    )
