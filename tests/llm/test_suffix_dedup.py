import os
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpora import (
    to_multiset,
    collected,
    create_documents_df,
    generate_prose,
    make_document_rows,
    runs,
    with_edge_case_rows,
)
from tickerloom.llm import queries, suffix_dedup
from tickerloom.llm.multikey import sort_strings
from tickerloom.llm.suffix_dedup import remove_repeated_substrings


def repeated_bytes(rows, length):
    """Map each encoded text to the byte offsets covered by a repeated window."""

    def get_windows(text):
        return [text[start : start + length] for start in range(len(text) - length + 1)]

    def get_repeated_offsets(text):
        start_runs = runs(
            {
                start
                for start, window in enumerate(get_windows(text))
                if window_counts[window] > 1
            }
        )
        return {
            offset
            for run in start_runs
            for offset in range(run["start"], run["end"] + length - 1)
        }

    texts = [(row["text"] or "").encode() for row in rows]
    window_counts = Counter(window for text in texts for window in get_windows(text))
    return {text: get_repeated_offsets(text) for text in texts}


def assert_equals_brute_force(spark, rows, length, reported_length=None):
    actual = collected(
        remove_repeated_substrings(
            create_documents_df(spark, rows), length, reported_length
        )
    )
    assert to_multiset(actual) == to_multiset(rows)
    expected_removed, expected_reported = (
        repeated_bytes(rows, size) for size in (length, reported_length or length)
    )
    for row in actual:
        text = (row["text"] or "").encode()
        removed_offsets = expected_removed[text]
        assert row["removed_spans"] == runs(removed_offsets)
        assert row["repeated_spans"] == runs(expected_reported[text])
        assert (row["n_bytes"], row["n_removed"]) == (len(text), len(removed_offsets))
        assert row["kept"] == bytes(
            byte for offset, byte in enumerate(text) if offset not in removed_offsets
        )


def test_deduplicates_passages_near_length_thresholds(spark, as_on_a_cluster):
    texts = []
    for size in (199, 200, 398, 399, 400, 401, 450, 700, 1500):
        passage = generate_prose(size, 400).replace("ü", "u")[:size]
        texts += [
            f"{generate_prose(-size, 90)}<{passage}>",
            f"[{passage}]{generate_prose(size + 0.5, 70)}",
        ]
    repeated = generate_prose("twice", 80)
    shared = generate_prose("shared", 80)
    texts += [f"{repeated} | {repeated}", f"ä{shared}ä", f"Ĥ{shared}ö"]
    texts += ["a" * 400, "b" * 401, "xy" * 90_000]
    texts += [
        generate_prose("long", 20_000) + shared,
        *[generate_prose("copied", 100)] * 9,
        "short",
        "short",
    ]
    assert_equals_brute_force(
        spark, with_edge_case_rows(make_document_rows(texts)), 400, 200
    )


@pytest.mark.parametrize(
    "length, alphabet", [(14, "ab"), (9, "a\x00é"), (1, "abcdefgh" * 9 + "éXYZ")]
)
def test_finds_matches_across_bucket_boundaries(spark, monkeypatch, length, alphabet):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_BUCKET", 25)
    monkeypatch.setattr(suffix_dedup, "WINDOWS_PER_BLOCK", 37)
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(length * 10))) for _ in range(50)
    ]
    assert_equals_brute_force(spark, make_document_rows(texts), length)


def test_shared_boilerplate_does_not_skew_buckets(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_BUCKET", 60)
    partition_sizes = []
    original_compare = suffix_dedup._compare

    def compare_spy(buckets, *args, **kwargs):
        partition_sizes.append(
            [row[1] for row in buckets.groupBy(spark_partition_id()).count().collect()]
        )
        return original_compare(buckets, *args, **kwargs)

    monkeypatch.setattr(suffix_dedup, "_compare", compare_spy)
    rng = random.Random(0)

    def generate_noise():
        return "".join(rng.choices("abc", k=25))

    texts = [
        f"{generate_noise()} a footer of just under the length {generate_noise()}"
        for _ in range(400)
    ]
    assert_equals_brute_force(spark, make_document_rows(texts), 40)
    lead_sizes, trail_sizes, core_sizes = partition_sizes
    assert max(lead_sizes + trail_sizes) <= 120
    assert (
        sum(core_sizes) < sum(trail_sizes) < sum(lead_sizes)
        and max(core_sizes) < len(texts) / 2
    )


def test_counts_passages_below_removal_threshold(spark, tmp_path):
    long_passage, short_passage = (
        " ".join(f"{prefix}{n:03d}" for n in range(k))
        for prefix, k in zip("éb", (51, 50))
    )
    texts = [
        f"1{long_passage}2",
        f"3{long_passage}4",
        f"5{short_passage}6",
        f"7{short_passage}8",
        generate_prose(0, 300),
        None,
    ]
    create_documents_df(spark, make_document_rows(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collected(queries.repeated_strings(spark, str(tmp_path)).orderBy("doc_id"))
    assert [(row["n_removed"], row["n_passages"]) for row in rows] == [(0, 1)] * 2 + [
        (0, 0)
    ] * 4


def test_intra_document_deduplication_relies_on_suffix_sort(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_compare_all", lambda suffixes, length: [])
    docs_df = create_documents_df(
        spark,
        make_document_rows(
            [
                f"{generate_prose(1, 200)} {generate_prose(2, 200)} {generate_prose(1, 200)}"
            ]
        ),
    )
    assert remove_repeated_substrings(docs_df).first().n_removed == 0


@given(st.lists(st.text("ab", max_size=20).map(str.encode), min_size=1))
def test_multikey_quicksort_returns_ranks_and_common_prefix_lengths(strings):
    result = sort_strings(strings)
    sorted_strings = sorted(strings)
    assert [sorted_strings[rank] for rank in result.ranks] == strings
    for previous, current, actual_lcp in zip(
        sorted_strings, sorted_strings[1:], result.common[1:]
    ):
        expected_lcp = len(os.path.commonprefix([previous, current]))
        assert (
            actual_lcp >= expected_lcp
            if previous == current
            else actual_lcp == expected_lcp
        )
