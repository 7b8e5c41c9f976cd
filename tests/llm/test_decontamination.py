import random
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    to_multiset,
    create_benchmark_df,
    collected,
    create_documents_df,
    normalize_words,
    generate_prose,
    make_document_rows,
    runs,
    with_edge_case_rows,
)
from tickerloom.llm import decontamination
from tickerloom.llm.decontamination import find_contamination


def assert_equals_brute_force(spark, rows, items, window, gram):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = normalize_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_window[tuple(words[start : start + window])].add(item_id)

    docs = create_documents_df(spark, rows)
    benchmark_df = create_benchmark_df(spark, items)
    actual = collected(find_contamination(docs, benchmark_df, window, gram))
    assert to_multiset(actual) == to_multiset(rows)
    for row in actual:
        words = normalize_words(row["text"])
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_window)):
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_window.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        assert (row["n_words"], row["n_hit"], row["hit_spans"]) == (
            len(words),
            len(hit_positions),
            runs(hit_positions),
        )
        assert (row["item_ids"], row["contaminated"]) == (
            sorted(map(str, item_ids - {None})),
            bool(hit_positions),
        )
    return actual


def test_detects_full_window_matches_and_ignores_shorter_overlaps(
    spark, as_on_a_cluster
):
    question = generate_prose("question", 30).split()
    items = [
        (2, " ".join(question)),
        (10, " ".join(question[12:])),
        (2, "İstanbul \u212aelvin"),
        (3, "kelvin"),
        (4, "ONE!"),
        (None, generate_prose("unnamed", 10)),
        (5, None),
        (6, "?!"),
    ]
    excerpts = [
        ", ".join(question[i : i + size]) for size in (9, 10, 17) for i in range(21)
    ]
    texts = [
        f"{'so ' * (i % 7)}{excerpt}{' etc' * (i % 3)}"
        for i, excerpt in enumerate(excerpts)
    ]
    texts += [
        generate_prose("unnamed", 10),
        f"{generate_prose(0, 60_000)} {excerpts[25]} {excerpts[25]}",
    ]
    actual = assert_equals_brute_force(
        spark, with_edge_case_rows(make_document_rows(texts)), items, 10, 7
    )
    assert not any(row["contaminated"] for row in actual if row["doc_id"] in range(21))


@pytest.mark.parametrize("window, gram", [(10, 7), (6, 1), (5, 5)])
def test_no_false_negatives_with_hash_ties_and_saturated_prefilter(
    spark, monkeypatch, window, gram
):
    monkeypatch.setattr(decontamination, "SIEVE_ROWS", 1)
    rng = random.Random(window)

    def generate_text(n_words):
        return " ".join(rng.choices("aab", k=n_words))

    items = [(i, generate_text(rng.randrange(window - 2, 25))) for i in range(6)] + [
        (9, "b " * 12)
    ]
    rows = make_document_rows(
        [generate_text(rng.randrange(60)) for _ in range(60)] + ["b " * 40]
    )
    assert_equals_brute_force(spark, rows, items, window, gram)


@pytest.mark.parametrize("window, gram", [(10, 7), (14, 2)])
def test_winnowing_emits_leftmost_min_hash_of_each_window_once(spark, window, gram):
    rng = random.Random(gram)
    rows = [(n, rng.choices("aab", k=n), window) for n in range(45)]
    texts_df = spark.createDataFrame(rows, "n int, words array<string>, length int")
    gram_hash = f"xxhash64(slice(words, at + 1, {gram})) << 32"
    hashed_df = texts_df.selectExpr("n", f"transform(words, (word, at) -> {gram_hash})")
    expected = {
        (n, min(range(start, start + window - gram + 1), key=hashes.__getitem__))
        for n, hashes in hashed_df.collect()
        for start in range(n - window + 1)
    }
    actual = (
        decontamination._winnow(texts_df, window, gram)
        .select("n", "position")
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_short_items_of_all_lengths_are_matched_in_single_pass(spark, monkeypatch):
    fingerprint_dfs = []
    original_winnow = decontamination._winnow
    monkeypatch.setattr(
        decontamination,
        "_winnow",
        lambda *args: fingerprint_dfs.append(original_winnow(*args))
        or fingerprint_dfs[-1],
    )
    items = [
        (n, " ".join(["what", "is", *(f"w{n}x{i}" for i in range(n))]))
        for n in range(1, 8)
    ]
    items += [(8, "alone"), (9, "two words")]
    excerpts = [text[:end] for _, text in items for end in (None, text.rfind(" "))]
    rows = make_document_rows(
        [f"what is {generate_prose(excerpt, 30)} {excerpt}" for excerpt in excerpts]
    )
    actual = assert_equals_brute_force(spark, rows, items, 10, 7)
    assert sum(row["contaminated"] for row in actual) == len(items)
    assert fingerprint_dfs[-1].count() == sum(row["n_words"] for row in actual)


def test_empty_benchmark_flags_no_documents(spark):
    assert_equals_brute_force(
        spark, make_document_rows([generate_prose(0, 20), None]), [], 10, 7
    )


def test_hits_do_not_fan_out_when_items_share_an_instruction(spark, monkeypatch):
    hit_dfs = []
    original_merge_spans = decontamination.merge_spans
    instruction = generate_prose("instruction", 20)
    monkeypatch.setattr(
        decontamination,
        "merge_spans",
        lambda hits: hit_dfs.append(hits) or original_merge_spans(hits),
    )
    docs = create_documents_df(
        spark, make_document_rows([f"{instruction} text{i}" for i in range(300)])
    )
    benchmark_df = create_benchmark_df(
        spark, [(i, f"{instruction} item{i}") for i in range(200)]
    )
    actual = collected(find_contamination(docs, benchmark_df))
    assert {(row["n_hit"], len(row["item_ids"])) for row in actual} == {(20, 200)}
    # Each document has 11 matching windows, with at most 4 fingerprints per window.
    assert hit_dfs[0].count() <= 300 * 11 * 4
