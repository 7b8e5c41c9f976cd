import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests import builders
from tests.llm.corpora import (
    collected,
    create_documents_df,
    ascii_lower,
    generate_prose,
    make_document_rows,
    with_edge_case_rows,
)
from tickerloom.llm import spelling
from tickerloom.llm.kd_trees import KdTree
from tickerloom.llm.spelling import group_spellings, letter_runs


def one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if left == right or len(longer) - len(shorter) > 1:
        return False
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(shorter) == len(longer)) :]
    )


def brute_force(words, min_length=5, min_count=3):
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    rows = {}
    for word, n in counts.items():
        neighbors = sorted(
            (-counts[other], other) for other in counts if one_edit_apart(word, other)
        )
        form = neighbors[0][1] if neighbors and -neighbors[0][0] >= 2 * n else None
        rows[word] = dict(
            word=word, form=form, n=n, n_near=len(neighbors), form_n=counts.get(form)
        )
    for root, row in rows.items():
        while rows[root]["form"]:
            root = rows[root]["form"]
        row["root"] = root
    return sorted(rows.values(), key=lambda row: row["word"])


def collect_spelling_groups(occurrences_df, *args):
    return sorted(
        collected(group_spellings(occurrences_df, *args)), key=lambda row: row["word"]
    )


def create_occurrences_df(spark, words):
    return builders.create_df(
        spark, "word string", [(word,) for word in words]
    ).repartition(3)


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    counts = {
        "house": 48,
        "horse": 48,
        "hoase": 24,
        "hoaes": 5,
        "hoaase": 12,
        "hhoaase": 6,
    }
    counts |= {
        "hhoaaser": 3,
        "mouse": 25,
        "rare": 9,
        "hoose": 2,
        "häuse": 3,
        "𝔥ouse": 3,
    }
    words = list(Counter(counts).elements())
    actual = collect_spelling_groups(
        create_occurrences_df(spark, [*words, None, None, None, "", "", ""])
    )
    assert actual == brute_force(words)
    assert {row["word"]: row["root"] for row in actual if row["form"]} == {
        **dict.fromkeys(["häuse", "𝔥ouse"], "house"),
        **dict.fromkeys(["hoase", "hoaase", "hhoaase", "hhoaaser"], "horse"),
    }


def test_edge_case_and_long_texts_match_brute_force(spark):
    long_word = "ab" * 60_000
    texts = [
        generate_prose(1, 4_000),
        "ÉTÉES Étées étées a×b÷c " * 3,
        f"{long_word} " * 6,
    ]
    texts += [f"{long_word[1:]} {long_word[:-1]}c {'z' * 90_000} {'z' * 89_999}y"] * 3
    rows = with_edge_case_rows(make_document_rows(texts))
    words = [
        word
        for row in rows
        for word in re.findall("[a-zÀ-ÿ]+", ascii_lower(row["text"]))
    ]
    assert collect_spelling_groups(
        letter_runs(create_documents_df(spark, rows))
    ) == brute_force(words)


@pytest.mark.parametrize("alphabet, sampled", [("ab", 10**6), ("abc\x00é", 1_500)])
def test_dense_vocabularies_match_brute_force_across_tiles(
    spark, as_on_a_cluster, monkeypatch, alphabet, sampled
):
    monkeypatch.setattr(spelling, "STEMS_PER_TILE", 60)
    monkeypatch.setattr(spelling, "MIN_SAMPLED_PER_LEAF", 10)
    monkeypatch.setattr(spelling, "SAMPLED_LETTERS", sampled)
    monkeypatch.setattr(spelling, "EDITS_PER_BLOCK", 7)
    rng = random.Random(alphabet)
    words = ["".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(2_000)]
    assert collect_spelling_groups(
        create_occurrences_df(spark, words), 1, 1
    ) == brute_force(words, 1, 1)


def test_large_anagram_set_does_not_skew_tiles(spark, monkeypatch):
    monkeypatch.setattr(spelling, "STEMS_PER_TILE", 500)
    words = ["".join(letters) for letters in permutations("abcdefg")]
    tiling = spelling._fit_tiling(create_occurrences_df(spark, words))
    code_points = np.array([list(map(ord, word)) for word in words])
    for stems in (
        spelling._Stems.whole(code_points),
        spelling._Stems.shortened(code_points),
    ):
        assert np.bincount(tiling.tiles(stems)).max() < 750


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="dominance"):
        group_spellings(create_occurrences_df(spark, []), dominance=1)


@settings(deadline=None)
@given(
    arrays(
        np.int8, st.tuples(st.integers(2, 80), st.just(4)), elements=st.integers(0, 3)
    ),
    st.integers(0, 2),
    st.integers(0, 2),
)
def test_kd_tree_range_search_matches_brute_force(vectors, surplus, deficit):
    points, queries = vectors[::2], vectors[1::2]
    blocks = KdTree(points, 2).search(points, queries, surplus, deficit)
    deltas = queries[:, None] - points
    in_range = (deltas.clip(0).sum(axis=2) <= surplus) & (
        (-deltas).clip(0).sum(axis=2) <= deficit
    )
    assert sorted(pair for block in blocks for pair in zip(*block)) == list(
        zip(*in_range.nonzero())
    )
