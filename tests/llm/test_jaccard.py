import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collected,
    create_documents_df,
    ascii_lower,
    generate_prose,
    make_document_rows,
    split_on_whitespace,
    with_edge_case_rows,
)
from tickerloom.llm import jaccard, shingles
from tickerloom.llm.jaccard import (
    count_overlap,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)


def make_shingle_set(text, size):
    words = split_on_whitespace(ascii_lower(text))
    starts = range(max(len(words) - size + 1, 1))
    return frozenset(tuple(words[start : start + size]) for start in starts) - {()}


def expected_groups(rows, size, threshold):
    """Compute each row's id, shingle count, component id and component size by brute force."""
    sets = [make_shingle_set(row["text"], size) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(
            sets[a] | sets[b]
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    group_doc_ids = [
        {rows[member]["doc_id"] for member in group} - {None} for group in groups
    ]
    return Counter(
        (row["doc_id"], len(shingle_set), min(doc_ids, default=None), len(group))
        for row, shingle_set, doc_ids, group in zip(rows, sets, group_doc_ids, groups)
    )


def generate_edit_chains(seed):
    """Generate chains of edited texts so that many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for chain_id in range(25):
        header = generate_prose("header", 8 * (chain_id % 4)).split()
        words = header + generate_prose(chain_id, rng.randrange(3, 90)).split()
        for _ in range(rng.randrange(1, 12)):
            texts.append(rng.choice([" ", "\n", "\t "]).join(words))
            edit_index = rng.randrange(len(words))
            words = rng.choice(
                [
                    words,
                    [word.capitalize() for word in words],
                    words + generate_prose(rng.random(), rng.randrange(1, 20)).split(),
                    words[: max(1, len(words) * 4 // 5)],
                    [*words[:edit_index], "edit", *words[edit_index + 1 :]],
                ]
            )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size, threshold, max_common", [(5, 0.75, 1000), (2, 0.6, 3)])
def test_components_match_brute_force(
    spark, as_on_a_cluster, monkeypatch, size, threshold, max_common
):
    monkeypatch.setattr(shingles, "MAX_COMMON", max_common)
    exactly_at_threshold = ["a b c d e f g h", "a b c d e f g", "a b c d e f x"]
    long_text = generate_prose("long", 30_000)
    texts = [
        *generate_edit_chains(size),
        *exactly_at_threshold,
        "Two words",
        "two  WORDS",
        long_text,
        f"{long_text} a",
    ]
    rows = with_edge_case_rows(make_document_rows(texts))
    groups_df = near_duplicate_groups(create_documents_df(spark, rows), size, threshold)
    assert to_multiset(collected(groups_df), *groups_df.columns) == expected_groups(
        rows, size, threshold
    )


def test_similar_pairs_match_brute_force_and_duplicates_share_set_id(spark):
    texts = [*generate_edit_chains(1), *EDGE_CASE_TEXTS]
    rows = make_document_rows(texts)
    pairs, members = map(
        collected, similar_pairs(create_documents_df(spark, [*rows, rows[0]]))
    )
    assert to_multiset(members, "doc_id") == to_multiset([*rows, rows[0]], "doc_id")

    id_set_pairs = {
        (row["set_id"], make_shingle_set(texts[row["doc_id"]], 5)) for row in members
    }
    sets_by_id = dict(id_set_pairs)
    assert len(id_set_pairs) == len(sets_by_id) == len(set(sets_by_id.values()))
    assert not sets_by_id.pop(None)
    scored_pairs = [
        (
            low,
            high,
            len(sets_by_id[low] & sets_by_id[high])
            / len(sets_by_id[low] | sets_by_id[high]),
        )
        for low, high in combinations(sorted(sets_by_id), 2)
    ]
    expected = Counter(pair for pair in scored_pairs if pair[2] >= 0.75)
    assert (
        expected and to_multiset(pairs, "low_set", "high_set", "similarity") == expected
    )


def test_empty_input_returns_no_pairs(spark):
    assert [collected(df) for df in similar_pairs(create_documents_df(spark, []))] == [
        [],
        [],
    ]


@pytest.fixture
def verified(monkeypatch):
    """Record the candidate pairs that reach token-level verification."""
    verified_pairs = []
    original_verify = jaccard._verify

    def record_verified_pairs(pairs, *args):
        verified_pairs.extend(
            (bytes(pair.low), bytes(pair.high)) for pair in pairs.collect()
        )
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verify", record_verified_pairs)
    return verified_pairs


def test_large_near_duplicate_group_verifies_few_pairs_and_keeps_one_row(
    spark, verified
):
    words = generate_prose("original", 150).split()
    variants = [
        " ".join([*words[: i % 150], f"v{i}", *words[i % 150 + 1 :]])
        for i in range(600)
    ]
    rows = make_document_rows(
        [
            *variants,
            *[generate_prose("copied", 80)] * 300,
            generate_prose("alone", 80),
            None,
        ]
    )
    deduplicated = collected(
        drop_near_duplicates(create_documents_df(spark, [*rows, rows[0], rows[-1]]))
    )
    assert to_multiset(deduplicated) == to_multiset(
        [rows[0], rows[600], rows[-2], rows[-1]]
    )
    assert len(set(verified)) == len(verified) < 15 * len(variants)


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of posting pairs each prefix join produces before filtering."""
    pair_counts = []
    original_candidates = jaccard._candidates

    def record_pair_count(joined_df, threshold):
        pair_counts.append(joined_df.count())
        return original_candidates(joined_df, threshold)

    monkeypatch.setattr(jaccard, "_candidates", record_pair_count)
    return pair_counts


def test_shared_template_does_not_cause_quadratic_join(spark, meetings):
    texts = [
        f"{generate_prose('template', 164)} {generate_prose(i, 40)}" for i in range(300)
    ]
    actual = collected(
        near_duplicate_groups(create_documents_df(spark, make_document_rows(texts)))
    )
    assert to_multiset(actual, "component_size") == {(1,): len(texts)}
    assert sum(meetings) < 60 * len(texts)


def test_two_large_groups_just_below_threshold_do_not_cause_quadratic_join(
    spark, meetings
):
    texts = [
        f"{generate_prose('template', 164)} {generate_prose(i % 2, 40)} v{i}"
        for i in range(300)
    ]
    actual = collected(
        near_duplicate_groups(create_documents_df(spark, make_document_rows(texts)))
    )
    assert to_multiset(actual, "component_id") == {(0,): 150, (1,): 150}
    assert sum(meetings) < 60 * len(texts)


def test_shared_paragraphs_keep_join_size_and_verified_pairs_bounded(
    spark, meetings, verified
):
    rng = random.Random(0)
    paragraph_options = [
        [generate_prose(f"{slot}-{choice}", 40) for choice in range(10)]
        for slot in range(6)
    ]
    pages = [" ".join(map(rng.choice, paragraph_options)) for _ in range(1000)]
    rows = make_document_rows(
        [*pages, *(f"{page} and a footer" for page in pages[:20])]
    )
    groups_df = near_duplicate_groups(create_documents_df(spark, rows))
    assert to_multiset(collected(groups_df), *groups_df.columns) == expected_groups(
        rows, 5, 0.75
    )
    assert len(set(verified)) == len(verified) < len(rows)
    assert sum(meetings) < 200 * len(rows)


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(1, 20))
def test_suffix_filter_does_not_change_overlap_result(
    left_tokens, right_tokens, min_overlap
):
    arrays = (
        np.array(sorted(tokens), np.int64) for tokens in (left_tokens, right_tokens)
    )
    overlap = len(left_tokens & right_tokens)
    assert count_overlap(*arrays, min_overlap) == (
        overlap if overlap >= min_overlap else 0
    )
