"""All addresses, numbers, identifiers and secrets in this module are synthetic test data."""

import math
import random
import re
from collections import defaultdict

import pytest

from tests import builders
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collected,
    create_documents_df,
    make_document_rows,
    with_edge_case_rows,
)
from tickerloom.llm import queries
from tickerloom.llm.pii import DISCOVERED_KIND, bootstrap, find_personal_data, redact


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    terms = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(float(p) <= 255 for p in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def get_seed_spans(row):
    return [
        (s["kind"], s["start"], s["end"])
        for s in row["spans"]
        if s["kind"] != DISCOVERED_KIND
    ]


def find_discovered_identifiers(spark, texts, **options):
    rows = collected(
        find_personal_data(
            create_documents_df(spark, make_document_rows(texts)), **options
        )
    )
    spans = [
        (row["text"], s)
        for row in rows
        for s in row["spans"]
        if s["kind"] == DISCOVERED_KIND
    ]
    return sorted(text[span["start"] : span["end"]] for text, span in spans)


def test_seed_spans_match_reference_regexes(spark, as_on_a_cluster):
    rng = random.Random(0)
    fragments = [
        "a@b.example",
        "4111 1111-1111 1111",
        "10.0.0.255",
        "+1 (555) 010",
        *"😀@._-+ \n06x",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    texts += [
        "a@b.example_c@d.example",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0001.2.3.0255",
    ]
    rows = with_edge_case_rows(make_document_rows(texts))
    actual = collected(find_personal_data(create_documents_df(spark, rows)))
    assert to_multiset(actual) == to_multiset(rows)
    assert {kind for row in actual for kind, _, _ in get_seed_spans(row)} == set(
        REFERENCE_PATTERNS
    )
    for row in actual:
        assert get_seed_spans(row) == [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, row["text"] or "")
            if is_valid(match[0])
        ]


def test_long_runs_avoid_stack_overflow_and_excessive_backtracking(spark):
    texts = ["1 " * 200_000, "7" * 400_000, "a" * 400_000 + "@", "a@b" + ".c" * 200_000]
    texts.append("a@b.c " * 20_000)
    actual = collected(
        find_personal_data(create_documents_df(spark, make_document_rows(texts)))
    )
    assert {row["doc_id"]: len(row["spans"]) for row in actual if row["spans"]} == {
        3: 1,
        4: 20_000,
    }
    assert len(actual) == len(texts)


def test_redaction_masks_all_spans_and_preserves_other_text(spark):
    expected_by_text = {
        "😀 a@b.example, é 10.0.0.1": "😀 <email>, é <ip>",
        "a@10.0.0.1.example stays.": "<email> stays.",
        "10.0.0.1@b.example": "<email>",
        "call +1 555 0100 22x@b.example now": "call <phone> now",
        "10.0.0.1+1 555 0100 22": "<ip><phone>",
        "ü a@b.c " * 20_000: "ü <email> " * 20_000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = create_documents_df(spark, make_document_rows(expected_by_text) * 2)
    pii_df = find_personal_data(docs_df, rounds=0)
    assert to_multiset(collected(redact(pii_df)), "doc_id", "text") == to_multiset(
        make_document_rows(expected_by_text.values()) * 2, "doc_id", "text"
    )
    assert collected(redact(pii_df.limit(0))) == []


def test_trusted_patterns_discover_identifiers_iteratively(spark):
    handles = [f"user_{i:03d}" for i in range(20)]
    texts = [
        *(f"Contact: person{i}@mail.example" for i in range(400)),
        *(f"Contact: {handle}\nLogin {handle}" for handle in handles),
        "Contact: (555) 010-0199.",
        "Login zz9-plural",
        "😀 a bare user_007 and order 123456",
    ]
    expected_first_round = sorted([*handles * 2, "(555) 010-0199", "user_007"])
    assert find_discovered_identifiers(spark, texts, rounds=1) == expected_first_round
    assert find_discovered_identifiers(spark, texts) == [
        *expected_first_round,
        "zz9-plural",
    ]


def test_learns_no_patterns_from_stop_words_duplicates_or_ambiguous_contexts(spark):
    texts = [
        *(f"of the person{i}@mail.example" for i in range(50)),
        *["Reach one@mail.example"] * 50,
        *(f"Version 10.0.0.{i}\nVersion 2025-{i:02d}" for i in range(50)),
        "of the 1234567\nReach 7654321",
    ]
    assert find_discovered_identifiers(spark, texts) == []


def test_detects_handles_and_secrets_but_ignores_dates_and_common_numbers(spark):
    handles = [f"@user_{i:03d}" for i in range(30)]
    secret = "0f1e2d3c4b5a69788796"
    texts = [
        *(f"Contact: person{i}@mail.example" for i in range(70)),
        *(f"Contact: {value}" for value in (*handles, "2024-03-17", "ISO9001")),
        *(f"Plant {i} has had ISO9001 since 2024-03-17." for i in range(2)),
        f'api_key = "{secret}", but the key 1234567 opens a door',
        f"They leaked {secret} again.",
    ]
    assert find_discovered_identifiers(spark, texts) == [secret, secret, *handles]


def test_bootstrap_matches_python_reference(spark, as_on_a_cluster):
    rng, mentions = random.Random(1), []
    for entity in range(300):
        is_seed = rng.random() > entity / 150
        for _ in range(rng.randint(1, 4)):
            patterns = {f"cue {(entity + rng.randrange(60)) // 20}" for _ in range(2)}
            mentions.append((str(entity), rng.randrange(9), is_seed, list(patterns)))
    confidences = {entity: 1.0 for entity, _, is_seed, _ in mentions if is_seed}
    entities_by_pattern = defaultdict(set)
    contexts_by_entity = defaultdict(lambda: defaultdict(set))
    entity_counts = [len(confidences)]
    for entity, text_hash, _, patterns in mentions:
        contexts_by_entity[entity][text_hash].update(patterns)
        for pattern in patterns:
            entities_by_pattern[pattern].add(entity)
    for _ in range(3):
        support = {
            pattern: sum(confidences.get(e, 0) for e in entities_by_pattern[pattern])
            for pattern in entities_by_pattern
        }
        precisions = {
            pattern: support[pattern] / (len(entities_by_pattern[pattern]) + 2)
            for pattern in entities_by_pattern
        }
        trusted_patterns = {
            p
            for p, precision in precisions.items()
            if precision >= 0.6 and precision * math.log2(support[p]) >= 2
        }
        for entity, patterns_by_text in contexts_by_entity.items():
            trusted_matches = filter(
                None,
                (patterns & trusted_patterns for patterns in patterns_by_text.values()),
            )
            best_matches = [
                max((precisions[p], p) for p in patterns)
                for patterns in trusted_matches
            ]
            if 2 * len(best_matches) >= len(patterns_by_text):
                confidence = 1 - math.prod(
                    1 - precision for precision, _ in set(best_matches)
                )
                confidences[entity] = max(confidence, confidences.get(entity, 0))
        entity_counts.append(len(confidences))
    schema = "entity string, text_hash bigint, is_seed boolean, patterns array<string>"
    result_df = bootstrap(builders.create_df(spark, schema, mentions), 3, 0.6)
    assert dict(builders.collect_sorted_rows(result_df)) == pytest.approx(
        confidences, abs=1e-5
    )
    assert entity_counts[0] < entity_counts[1] < entity_counts[2] < 300


def test_pii_queries_count_and_redact_the_same_spans(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    redacted_rows = collected(queries.redacted_documents(spark, data_dir))
    report_rows = collected(queries.personal_data(spark, data_dir))
    assert to_multiset(redacted_rows, "doc_id", "n_spans") == to_multiset(
        report_rows, "doc_id", "n_spans"
    )
    assert any("<identifier>" in row["text"] for row in redacted_rows)
    assert not any(
        re.search(r"@\w+\.\w|[0-9a-f]{40}", row["text"]) for row in redacted_rows
    )
