import random

import pytest

from tests.llm.corpora import (
    to_multiset,
    collected,
    create_documents_df,
    normalize_words,
    generate_prose,
    make_document_rows,
    with_edge_case_rows,
)
from tickerloom.llm.license_templates import FAMILY_NAMES, NOTICES, TEMPLATES, Template
from tickerloom.llm.licenses import license_word_idf, scan_licenses


def test_family_name_scan_matches_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "GNU General",
        "Public License",
        *"public license, Apache CC by - mit".split(),
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(150)]
    texts += [
        "cc-by-cc_by",
        "MİT license",
        "summit license",
        generate_prose(0, 60_000) + " CC BY" * 5000,
    ]
    rows = with_edge_case_rows(make_document_rows(texts))
    actual = collected(scan_licenses(create_documents_df(spark, rows), FAMILY_NAMES))
    assert to_multiset(actual) == to_multiset(rows)
    phrases = [(template.words, template.label) for template in FAMILY_NAMES]
    for row in actual:
        words = normalize_words(row["text"])
        expected = [
            (start, label)
            for start in range(len(words))
            for phrase, label in phrases
            if words[start : start + len(phrase)] == phrase
        ]
        assert [
            (match["start"], match["label"]) for match in row["matches"]
        ] == expected
        assert row["labels"] == sorted({label for _, label in expected})
        max_match_length = max(
            (4 if label == "gpl" else 2 for _, label in expected), default=0
        )
        assert row["n_words"] == len(words)
        assert row["score"] == pytest.approx(1 - 0.5 ** (max_match_length / 4))


def test_notices_require_all_key_phrases_near_expected_offsets(spark):
    opening = "Redistribution and use in source and binary forms"
    texts = [template.wording for template in NOTICES] + [
        f"{opening}, with or without any further modification, are permitted",
        f"{opening}, with or without modification, are forbidden",
        f"{opening} {generate_prose(0, 30)} are permitted",
        "All rights reserved.",
    ]
    actual = collected(
        scan_licenses(create_documents_df(spark, make_document_rows(texts))).orderBy(
            "doc_id"
        )
    )
    for template, row in zip(NOTICES, actual):
        assert (template.label, 1.0) in [
            (m["label"], m["coverage"]) for m in row["matches"]
        ]
    reworded, missing_phrase, distant_phrases, truncated = actual[len(NOTICES) :]
    assert reworded["labels"] == ["bsd"] and 0.5 < reworded["score"] < 1
    assert missing_phrase["labels"] == distant_phrases["labels"] == []
    assert (
        truncated["labels"] == ["all-rights-reserved"]
        and truncated["matches"][0]["start"] == 0
    )


def test_labels_use_longest_match_and_notices_score_higher_than_names(spark):
    expected_labels = {
        "please cc by email": ["cc-by"],
        "CC BY-NC-SA": ["cc-by-nc-sa"],
        "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
        "Creative Commons Attribution 4.0, or else CC BY-ND": ["cc-by", "cc-by-nd"],
        "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2.0", "mit"],
        "Er kommt mit dem ISC": [],
        NOTICES[-1].wording: ["gpl", "gpl-3.0"],
    }
    actual = collected(
        scan_licenses(
            create_documents_df(spark, make_document_rows(expected_labels))
        ).orderBy("doc_id")
    )
    assert {row["text"]: row["labels"] for row in actual} == expected_labels
    assert actual[0]["score"] < 0.3 < actual[4]["score"] < 0.99 < actual[-1]["score"]


def test_noisy_notice_scan_matches_brute_force(spark):
    rng = random.Random(0)

    def add_noise(template):
        choices = (["", f"{word} x y z", *[word] * 25] for word in template.words)
        return " ".join(map(rng.choice, choices))

    def has_phrase_at(words, position, phrase):
        return position >= 0 and words[position : position + len(phrase)] == phrase

    def find_match_starts(words, template):
        anchor = max(template.phrases, key=lambda phrase: max(map(idf.get, phrase[1])))[
            0
        ]
        tolerance = {
            offset: (4 + abs(offset - anchor) // 10) * (offset != anchor)
            for offset, _ in template.phrases
        }
        return [
            max(start, 0)
            for start in range(-anchor, len(words))
            if all(
                any(
                    has_phrase_at(words, start + offset + d, phrase)
                    for d in range(-tolerance[offset], tolerance[offset] + 1)
                )
                for offset, phrase in template.phrases
            )
        ]

    docs = create_documents_df(
        spark, make_document_rows(map(add_noise, [*NOTICES, *NOTICES[-6:] * 4]))
    )
    idf = license_word_idf(docs, TEMPLATES)
    actual = collected(scan_licenses(docs))
    for row in actual:
        words = normalize_words(row["text"])
        expected = [
            (i, start)
            for i, template in enumerate(TEMPLATES)
            for start in find_match_starts(words, template)
        ]
        assert sorted((m["template"], m["start"]) for m in row["matches"]) == expected
    assert 0.5 * len(actual) < sum(bool(row["matches"]) for row in actual) < len(actual)


def test_idf_is_computed_from_corpus(spark):
    docs = create_documents_df(
        spark,
        make_document_rows(["mit mit mit license", "Mit dir", "by", "mit by", None]),
    )
    idf = license_word_idf(docs, FAMILY_NAMES)
    assert 0 < idf["mit"] < idf["by"] < idf["license"] < idf["gnu"]


def test_template_requires_key_phrase():
    with pytest.raises(ValueError):
        Template("none", "no brackets [!] with words")
