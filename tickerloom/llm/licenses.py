"""Licence detection using a positional inverted index of each template's rarest words."""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_sort,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tickerloom.functions.binding import let
from tickerloom.llm.license_templates import TEMPLATES, Template
from tickerloom.llm.rows import select_with_passthrough, restore_columns
from tickerloom.llm.words import index_range, plain_words, text_or_empty

# Distance from the anchor phrase, in words, that gives a key phrase one extra word of slack.
WORDS_PER_SLACK = 10

# Number of matched template words (IDF-weighted) that halves the gap between a score and 1.
WORDS_PER_HALVING = 4

_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: bigint>>>"
_TEMPLATES_TYPE = """array<struct<
    label: string,
    phrases: array<struct<offset: int, slack: int, words: array<string>>>,
    longer: array<struct<offset: int, slack: int, words: array<string>>>,
    shares: array<struct<word: string, share: double>>,
    length: int
>>"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, slack: int = 4
) -> DataFrame:
    """Match documents against licence templates, adding `n_words`, `matches`, `labels` and `score`.

    A first pass over the corpus computes the IDF of the template words. Each template is indexed
    by the two rarest words of its anchor phrase, the key phrase containing the rarest word. Looking
    up a document's words in the index yields candidate start positions. Candidates produced by both
    words are then verified: the anchor phrase must occur at its exact offset, and every other key
    phrase within `slack` words of its expected position, with extra tolerance further from the
    anchor. Matching ignores ASCII punctuation and ASCII case. Documents are never shuffled.

    Each match contains its `start` (zero-based word offset), `template` index and `label`. Its
    `coverage` is the IDF-weighted fraction of template words found in the surrounding window. Its
    `score` approaches 1 as more words match, so a full notice outranks a licence name alone.
    `is_superseded` flags a match that is only a prefix of a longer name, such as "CC BY" in
    "CC BY-NC".

    A document's `labels` are the sorted, distinct labels of its non-superseded matches, and its
    `score` is the highest match score. Null and empty texts have no matches and a score of 0.
    Duplicate rows get identical results.
    """
    if not templates:
        raise ValueError("a scan needs at least one template")
    idf = license_word_idf(docs, templates)
    anchors = [_anchor_phrase(template, idf) for template in templates]
    serialized = [
        _serialize_template(*pair, templates, idf, slack)
        for pair in zip(templates, anchors)
    ]
    catalog = _json_literal(serialized, _TEMPLATES_TYPE)
    primary_index, secondary_index = _build_postings(anchors, idf)

    def scan_document(words: Column) -> Column:
        def intersect_candidates(positions: Column) -> Column:
            candidates = [
                _candidate_matches(words, positions, index, len(templates))
                for index in (primary_index, secondary_index)
            ]
            return array_sort(array_intersect(*candidates))

        def verify_candidate(candidate: Column) -> Column:
            template_id = pmod(candidate, len(templates)).cast("int")
            start = floor(candidate / len(templates)).cast("int")
            return _verify(words, catalog[template_id], template_id, start, slack)

        positions = F.filter(
            index_range(size(words)),
            lambda pos: words[pos].isin(*(primary_index | secondary_index)),
        )
        matches = array_compact(
            transform(let(positions, intersect_candidates), verify_candidate)
        )
        return struct(
            size(words).cast("bigint").alias("n_words"), matches.alias("matches")
        )

    matches = col("scan.matches")
    non_superseded = F.filter(matches, lambda match: ~match["is_superseded"])
    return restore_columns(
        select_with_passthrough(
            docs, scan=let(plain_words(text_or_empty()), scan_document)
        ),
        docs,
        n_words=col("scan.n_words"),
        matches=matches,
        labels=array_sort(array_distinct(non_superseded["label"])),
        score=coalesce(array_max(matches["score"]), lit(0.0)),
    )


def license_word_idf(
    docs: DataFrame, templates: Sequence[Template]
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency (always positive) of each template word."""
    vocabulary = sorted({word for template in templates for word in template.words})
    matched_words = F.filter(
        plain_words(text_or_empty()), lambda word: word.isin(vocabulary)
    )
    occurrences = docs.select(explode(array_distinct(matched_words)).alias("word"))
    doc_freq = dict(occurrences.groupBy("word").count().collect())
    n_docs = docs.count()
    return {
        word: math.log((n_docs + 1) / (doc_freq.get(word, 0) + 0.5))
        for word in vocabulary
    }


def _anchor_phrase(
    template: Template, idf: Mapping[str, float]
) -> tuple[int, list[str]]:
    return max(
        template.phrases, key=lambda phrase: max(idf[word] for word in phrase[1])
    )


def _build_postings(
    anchors: Sequence[tuple[int, list[str]]], idf: Mapping[str, float]
) -> tuple[dict, dict]:
    """Build two inverted indexes, keyed by each anchor phrase's rarest and second-rarest word."""
    primary_index, secondary_index = {}, {}
    for template_id, (start, words) in enumerate(anchors):
        rarest = sorted(enumerate(words, start), key=lambda entry: -idf[entry[1]])[:2]
        for index, (offset, word) in (
            (primary_index, rarest[0]),
            (secondary_index, rarest[-1]),
        ):
            index.setdefault(word, []).append(
                {"template": template_id, "offset": offset}
            )
    return primary_index, secondary_index


def _serialize_template(
    template: Template,
    anchor: tuple[int, list[str]],
    templates: Sequence[Template],
    idf: Mapping[str, float],
    slack: int,
) -> dict:
    def serialize_phrase(offset: int, words: list[str]) -> dict:
        distance = abs(offset - anchor_offset)
        phrase_slack = slack + distance // WORDS_PER_SLACK if distance else 0
        return {"offset": offset, "slack": phrase_slack, "words": words}

    (anchor_offset, anchor_words), vocabulary = anchor, sorted(set(template.words))
    total_idf = sum(idf[word] for word in vocabulary)
    license_names = [
        other.phrases[0][1] for other in templates if len(other.phrases) == 1
    ]
    return {
        "label": template.label,
        "phrases": list(starmap(serialize_phrase, template.phrases)),
        "longer": [
            serialize_phrase(anchor_offset, other)
            for other in license_names
            if anchor_words == other[: len(anchor_words)] != other
        ],
        "shares": [
            {"word": word, "share": idf[word] / total_idf} for word in vocabulary
        ],
        "length": len(template.words),
    }


def _json_literal(value: dict | list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _candidate_matches(
    words: Column, positions: Column, index: dict, n_templates: int
) -> Column:
    """Look up candidate matches, each encoded as `start * n_templates + template_id`."""
    postings = _json_literal(index, _POSTINGS_TYPE)

    def lookup_candidates(pos: Column) -> Column:
        hits = coalesce(try_element_at(postings, words[pos]), array())
        return transform(
            hits, lambda p: (pos - p["offset"]) * n_templates + p["template"]
        )

    return flatten(transform(positions, lookup_candidates))


def _verify(
    words: Column, template: Column, template_id: Column, start: Column, slack: int
) -> Column:
    """Return the match struct for a template at `start`, or null if a key phrase is missing."""

    def is_present(phrase: Column) -> Column:
        def matches_at(pos: Column) -> Column:
            ngram = F.slice(words, pos + 1, size(phrase["words"]))
            return when(pos >= 0, ngram == phrase["words"]).otherwise(False)

        expected_pos = start + phrase["offset"]
        return exists(
            sequence(expected_pos - phrase["slack"], expected_pos + phrase["slack"]),
            matches_at,
        )

    def compute_coverage(window: Column) -> Column:
        found = F.filter(
            template["shares"], lambda entry: array_contains(window, entry["word"])
        )
        return F.round(aggregate(found["share"], lit(0.0), lambda acc, x: acc + x), 9)

    window_start = greatest(start - slack, lit(0))
    window = F.slice(
        words, window_start + 1, start + template["length"] + slack - window_start
    )

    def build_match(coverage: Column) -> Column:
        return struct(
            greatest(start, lit(0)).cast("bigint").alias("start"),
            template_id.alias("template"),
            template["label"].alias("label"),
            coverage.alias("coverage"),
            (1 - F.pow(0.5, coverage * template["length"] / WORDS_PER_HALVING)).alias(
                "score"
            ),
            exists(template["longer"], is_present).alias("is_superseded"),
        )

    return when(
        forall(template["phrases"], is_present),
        let(let(window, compute_coverage), build_match),
    )
