import base64
import random
from collections import Counter

import pytest
import tiktoken

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collected,
    create_documents_df,
    generate_prose,
    make_document_rows,
    with_edge_case_rows,
)
from tickerloom.llm.token_counts import (
    BOUNDARY_RULES,
    BytePairTokenizer,
    count_tokens,
    join_fields,
)
from tickerloom.llm.vocabularies import read_tokenizer_file

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer(read_tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def characters_of_tokens():
    """Return a function that lists the code point offsets each token of a text overlaps."""
    lines = map(str.split, read_tokenizer_file("byte_bpe_50k.tiktoken").splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def get_token_offsets(text):
        char_offsets = (
            offset
            for offset, character in enumerate(text or "")
            for _ in character.encode()
        )
        tokens = encoding.decode_tokens_bytes(encoding.encode_ordinary(text or ""))
        return [{next(char_offsets) for _ in token} for token in tokens]

    return get_token_offsets


@pytest.mark.parametrize("rule", BOUNDARY_RULES)
def test_section_attribution_matches_brute_force(
    spark, tokenizer, characters_of_tokens, rule
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"international 😀漢 responsibilities {generate_prose(i, 4)}"
            for i in range(80)
        ),
    ]

    def generate_sections():
        starts = [rng.randrange(-3, 70) for _ in range(rng.randrange(25))]
        return [("part", start, start + rng.randrange(-1, 7)) for start in starts]

    rows = [
        (i, text, [*generate_sections(), None, ("open", 3, None)])
        for i, text in enumerate(texts)
    ]
    schema = "doc_id int, text string, parts array<struct<name: string, start: int, end: int>>"
    docs_df = spark.createDataFrame(rows, schema)
    for row in collected(count_tokens(docs_df, tokenizer, "parts", rule)):
        spans = [
            set(range(section["start"], section["end"])) for section in row["sections"]
        ]
        assert sum(map(len, spans)) == len(set().union(*spans))
        counts, n_crossing = Counter(), 0
        for token_offsets in characters_of_tokens(texts[row["doc_id"]]):
            overlapping = [i for i, span in enumerate(spans) if span & token_offsets]
            candidates = {
                "first": overlapping,
                "last": overlapping[::-1],
                "largest_overlap": sorted(
                    overlapping, key=lambda i: -len(spans[i] & token_offsets)
                ),
            }[rule]
            counts[candidates[0] if candidates else None] += 1
            n_crossing += any(token_offsets - spans[i] for i in overlapping)
        assert [s["n_tokens"] for s in row["sections"]] == [
            counts[i] for i in range(len(spans))
        ]
        expected_totals = (counts.total(), n_crossing, counts[None])
        assert (
            row["n_tokens"],
            row["n_crossing"],
            row["n_unassigned"],
        ) == expected_totals


def test_sections_default_to_lines(spark, tokenizer, characters_of_tokens):
    texts = ["# Title\n- item\nsome text", "<|endoftext|>", generate_prose(0, 30_000)]
    texts.append(f"a{' ' * 200}b\n" + "\t" * 129)
    rows = with_edge_case_rows(make_document_rows(texts))
    actual = collected(count_tokens(create_documents_df(spark, rows), tokenizer))
    expected = Counter(
        (row["doc_id"], len(characters_of_tokens(row["text"]))) for row in rows
    )
    assert to_multiset(actual, "doc_id", "n_tokens") == expected
    first_doc = next(row for row in actual if row["doc_id"] == 0)
    section_counts = [
        (section["name"], section["n_tokens"]) for section in first_doc["sections"]
    ]
    assert section_counts == [("heading", 2), ("list_item", 2), ("paragraph", 2)]
    assert first_doc["n_unassigned"] == 2


def test_fields_are_concatenated_before_tokenization(spark, tokenizer):
    fields_df = spark.sql(
        "SELECT 1 AS doc_id, 'inter' AS a, NULL AS b, 'national' AS c"
    )
    concatenated_df = join_fields(fields_df, ["a", "b", "c"], separator="")
    (row,) = collected(count_tokens(concatenated_df, tokenizer, "sections"))
    assert [(s["name"], s["n_tokens"]) for s in row["sections"]] == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


@pytest.mark.parametrize("character", " a7!")
def test_tokenizes_long_character_runs(tokenizer, character):
    starts, ends = tokenizer.spans(character * 1_200_000 + "x")
    assert (starts[0], ends[-1]) == (0, 1_200_001)
