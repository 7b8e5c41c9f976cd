import os
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    to_multiset,
    collected,
    create_documents_df,
    generate_prose,
    make_document_rows,
    with_edge_case_rows,
)
from tickerloom.llm import alignment, byte_tokens, queries
from tickerloom.llm.alignment import align_tokenizers
from tickerloom.llm.byte_tokens import (
    ByteLevelBpe,
    JointEncoder,
    SentencePieceTokenizer,
)
from tickerloom.llm.vocabularies import read_tokenizer_bytes, read_tokenizer_file

METRIC_COLUMNS = "doc_id n_a n_b n_groups n_links n_best count_sum".split()
TOKENIZER_EDGE_CASES = [
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "a▁b is spelt with a space by one of them",
    "  two  spaces \n\n  and\t tabs \xa0 \u3000 x ",
    " ",
    f"one {'x' * 30_000} long word and {' ' * 30_000} spaces",
    "it's  'll 12345 ½ 😀😀 漢字 \ufffd",
]


@cache
def libraries():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    byte_bpe = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    byte_bpe.encode_special_tokens = True
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    remapped = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }
    return (
        byte_bpe,
        char_to_byte,
        SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model"),
    )


@cache
def tokenizers():
    byte_bpe = ByteLevelBpe(read_tokenizer_file("byte_bpe_50k.json"))
    return byte_bpe, SentencePieceTokenizer(read_tokenizer_bytes("piece_bpe_32k.model"))


@cache
def joint_encoder():
    return JointEncoder(tokenizers())


def spans(text):
    """Encode the full text and return each tokenizer's tokens as (id, start byte, end byte)."""
    byte_bpe, char_to_byte, sp_model = libraries()
    if not text:
        return [], []
    a_ids = byte_bpe.encode(f" {text}", add_special_tokens=False).ids
    b_ids = sp_model.encode(text)
    a_bytes = [
        bytes(map(char_to_byte.get, byte_bpe.id_to_token(token_id)))
        for token_id in a_ids
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, sp_model.id_to_piece(b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    end_offsets = [
        list(accumulate(map(len, token_bytes))) for token_bytes in (a_bytes, b_bytes)
    ]
    return [
        list(zip(ids, [0, *ends], ends))
        for ids, ends in zip((a_ids, b_ids), end_offsets)
    ]


def brute_force(rows):
    documents = []
    for row in rows:
        a_spans, b_spans = spans(row["text"])
        tokens_by_byte = (
            [token for token in side for _ in range(*token[1:])]
            for side in (a_spans, b_spans)
        )
        links = [
            (a_token[0], b_token[0]) for a_token, b_token in set(zip(*tokens_by_byte))
        ]
        boundaries = {end for _, _, end in a_spans} & {end for _, _, end in b_spans}
        sides = (
            "".join(f"{n}{';' if end in boundaries else ','}" for n, _, end in side)
            for side in (a_spans, b_spans)
        )
        groups = ";".join(map("|".join, zip(*(side.split(";")[:-1] for side in sides))))
        metrics = dict(
            n_a=len(a_spans),
            n_b=len(b_spans),
            n_groups=len(boundaries),
            n_links=len(links),
        )
        documents.append(
            dict(doc_id=row["doc_id"], links=links, groups=groups, **metrics)
        )
    pair_counts = Counter(
        pair for document in documents for pair in set(document["links"])
    )
    max_counts = defaultdict(int)
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for document in documents:
        document["n_best"] = sum(
            pair_counts[pair] == max_counts[pair[0]] for pair in document["links"]
        )
        document["count_sum"] = sum(map(pair_counts.get, document["links"]))
    return documents, {
        (*pair, n, n == max_counts[pair[0]]) for pair, n in pair_counts.items()
    }


@pytest.mark.parametrize(
    "broadcast_pairs", [10**6, 40], ids=["broadcast", "rare pairs joined"]
)
def test_alignment_matches_brute_force(spark, monkeypatch, broadcast_pairs):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast_pairs)
    monkeypatch.setattr(alignment, "PARTIAL_PAIRS", 150)
    monkeypatch.setattr(alignment, "PIECE_ID_BYTES", 400)
    monkeypatch.setattr(alignment, "PIECE_BYTES", 900)
    monkeypatch.setattr(byte_tokens, "REMEMBERED_BYTES", 2_500)
    texts = [
        *(generate_prose(seed, 5 * seed) for seed in range(1, 30)),
        generate_prose(0, 20_000),
        *TOKENIZER_EDGE_CASES,
    ]
    rows = with_edge_case_rows(make_document_rows(texts))
    aligned = align_tokenizers(create_documents_df(spark, rows), *tokenizers())
    expected_docs, expected_pairs = brute_force(rows)
    actual_docs = collected(aligned.documents)
    assert to_multiset(actual_docs, *METRIC_COLUMNS, "groups") == to_multiset(
        expected_docs, *METRIC_COLUMNS, "groups"
    )
    assert to_multiset(collected(aligned.pairs), *aligned.pairs.columns) == Counter(
        expected_pairs
    )


def test_report_matches_brute_force_on_full_table(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    expected_docs, _ = brute_force(collected(queries.read_documents(spark, sf_dir)))
    for row in expected_docs:
        row["groups_sha256"] = (
            row["groups"] and sha256(row["groups"].encode()).hexdigest()
        )
    report_df = queries.token_alignment(spark, sf_dir)
    assert report_df.columns == [*METRIC_COLUMNS, "groups_sha256"]
    assert to_multiset(collected(report_df), *report_df.columns) == to_multiset(
        expected_docs, *report_df.columns
    )


def test_corpus_without_tokens_has_zero_metrics_and_empty_digest(spark, tmp_path):
    create_documents_df(spark, make_document_rows([None, "", "▁"])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collected(queries.token_alignment(spark, str(tmp_path)).drop("doc_id"))
    assert [list(row.values()) for row in rows] == [[0, 0, 0, 0, 0, 0, ""]] * 3


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t\x1c\x85\xa0\u1680\u2003\u3000▁ab's1.é漢", max_size=14),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    actual = zip(
        *(side.to_pylist() for side in joint_encoder().encode(pa.array(texts)))
    )
    assert list(actual) == [
        tuple([token_id for token_id, _, _ in side] for side in spans(t)) for t in texts
    ]


def test_each_distinct_word_is_encoded_once(monkeypatch):
    encoded_words, (tokenizer_a, tokenizer_b) = [], tokenizers()
    original_encode = tokenizer_a.encode
    encoder = JointEncoder([tokenizer_a, tokenizer_b])
    monkeypatch.setattr(
        tokenizer_a,
        "encode",
        lambda words: encoded_words.extend(words) or original_encode(words),
    )
    for texts in (["one two one", "two"], ["two three"]):
        encoder.encode(pa.array(texts))
    assert encoded_words == [" one", " two", " three"]


def test_encodes_full_texts_when_vocabulary_has_multiword_tokens():
    class MultiwordTokenizer:
        token_bytes = pa.array([b" of the", b" of", b" the"])

        def encode(self, texts):
            return [
                [self.token_bytes.to_pylist().index(text.encode())] for text in texts
            ]

    (ids,) = JointEncoder([MultiwordTokenizer()]).encode(pa.array(["of the", "the"]))
    assert ids.to_pylist() == [[0], [2]]


def test_rejects_tokenizer_that_modifies_input_text():
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteLevelBpe(read_tokenizer_file("word_bpe_49k.json"))
