from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collected,
    create_documents_df,
    generate_prose,
    make_document_rows,
    with_edge_case_rows,
)
from tickerloom.llm import simple8b, token_files, vocabularies
from tickerloom.llm.token_files import read_token_files, write_token_files
from tickerloom.llm.vocabularies import (
    TextEncoder,
    CachedWordEncoder,
    read_tokenizer_file,
)

RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(0, 3000)), max_size=6)
CHARACTERS = st.sampled_from("aSsTéÉßÿÀ×µªİΣ😀.,'!1 \n\x01\x0b\xa0\u0301")


@settings(deadline=None)
@given(RUNS)
def test_simple8b_round_trips_full_array_and_individual_blocks(runs):
    rng = np.random.default_rng(0)
    chunks = [rng.integers(0, 2**bits, count) for bits, count in runs]
    boundary_ids = [0, simple8b.ESCAPE_FROM - 1, simple8b.ESCAPE_FROM, 2**32 - 1][
        : len(runs)
    ]
    ids = np.concatenate([*chunks, boundary_ids]).astype(np.uint32)
    packed = simple8b.encode(ids)
    block_size = simple8b.BLOCK_IDS
    assert np.array_equal(simple8b.decode(packed), ids)
    for block in range(len(packed.offsets) - 1):
        assert np.array_equal(
            simple8b.decode(packed, block, block + 1),
            ids[block * block_size :][:block_size],
        )


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_one_word(selector):
    count = int(simple8b.COUNTS[selector])
    width = min(int(simple8b.WIDTHS[selector]), 32)
    values = np.full(count, 2**width - 1, np.uint32)
    words, _ = simple8b.pack(values, np.array([0, count]))
    assert words.tolist() == [selector << 60 | 2 ** (count * width) - 1]
    assert np.array_equal(simple8b.unpack(words), values)


@pytest.mark.parametrize(
    "kind, file",
    [(CachedWordEncoder, "word_bpe_49k.json"), (TextEncoder, "byte_bpe_50k.json")],
)
def test_token_files_round_trip_ids_in_document_order(
    spark, as_on_a_cluster, monkeypatch, tmp_path, kind, file
):
    monkeypatch.setattr(token_files, "SEGMENT_TEXT_BYTES", 1000)
    texts = [generate_prose(i, i * 3 + 1) for i in range(60)] + [
        "a<|endoftext|>b it's",
        generate_prose(0, 40_000),
    ]
    rows = with_edge_case_rows(make_document_rows(texts))
    tokenizer_json = read_tokenizer_file(file)
    output_dir = tmp_path / "token files"
    write_token_files(
        create_documents_df(spark, rows[::-1]),
        str(output_dir),
        kind(tokenizer_json),
        end_id=1,
    )
    (output_dir / "part-000000-of-a-lost-task.s8b").write_bytes(b"half a segm")
    actual = sorted(
        collected(read_token_files(spark, str(output_dir))),
        key=lambda row: row["start"],
    )

    tokenizer = Tokenizer.from_str(tokenizer_json)
    for row in rows:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        row["ids"] = np.array([*ids, 1], "<u4").tobytes()
    assert to_multiset(actual, "doc_id", "ids") == to_multiset(rows, "doc_id", "ids")
    non_null_doc_ids = sorted(
        row["doc_id"] for row in rows if row["doc_id"] is not None
    )
    assert [row["doc_id"] for row in actual] == [*non_null_doc_ids, None, None]
    end_offsets = accumulate(len(row["ids"]) // 4 for row in actual[:-1])
    assert [row["start"] for row in actual] == [0, *end_offsets]


def test_cached_encoder_matches_text_encoder_when_cache_overflows(monkeypatch):
    monkeypatch.setattr(vocabularies, "REMEMBERED_WORDS", 20)
    tokenizer_json = read_tokenizer_file("word_bpe_49k.json")
    cached_encoder = CachedWordEncoder(tokenizer_json)
    text_encoder = TextEncoder(tokenizer_json)
    for seed in range(4):
        extra_edge_cases = [f"\x01 x{seed}\x01", "a \u0301b 's' s"]
        texts = pa.array(
            [
                generate_prose(seed, 50),
                *EDGE_CASE_TEXTS[1:],
                *extra_edge_cases,
                generate_prose(0, 9),
            ]
        )[seed % 2 :]
        assert all(
            map(
                np.array_equal, cached_encoder.encode(texts), text_encoder.encode(texts)
            )
        )
    with pytest.raises(ValueError, match="white space"):
        CachedWordEncoder(read_tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def both_encoders():
    tokenizer_json = read_tokenizer_file("word_bpe_49k.json")
    return CachedWordEncoder(tokenizer_json), TextEncoder(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(CHARACTERS)))
def test_cached_encoder_matches_text_encoder_on_arbitrary_text(both_encoders, texts):
    actual, expected = (
        encoder.encode(pa.array(texts, pa.string())) for encoder in both_encoders
    )
    assert all(map(np.array_equal, actual, expected))


def test_rejects_overwrite_and_detects_corrupt_files(spark, tmp_path):
    docs_df = create_documents_df(spark, make_document_rows([generate_prose(0, 50)]))
    encoder = CachedWordEncoder(read_tokenizer_file("word_bpe_49k.json"))
    write_token_files(docs_df, str(tmp_path), encoder, 1)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), encoder, 1)
    (file,) = tmp_path.glob("*.s8b")
    file.write_bytes(file.read_bytes()[:-8])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()
