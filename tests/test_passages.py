import hashlib
import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import (
    START,
    at,
    body,
    write_tables,
    evaluate_column_function,
    create_df,
    create_responses_df,
    collect_sorted_rows,
    table,
)
from tickerloom.functions import encoders
from tickerloom.functions.encoders import HashingEncoder, embed
from tickerloom.operators import passages
from tickerloom.plans.indexing import reembed_chunks
from tickerloom.queries import search as search_queries
from tickerloom.queries.refresh import upsert_chunks
from tickerloom.schemas import ARTICLE_PAGES, ARTICLES, CHUNKS, SEARCH_REQUESTS
from tickerloom.settings import Chunking


def expected_hash_embedding(*tokens):
    vector = np.zeros(384)
    for token in tokens:
        digest = hashlib.md5(token.encode()).hexdigest()
        vector[int(digest[:8], 16) % 384] += -1 if int(digest[8:10], 16) % 2 else 1
    return vector / (np.linalg.norm(vector) or 1)


def test_hashing_encoder_counts_alphanumeric_tokens(spark):
    tokens_by_text = {
        "R&D rose 5%,\tROSE again": ["r", "d", "rose", "5", "rose", "again"],
        "Öl_preis\xa0架空株 x² 📈": ["öl", "preis", "架空株", "x"],
        " ... ": [],
        "": [],
        None: [],
    }
    vectors = evaluate_column_function(
        spark, lambda text: embed(text, HashingEncoder()), tokens_by_text
    )
    np.testing.assert_allclose(
        vectors,
        [expected_hash_embedding(*tokens) for tokens in tokens_by_text.values()],
        atol=1e-7,
    )


def test_rejects_encoder_with_wrong_dimension(spark):
    invalid_encoder = SimpleNamespace(
        name="narrow", dimension=384, load=HashingEncoder(8).load
    )
    with pytest.raises(Exception, match="narrow should give 384 components"):
        evaluate_column_function(
            spark, lambda text: embed(text, invalid_encoder), ["text"]
        )


def build_lookup_model(weights: np.ndarray) -> bytes:
    """Build a stub ONNX model that maps each token to a row of weights, serialized as protobuf."""

    def encode_varint(value):
        high_bits, low_bits = divmod(value, 128)
        return (
            bytes([low_bits + 128]) + encode_varint(high_bits)
            if high_bits
            else bytes([low_bits])
        )

    def encode_field(tag, *parts):
        if isinstance(parts[0], int):
            return encode_varint(tag << 3) + encode_varint(parts[0])
        return (
            encode_varint(tag << 3 | 2)
            + encode_varint(sum(map(len, parts)))
            + b"".join(parts)
        )

    def encode_tensor_info(tag, name, element_type):
        return encode_field(
            tag,
            encode_field(1, name),
            encode_field(2, encode_field(1, encode_field(1, element_type))),
        )

    gather_node = encode_field(
        1,
        encode_field(1, b"w"),
        encode_field(1, b"input_ids"),
        encode_field(2, b"y"),
        encode_field(4, b"Gather"),
    )
    shape = [encode_field(1, size) for size in weights.shape]
    initializer = encode_field(
        5,
        *shape,
        encode_field(2, 1),
        encode_field(8, b"w"),
        encode_field(9, weights.tobytes()),
    )
    graph_io = encode_tensor_info(11, b"input_ids", 7), encode_tensor_info(12, b"y", 1)
    return (
        encode_field(1, 8)
        + encode_field(8, encode_field(2, 13))
        + encode_field(7, gather_node, encode_field(2, b"g"), initializer, *graph_io)
    )


@pytest.fixture
def pretrained(tmp_path, configure):
    """Configure a tiny model where 'climb' and 'rise' share an embedding orthogonal to 'fall'."""
    tokenizers = pytest.importorskip("tokenizers")
    pytest.importorskip("onnxruntime")
    vocabulary = {"[PAD]": 0, "rise": 1, "fall": 2, "climb": 3}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(vocabulary, unk_token="[PAD]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    weights = np.eye(3, 384, dtype=np.float32)[[0, 1, 2, 1]]
    (tmp_path / "model.onnx").write_bytes(build_lookup_model(weights))
    configure(encoders.MODEL_SETTING, str(tmp_path))


def test_semantic_search_matches_synonyms_and_lexical_search_matches_tokens(
    spark, tmp_path, pretrained
):
    texts = {"a": "fall", "b": "rise", "c": "climb fall", "d": ""}
    chunk_rows = [
        {"id": key, "article_id": key, "chunk_text": text}
        for key, text in texts.items()
    ]
    query_rows = [
        {"query_id": n, "query_text": text}
        for n, text in enumerate([" climb", " ", None])
    ]
    input_dir = write_tables(
        tmp_path,
        ticker_news_chunk_embeddings=table(spark, CHUNKS, chunk_rows, ticker="A"),
        ticker_news_documents=table(spark, ARTICLES, [{"id": "b", "title": "T"}]),
        search_requests=table(spark, SEARCH_REQUESTS, query_rows),
    )
    semantic_df = search_queries.search_news_by_text(spark, input_dir)
    assert collect_sorted_rows(
        semantic_df, "rank", "chunk_id", "similarity", "title"
    ) == [
        (1, "b", 1.0, "T"),
        (2, "c", 0.707107, None),
        (3, "a", 0.0, None),
    ]
    lexical_df = search_queries.search_news_lexical(spark, input_dir)
    assert collect_sorted_rows(lexical_df, "rank", "chunk_id") == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]


def test_new_chunks_are_embedded_and_upserted(spark, tmp_path):
    articles = [
        {"id": "page", "title": "unused", "article_url": "u"},
        {"id": "summary", "description": "fall " * 20},
        {"id": "wordless", "description": "-" * 60},
        {"id": "short", "title": "T"},
    ]
    existing_rows = [
        {"id": key, "embedding": [1.0] * 384} for key in ("page:0", "page:1")
    ]
    input_dir = write_tables(
        tmp_path,
        news_responses=create_responses_df(spark, "news", body(*articles, None), None),
        article_pages=create_df(
            spark, ARTICLE_PAGES.ddl, [(1, "u", START, "<p>" + "rise " * 20)] * 2
        ),
        ticker_news_chunk_embeddings=table(
            spark, CHUNKS, existing_rows, model_name="old"
        ),
    )
    merged_df = upsert_chunks(spark, input_dir)
    assert collect_sorted_rows(merged_df, "id", "model_name", "embedding") == [
        ("page:0", "old", expected_hash_embedding("rise").tolist()),
        ("page:1", "old", [1.0] * 384),
        ("summary:0", "word-hashing-384", expected_hash_embedding("fall").tolist()),
        ("wordless:0", "word-hashing-384", [0.0] * 384),
    ]


def test_pretrained_model_pools_over_full_text(spark, tmp_path, pretrained):
    encoder = encoders.get_configured_encoder(spark)
    texts_df = create_df(
        spark, "text string", [("rise " * 300 + "fall " * 400,), ("fall",)]
    ).coalesce(1)
    vectors = collect_sorted_rows(
        texts_df.select("text", embed("text", encoder).alias("vector"))
    )
    assert encoder.name == tmp_path.name
    np.testing.assert_allclose(
        [v[:3] for _, v in vectors], [[0, 0, 1], [0, 0.6, 0.8]], atol=1e-7
    )


def test_other_model_formats_fall_back_to_sentence_transformers(
    spark, tmp_path, configure, monkeypatch
):
    # Stub the optional sentence_transformers dependency.
    def encode(texts, batch_size):
        truncated_tokens = [text.split()[:8] for text in texts]
        return np.array(
            [
                [tokens.count(w) / len(tokens) for w in ("rise", "fall")]
                for tokens in truncated_tokens
            ]
        )

    tokenizer = SimpleNamespace(tokenize=str.split, num_special_tokens_to_add=lambda: 2)
    model = SimpleNamespace(encode=encode, tokenizer=tokenizer, max_seq_length=10)
    stub_package = SimpleNamespace(
        SentenceTransformer=lambda model_dir, local_files_only: model
    )
    monkeypatch.setitem(sys.modules, "sentence_transformers", stub_package)
    configure(encoders.MODEL_SETTING, str(tmp_path))
    texts = pa.array(["rise " * 30 + "fall " * 40, "fall"])
    pooled = encoders.get_configured_encoder(spark).load()(texts)
    np.testing.assert_allclose(pooled, [[30, 40], [0, 1]])


def test_queries_are_stripped_and_embedded_at_stored_precision(spark):
    texts = ["\xa0rates rise again ", " \t", None]
    queries_df = table(spark, SEARCH_REQUESTS, [{"query_text": text} for text in texts])
    embedded_df = passages.embed_queries(queries_df, HashingEncoder())
    ((text, vector),) = collect_sorted_rows(embedded_df, "query_text", "embedding")
    assert text == "rates rise again"
    assert (
        vector
        == expected_hash_embedding("rates", "rise", "again")
        .round(6)
        .astype(np.float32)
        .tolist()
    )


def test_source_text_uses_latest_valid_fetch(spark):
    fetches = [(1, "u", at(1), "old"), (3, "u", at(2), "won"), (2, "u", at(2), "tied")]
    fetches += [
        (4, "u", at(3), "<nav>x</nav>"),
        (5, "", at(1), "no URL"),
        (6, "v", at(1), None),
    ]
    urls = {"a": "u", "b": "u", "c": "", "d": None, "e": "v"}
    rows = [{"id": key, "article_url": url} for key, url in urls.items()]
    texts_df = passages.source_text(
        table(spark, ARTICLES, rows, title="T ", description="D"),
        create_df(spark, ARTICLE_PAGES.ddl, fetches),
    )
    assert collect_sorted_rows(texts_df, "id", "source_text", "text_source") == [
        *((key, "won", "body") for key in "ab"),
        *((key, "T . D", "summary") for key in "cde"),
    ]


@pytest.mark.parametrize("max_chunks, longest", [(20, 20), (None, 29)])
def test_chunk_counts_at_boundary_lengths(spark, max_chunks, longest):
    rows = [
        (length, "A", "x" * length) for length in (0, 50, 51, 750, 751, 1_500, 20_000)
    ]
    texts_df = create_df(
        spark, "id int, ticker string, source_text string", [*rows, (-1, "A", None)]
    )
    chunks_df = passages.chunk_articles(texts_df, Chunking(max_chunks=max_chunks))
    counts = dict(collect_sorted_rows(chunks_df.groupBy("article_id").count()))
    assert counts == {51: 1, 750: 1, 751: 2, 1_500: 3, 20_000: longest}


@pytest.mark.parametrize(
    "setting", [{"overlap": 800}, {"min_chars": -1}, {"max_chunks": 0}]
)
def test_rejects_invalid_chunking_config(setting):
    with pytest.raises(ValueError):
        Chunking(**setting)


def test_reembedding_resumes_without_rereading_processed_files(
    spark, store, tmp_path, crash_before_commit
):
    rows = [{"id": str(number), "chunk_text": f"word{number}"} for number in range(9)]
    existing_df = table(spark, CHUNKS, rows, embedding=[1.0], model_name="old")
    existing_df.repartition(3).write.parquet(str(tmp_path / "old"))
    files = sorted((tmp_path / "old").glob("*.parquet"))

    def run_reembedding(encoder=HashingEncoder()):
        return reembed_chunks(
            store, list(map(str, files)), encoder, START, files_per_step=1
        )

    crash_before_commit(CHUNKS.name, after_commits=1)
    with pytest.raises(OSError, match="staged crash"):
        run_reembedding()
    files[0].write_text("spoilt on purpose: reading this file again would fail")
    assert collect_sorted_rows(
        run_reembedding(), "id", "embedding", "model_name", "embedded_at"
    ) == [
        (
            row["id"],
            expected_hash_embedding(row["chunk_text"]).tolist(),
            "word-hashing-384",
            START,
        )
        for row in rows
    ]
    with pytest.raises(FileExistsError):
        run_reembedding(HashingEncoder(8))
