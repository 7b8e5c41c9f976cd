"""Tests for the trained encoder's numerical correctness, invariants and retrieval quality."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import START, collect_sorted_rows, table
from tickerloom.desk import ResearchClient
from tickerloom.functions.encoders import MODEL_SETTING, get_configured_encoder
from tickerloom.functions.matrices import to_matrix, normalize_rows
from tickerloom.operators.passages import with_stored_embedding
from tickerloom.operators.semantics import learn_word_vectors
from tickerloom.plans.indexing import build_vector_index
from tickerloom.plans.learning import learn_encoder
from tickerloom.queries import search
from tickerloom.schemas import CHUNKS, EMBEDDING_DIMENSION, SEARCH_REQUESTS
from tickerloom.sources.inputs import Inputs

SUBJECTS = [
    "rates bonds yields inflation lending".split(),
    "oil barrels pipelines refinery drilling".split(),
    "chips wafers foundry silicon lithography".split(),
]


def passages(spark, texts):
    rows = [
        {"id": f"{n}:0", "article_id": str(n), "chunk_text": t}
        for n, t in enumerate(texts)
    ]
    return table(spark, CHUNKS, rows, ticker="A", embedded_at=START)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [
        f"The {' '.join(rng.sample(SUBJECTS[n % 3], 3))}, no. {n % 60}"
        for n in range(400)
    ]


def test_topics_match_exact_eigendecomposition(spark, texts, as_on_a_cluster):
    model = learn_word_vectors(passages(spark, [*texts, *texts[:1] * 300, None, ""]))
    words = model.vocabulary.words.to_pylist()
    distinct_texts = {*texts, ""}
    term_presence = np.array(
        [
            [word in re.findall(r"\w+", t.lower()) for word in words]
            for t in distinct_texts
        ]
    )
    idf_weights = np.ceil(
        256 * np.log((len(term_presence) + 1) / term_presence.sum(axis=0))
    )
    tfidf = normalize_rows(term_presence * idf_weights)
    exact_cov = np.cov(tfidf.T)
    topics = model.topics.astype(float)
    model_cov = topics @ topics.T
    np.testing.assert_allclose(
        model_cov / model_cov.max(), exact_cov / exact_cov.max(), atol=0.002
    )
    variance_ratios = np.linalg.eigvalsh(exact_cov)[::-1][:10] / exact_cov.trace()
    np.testing.assert_allclose(
        (topics**2).sum(axis=0)[:10] / model_cov.trace(), variance_ratios, rtol=0.002
    )


def test_encoding_is_batch_independent_and_handles_out_of_vocabulary_words(
    spark, texts
):
    model = learn_word_vectors(passages(spark, texts), max_words=20)
    edge_cases = ["", "?!", "unheard", "unseen", "the", "Öl 📈 出荷", "oil " * 100_000]
    batch_vectors = model.encode(pa.array(texts + edge_cases))
    assert np.array_equal(
        batch_vectors,
        [model.encode(pa.array([text]))[0] for text in texts + edge_cases],
    )
    assert (
        batch_vectors.shape[1] == EMBEDDING_DIMENSION
        and np.isfinite(batch_vectors).all()
    )
    assert batch_vectors[len(texts) :].any(axis=1).tolist() == [False] * 2 + [True] * 5
    assert len(np.unique(batch_vectors[len(texts) + 1 :], axis=0)) == 6


def test_saved_encoder_supports_indexing_and_search(
    spark, store, tmp_path, texts, configure
):
    model_name = learn_encoder(passages(spark, texts), str(tmp_path)).name
    configure(MODEL_SETTING, str(tmp_path))
    encoder = get_configured_encoder(spark)
    unseen_df = passages(
        spark, ["bonds and lending", "refinery drilling", "silicon wafers"]
    )
    stored_df = store.table(CHUNKS).overwrite(
        with_stored_embedding(unseen_df, "chunk_text", encoder)
    )
    build_vector_index(store, stored_df, compress=True)
    assert encoder.name == model_name
    assert ResearchClient(store).search("oil").first().chunk_text == "refinery drilling"
    assert (
        ResearchClient(store).search("inflation", probes=1).first().chunk_text
        == "bonds and lending"
    )


def test_finds_semantic_matches_without_lexical_overlap(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.01"))
    rows = collect_sorted_rows(
        search.learn_text_encoder(spark, inputs.folder), "kind", "id", "embedding"
    )
    embeddings = {(kind, key): vector for kind, key, vector in rows}
    assert set(np.linalg.norm(list(embeddings.values()), axis=1).round(3)) <= {0, 1}

    chunks = inputs.read(CHUNKS).toArrow()
    reference_vectors = normalize_rows(to_matrix(chunks["embedding"]))
    chunk_vectors = np.array(
        [embeddings["chunk", key] for key in chunks["id"].to_pylist()]
    )
    chunk_tokens = [
        set(re.findall(r"\w+", text.lower()))
        for text in chunks["chunk_text"].to_pylist()
    ]
    actual_gain = ideal_gain = 0
    for key, text, _, reference_query in collect_sorted_rows(
        inputs.read(SEARCH_REQUESTS)
    ):
        is_disjoint = [
            tokens.isdisjoint(re.findall(r"\w+", (text or "").lower()))
            for tokens in chunk_tokens
        ]
        if (
            ("query", str(key)) in embeddings
            and len(reference_query or []) == reference_vectors.shape[1]
            and any(is_disjoint)
        ):
            relevance = reference_vectors[is_disjoint] @ reference_query
            top_indices = np.argsort(
                -chunk_vectors[is_disjoint] @ embeddings["query", str(key)]
            )[:5]
            actual_gain += relevance[top_indices].mean() - relevance.mean()
            ideal_gain += np.sort(relevance)[-5:].mean() - relevance.mean()
    assert actual_gain >= 0.5 * ideal_gain > 0


def test_trained_encoder_outperforms_word_hashing_on_title_queries(spark, data_root):
    report_df = search.encoder_quality(spark, str(data_root / "sf0.01"))
    (
        (_, _, trained_agreement),
        (_, _, trained_recall),
        (_, _, baseline_agreement),
        (_, title_count, baseline_recall),
    ) = (row[1:] for row in collect_sorted_rows(report_df))
    assert (
        title_count > 100
        and trained_recall > baseline_recall + 0.05
        and trained_agreement > baseline_agreement
    )
