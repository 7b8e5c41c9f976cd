"""Tests comparing exact and approximate vector search with a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_sorted_rows, table
from tickerloom.desk import ResearchClient
from tickerloom.functions.encoders import HashingEncoder
from tickerloom.functions.matrices import normalize_rows
from tickerloom.operators import approx_search, cells, nearest, search
from tickerloom.operators.cells import assign_cells, train_cells
from tickerloom.operators.neighbour_graph import related_passages
from tickerloom.operators.passages import with_stored_embedding
from tickerloom.plans import indexing
from tickerloom.plans.indexing import (
    CELL_CENTRES,
    build_vector_index,
    open_vector_index,
)
from tickerloom.plans.publish import publish_rows
from tickerloom.schemas import ARTICLES, CHUNKS, EMBEDDING_DIMENSION, SEARCH_REQUESTS
from tickerloom.sources.store import Store


def pad_embedding(*components):
    return [*map(float, components), *[0.0] * (EMBEDDING_DIMENSION - len(components))]


def cosine(left, right):
    norm_product = np.linalg.norm(left) * np.linalg.norm(right)
    return float(left @ right / norm_product) if norm_product else None


def best(query_vector, candidates, k):
    """Score every candidate and return the top-k (id, similarity) pairs."""
    scored = [(row["id"], cosine(query_vector, row["embedding"])) for row in candidates]
    return sorted(
        scored, key=lambda hit: (hit[1] is None, -round(hit[1] or 0, 12), hit[0])
    )[:k]


def exact_hits(corpus, questions, k=5):
    return [
        (query["query_id"], rank, *hit)
        for query in questions
        for candidates in [
            [row for row in corpus if query["ticker"] in (None, row["ticker"])]
        ]
        for rank, hit in enumerate(best(query["embedding"], candidates, k), 1)
    ]


def assert_hits(hits_df, expected):
    rows = collect_sorted_rows(hits_df, "query_id", "rank", "chunk_id", "similarity")
    assert rows == [pytest.approx(hit, abs=1e-12) for hit in expected]


def generate_topic_vector(rng, subjects):
    vector = subjects[rng.integers(len(subjects))] + rng.normal(size=subjects.shape[1])
    return (vector * rng.uniform(0.5, 2)).astype(np.float32).astype(np.float64)


@pytest.fixture(scope="module")
def subjects():
    return np.random.default_rng(7).normal(size=(12, EMBEDDING_DIMENSION))


@pytest.fixture(scope="module")
def corpus(subjects):
    """Generate 600 chunks: a third share an embedding, one has a zero vector, and one ticker has only two."""
    rng = np.random.default_rng(8)
    duplicate_embedding = generate_topic_vector(rng, subjects)
    rows = [
        {
            "id": f"{i * 7 % 600:03d}",
            "article_id": f"article {i // 4}",
            "ticker": str(rng.choice(["BIG", "BIG", "BIG", "BIG", "MID", "SMALL"])),
            "embedding": (
                duplicate_embedding
                if i % 3 == 0
                else generate_topic_vector(rng, subjects)
            ),
        }
        for i in range(600)
    ]
    rows[1].update(ticker="TINY", embedding=np.zeros(EMBEDDING_DIMENSION))
    rows[2].update(ticker="TINY")
    return rows


@pytest.fixture(scope="module")
def directed(corpus):
    return [row for row in corpus if row["embedding"].any()]


@pytest.fixture(scope="module")
def questions(subjects):
    rng = np.random.default_rng(9)
    tickers = [None] * 30 + ["BIG"] * 6 + ["MID", "SMALL", "TINY", "UNKNOWN"]
    return [
        {
            "query_id": query_id,
            "ticker": ticker,
            "embedding": generate_topic_vector(rng, subjects),
        }
        for query_id, ticker in enumerate(tickers)
    ]


@pytest.fixture(scope="module")
def chunks(spark, corpus):
    return table(spark, CHUNKS, corpus).checkpoint()


@pytest.fixture(scope="module")
def queries(spark, questions):
    return table(spark, SEARCH_REQUESTS, questions)


@pytest.fixture(scope="module")
def index(spark, chunks, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("index")))
    build_vector_index(store, chunks)
    return open_vector_index(store)


@pytest.fixture(params=["broadcast", "tiles"])
def either_strategy(request, monkeypatch):
    if request.param == "tiles":
        monkeypatch.setattr(nearest, "MAX_BROADCAST_VALUES", 0)
        monkeypatch.setattr(nearest, "TILE_ROWS", 20)


def test_exact_search_matches_brute_force(
    chunks, queries, corpus, questions, either_strategy
):
    assert_hits(search.vector_topk(chunks, queries), exact_hits(corpus, questions))


def test_rejects_invalid_queries_without_affecting_valid_queries(spark, chunks):
    vectors = [
        pad_embedding(1),
        None,
        [1.0],
        pad_embedding(math.nan),
        pad_embedding(math.inf),
        pad_embedding(),
        pad_embedding(1),
    ]
    vectors[-1][5] = None
    rows = [
        {"query_id": query_id, "embedding": v} for query_id, v in enumerate(vectors)
    ]
    queries_df = table(
        spark, SEARCH_REQUESTS, rows, query_text="text", ticker=" tiny\t"
    )
    assert collect_sorted_rows(
        search.vector_topk(chunks, queries_df), "query_id", "rank"
    ) == [(0, 1), (0, 2)]
    assert search.vector_topk(chunks, queries_df.filter("query_id > 0")).isEmpty()
    assert search.rejected_queries(queries_df).count() == len(vectors) - 1


def test_grades_hits_after_rounding_and_keeps_unmatched_hits(spark):
    scores = [0.54996, 0.54994, 0.4, 0.3999, None]
    hits_df = spark.createDataFrame(
        [(str(i), score, "📈" * 500) for i, score in enumerate(scores)],
        "article_id string, similarity double, chunk_text string",
    )
    articles_df = table(spark, ARTICLES, [{"id": "0", "title": "T"}])
    enriched_df = search.enrich_hits(search.grade_hits(hits_df), articles_df, "title")
    assert collect_sorted_rows(
        enriched_df.selectExpr("article_id", "grade", "title", "length(snippet) AS n")
    ) == [
        ("0", "strong", "T", 420),
        ("1", "related", None, 420),
        ("2", "related", None, 420),
        ("3", "weak", None, 420),
        ("4", "weak", None, 420),
    ]


def test_cell_centroids_converge_to_member_means(index, directed):
    assignments = collect_sorted_rows(index.members, "chunk_id", "cell", "similarity")
    vectors = {
        row["id"]: row["embedding"] / np.linalg.norm(row["embedding"])
        for row in directed
    }
    assert [chunk_id for chunk_id, _, _ in assignments] == sorted(vectors)
    used_cells = {cell for _, cell, _ in assignments}
    centroids = {
        c: np.mean([vectors[i] for i, cell, _ in assignments if cell == c], axis=0)
        for c in used_cells
    }
    num_cells = math.ceil(math.sqrt(len(vectors)))
    assert used_cells <= set(range(num_cells)) and len(used_cells) >= num_cells / 2
    num_misassigned = 0
    for chunk_id, cell, similarity in assignments:
        assert similarity == pytest.approx(
            cosine(vectors[chunk_id], centroids[cell]), abs=1e-7
        )
        num_misassigned += (
            max(cosine(vectors[chunk_id], c) for c in centroids.values())
            > similarity + 0.01
        )
    assert num_misassigned <= 0.1 * len(assignments)


def test_probing_every_cell_is_exact(
    index, queries, directed, questions, either_strategy
):
    hits_df = approx_search.approx_vector_topk(
        index, queries, probes=len(index.cells.sizes)
    )
    assert_hits(hits_df, exact_hits(directed, questions))


@pytest.mark.parametrize("probes, k, least_recall", [(None, 5, 0.9), (1, 40, 0.5)])
def test_approximate_search_returns_k_valid_hits_and_meets_min_recall(
    index, queries, directed, questions, probes, k, least_recall
):
    hits_df = approx_search.approx_vector_topk(index, queries, k, probes)
    rows = collect_sorted_rows(hits_df, "query_id", "rank", "chunk_id", "similarity")
    expected = exact_hits(directed, questions, k)
    assert [row[:2] for row in rows] == [hit[:2] for hit in expected]
    chunks_by_id = {row["id"]: row for row in directed}
    for query_id, _, chunk_id, similarity in rows:
        query = questions[query_id]
        chunk = chunks_by_id[chunk_id]
        assert similarity == pytest.approx(
            cosine(query["embedding"], chunk["embedding"])
        )
        assert query["ticker"] in (None, chunk["ticker"])
    true_positives = {(row[0], row[2]) for row in rows} & {
        (hit[0], hit[2]) for hit in expected
    }
    assert len(true_positives) >= least_recall * len(expected)


def test_recall_curve_matches_actual_search_recall(index, queries, directed, questions):
    unfiltered_queries_df = queries.filter("ticker IS NULL")
    recall_df = approx_search.search_recall(index, unfiltered_queries_df)
    curve = collect_sorted_rows(recall_df, "probes", "recall", "share_scored")
    assert curve[-1] == (index.cells.used, 1.0, 1.0)
    assert [row[0] for row in curve[:-1]] == [
        2**power for power in range(len(curve) - 1)
    ]
    expected = {(hit[0], hit[2]) for hit in exact_hits(directed, questions[:30])}
    hits_df = approx_search.approx_vector_topk(index, unfiltered_queries_df, probes=2)
    actual = collect_sorted_rows(hits_df, "query_id", "chunk_id")
    assert curve[1][1] == pytest.approx(len(expected & set(actual)) / len(expected))


@pytest.mark.parametrize("probes, allowed_loss", [(None, 0.03), (100, 1e-12)])
def test_related_passages_similarity_is_within_tolerance_of_exact_search(
    chunks, index, directed, monkeypatch, probes, allowed_loss
):
    monkeypatch.setattr(nearest, "TILE_ROWS", 100)
    rows = collect_sorted_rows(related_passages(chunks, index.cells, probes=probes))
    chunks_by_id = {row["id"]: row for row in directed}
    assert [row[:2] for row in rows] == [
        (key, rank) for key in sorted(chunks_by_id) for rank in (1, 2, 3)
    ]
    assert len({(row[0], row[2]) for row in rows}) == len(rows)
    for chunk_id, _, neighbour_id, similarity in rows:
        chunk, neighbour = chunks_by_id[chunk_id], chunks_by_id[neighbour_id]
        assert chunk["article_id"] != neighbour["article_id"]
        assert similarity == pytest.approx(
            cosine(chunk["embedding"], neighbour["embedding"])
        )
    exact_similarities = [
        similarity
        for chunk in directed
        for candidates in [
            [row for row in directed if row["article_id"] != chunk["article_id"]]
        ]
        for _, similarity in best(chunk["embedding"], candidates, 3)
    ]
    assert (
        np.mean([row[3] for row in rows]) >= np.mean(exact_similarities) - allowed_loss
    )


def test_falls_back_to_exact_search_when_all_candidates_are_from_same_article(spark):
    rows = [
        {"id": f"a{n}", "article_id": "a", "embedding": pad_embedding(9, n)}
        for n in range(8)
    ]
    rows += [
        {"id": f"b{n}", "article_id": "b", "embedding": pad_embedding(-9, n)}
        for n in range(2)
    ]
    chunks_df = table(spark, CHUNKS, rows)
    related_df = related_passages(chunks_df, train_cells(chunks_df).cells, probes=1)
    neighbour_counts = dict(collect_sorted_rows(related_df.groupBy("chunk_id").count()))
    assert neighbour_counts == {
        row["id"]: 2 if row["article_id"] == "a" else 3 for row in rows
    }


def test_opening_partially_written_index_raises(spark, store, crash_before_commit):
    chunks_df = table(spark, CHUNKS, [{"id": "a", "embedding": pad_embedding(1)}])
    build_vector_index(store, chunks_df)
    crash_before_commit(CELL_CENTRES.name)
    with pytest.raises(OSError, match="staged crash"):
        build_vector_index(store, chunks_df)
    with pytest.raises(FileNotFoundError):
        open_vector_index(store)


def create_chunks_df(spark, vectors):
    rows = [
        {"id": f"{n:05d}", "article_id": str(n), "embedding": v}
        for n, v in enumerate(vectors)
    ]
    return table(spark, CHUNKS, rows).checkpoint()


def generate_adversarial_corpus(kind):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=(400, EMBEDDING_DIMENSION))
    if kind == "rescaled copies":
        return np.vstack([noise[:80], rng.uniform(0.1, 9, size=(320, 1)) * noise[80]])
    base_vectors = rng.normal(size=(3, EMBEDDING_DIMENSION))[np.arange(400) % 3]
    return {"near copies": base_vectors + 0.01 * noise, "no structure": noise}[kind]


@pytest.mark.parametrize(
    "kind, seed_grid",
    [("rescaled copies", 2**-11), ("near copies", 1.0), ("no structure", 2**-11)],
)
def test_poorly_seeded_training_converges_and_uses_at_least_half_the_cells(
    spark, monkeypatch, kind, seed_grid
):
    monkeypatch.setattr(cells, "_FIRST_BREADTH", 1)
    monkeypatch.setattr(cells, "_SEED_GRID", seed_grid)
    chunks_df = create_chunks_df(spark, generate_adversarial_corpus(kind))
    unit_vectors = normalize_rows(generate_adversarial_corpus(kind))
    assignments = collect_sorted_rows(
        assign_cells(chunks_df, train_cells(chunks_df)), "id", "cell", "similarity"
    )
    _, cell_ids, similarities = map(np.array, zip(*assignments))
    centroids = normalize_rows(
        np.stack(
            [unit_vectors[cell_ids == cell].mean(axis=0) for cell in set(cell_ids)]
        )
    )
    assert 10 <= len(centroids) and cell_ids.max() < 20
    assert (
        np.mean((unit_vectors @ centroids.T).max(axis=1) > similarities + 0.01) <= 0.1
    )


def test_identical_constant_vectors_converge_to_one_cell(spark):
    constant_df = create_chunks_df(spark, np.ones((9, EMBEDDING_DIMENSION)))
    assert train_cells(constant_df, max_passes=3).cells.used == 1


def test_training_raises_when_cells_do_not_converge(chunks):
    with pytest.raises(cells.ConvergenceError):
        train_cells(chunks, max_restless=-1, max_passes=2)


def test_related_passages_increase_probes_for_many_small_clusters(spark):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(1_000, EMBEDDING_DIMENSION)), 4, axis=0)
    vectors += rng.normal(size=vectors.shape)
    chunks_df = create_chunks_df(spark, vectors)
    unit_vectors = normalize_rows(vectors)
    related_df = related_passages(chunks_df, train_cells(chunks_df).cells)
    exact_mean_similarity = np.sort(unit_vectors @ unit_vectors.T, axis=1)[
        :, -4:-1
    ].mean()
    assert (
        related_df.selectExpr("avg(similarity)").first()[0]
        >= exact_mean_similarity - 0.03
    )


def test_filtered_query_scores_only_chunks_with_matching_ticker():
    probes = pa.table({"only_ticker": ["B", None, "UNKNOWN", "B"]})
    groups = nearest._group_by_ticker_filter(
        probes, pa.table({"ticker": ["A", "B", "A"]})
    )
    assert [(list(query_idx), list(chunk_idx)) for query_idx, chunk_idx in groups] == [
        ([1], [0, 1, 2]),
        ([0, 3], [1]),
    ]


def test_task_emits_k_rows_per_query_regardless_of_batch_count(
    chunks, queries, corpus, questions, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    emitted_dfs = []
    original_best_hits = nearest.best_hits
    monkeypatch.setattr(
        nearest,
        "best_hits",
        lambda hits, k: emitted_dfs.append(hits) or original_best_hits(hits, k),
    )
    expected = exact_hits(corpus, questions)
    assert_hits(search.vector_topk(chunks.coalesce(1), queries), expected)
    assert emitted_dfs[0].count() == len(expected)


def test_index_syncs_with_published_chunks(spark, store, caplog):
    def create_embedded_chunks(**texts):
        rows = [
            {"id": f"{key}:0", "article_id": key, "chunk_text": text}
            for key, text in texts.items()
        ]
        chunks_df = table(spark, CHUNKS, rows, ticker="A")
        return with_stored_embedding(
            chunks_df, "chunk_text", HashingEncoder()
        ).checkpoint()

    def read_index_entries():
        return collect_sorted_rows(
            open_vector_index(store).members, "chunk_id", "chunk_text", "is_new"
        )

    chunks_table = store.table(CHUNKS)
    initial_index = build_vector_index(
        store,
        chunks_table.overwrite(create_embedded_chunks(a="rates rise", b="oil falls")),
    )
    for _ in range(2):
        publish_rows(
            store,
            CHUNKS,
            create_embedded_chunks(
                a="rates rise", b="oil rallies", c="chips are short"
            ),
        )
        assert read_index_entries() == [
            ("a:0", "rates rise", False),
            ("b:0", "oil rallies", True),
            ("c:0", "chips are short", True),
        ]
    assert np.array_equal(
        open_vector_index(store).cells.centres, initial_index.cells.centres
    )
    assert (
        ResearchClient(store).search("short chips", probes=1).first().chunk_text
        == "chips are short"
    )

    assert "lags" not in caplog.text
    chunks_table.overwrite(create_embedded_chunks(a="rates rise", b="?!"))
    assert len(read_index_entries()) == 3 and "lags 1 writes" in caplog.text
    indexing.update_vector_index(store)
    assert read_index_entries() == [("a:0", "rates rise", False)]


def test_search_raises_on_embedding_model_mismatch(spark, store):
    other_model_rows = [
        {"id": "a:0", "embedding": pad_embedding(1), "model_name": "other-model"}
    ]
    store.table(CHUNKS).overwrite(table(spark, CHUNKS, other_model_rows))
    with pytest.raises(ValueError, match="other-model"):
        ResearchClient(store).search("rates")
