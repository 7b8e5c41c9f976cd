"""Tests for index maintenance, quantization, routing, bounded search and the k-NN graph."""

import logging

import numpy as np
import pytest

from tests.builders import create_df, collect_sorted_rows, table
from tickerloom.functions.matrices import to_matrix, normalize_rows
from tickerloom.operators import cells, nearest, neighbour_graph
from tickerloom.operators.approx_search import approx_vector_topk
from tickerloom.operators.bounded_search import bounded_vector_topk
from tickerloom.operators.quantization import train_quantizer
from tickerloom.operators.search import vector_topk
from tickerloom.plans import compression, indexing
from tickerloom.plans.indexing import (
    CELL_MEMBERS,
    CELL_SIZES,
    CHUNK_CELLS,
    build_vector_index,
    open_vector_index,
)
from tickerloom.plans.publish import publish_rows, replace_chunks
from tickerloom.queries import search as search_queries
from tickerloom.schemas import CHUNKS, EMBEDDING_DIMENSION, SEARCH_REQUESTS
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.store import Table

HIT_COLUMNS = ("query_id", "rank", "chunk_id", "ticker", "article_id", "similarity")


def generate_clustered_vectors(count, noise, seed=0, subjects=40):
    centroids = np.random.default_rng(0).normal(size=(subjects, EMBEDDING_DIMENSION))
    jitter = np.random.default_rng(seed + 1).normal(size=(count, EMBEDDING_DIMENSION))
    return (centroids[np.arange(count) % subjects] + noise * jitter).astype(np.float32)


def create_chunks_df(spark, vectors, first=0):
    rows = [
        {
            "id": f"{n}:0",
            "article_id": str(n),
            "chunk_text": f"text {n}",
            "embedding": vector,
        }
        | {"ticker": "RARE" if n % 400 == 1 else "AB"[n % 3 > 0]}
        for n, vector in enumerate(vectors, first)
    ]
    return table(spark, CHUNKS, rows).coalesce(2).checkpoint()


def create_queries_df(spark, vectors):
    tickers = ["RARE", "UNKNOWN", "A", "A", *[None] * len(vectors)]
    rows = zip(range(len(vectors)), tickers, vectors)
    return create_df(
        spark, "query_id bigint, ticker string, embedding array<float>", rows
    )


def build_test_index(store, chunks_df, compress=False):
    build_vector_index(store, store.table(CHUNKS).overwrite(chunks_df), compress)
    return open_vector_index(store)


def folders(rows):
    return {file.rpartition("/")[0] for file in rows.inputFiles()}


def assert_consistent(store):
    index = open_vector_index(store)
    chunks_df = store.table(CHUNKS).read()
    assignments = collect_sorted_rows(index.members, "chunk_id", "cell", "content")
    assert assignments == collect_sorted_rows(store.table(CHUNK_CELLS).read())
    assert [row[::2] for row in assignments] == collect_sorted_rows(
        indexing._to_index_entries(chunks_df), "chunk_id", "content"
    )
    sizes = np.bincount(
        [cell for _, cell, _ in assignments], minlength=len(index.cells.sizes)
    )
    assert sizes.tolist() == index.cells.sizes.tolist()


def test_publishing_one_article_reads_only_its_bucket_and_cell(
    spark, store, monkeypatch
):
    original_folders = folders(
        build_test_index(
            store, create_chunks_df(spark, generate_clustered_vectors(800, 1.0))
        ).members
    )
    publish_rows(
        store,
        CHUNKS,
        create_chunks_df(spark, generate_clustered_vectors(20, 1.0, seed=1), first=800),
    )
    folders_after_append = folders(open_vector_index(store).members)
    assert original_folders < folders_after_append

    scanned_folders = []
    original_folders_around = Table._folders_around

    def spy_folders_around(self, *args):
        matched_folders = original_folders_around(self, *args)
        scanned_folders.extend(
            (self.spec.name, folder.rpartition("/")[2]) for folder in matched_folders
        )
        return matched_folders

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_folders_around", spy_folders_around)
        patch.setattr(
            Table, "read", forbid_full_reads(CHUNKS, CELL_MEMBERS, CHUNK_CELLS)
        )
        publish_rows(
            store,
            CHUNKS,
            create_chunks_df(
                spark, generate_clustered_vectors(1, 1.0, seed=2), first=5
            ),
        )
    scanned_tables = [name for name, _ in set(scanned_folders)]
    assert (
        scanned_tables.count(CHUNKS.name)
        == 1
        == scanned_tables.count(CELL_MEMBERS.name)
    )
    assert len(original_folders - folders(open_vector_index(store).members)) == 1
    assert_consistent(store)


def forbid_full_reads(*specs):
    original_read = Table.read
    table_names = {spec.name for spec in specs}
    return lambda self: (
        pytest.fail("read whole")
        if self.spec.name in table_names
        else original_read(self)
    )


@pytest.mark.parametrize("stop_in", [CELL_MEMBERS, CHUNK_CELLS, CELL_SIZES])
def test_index_recovers_from_interrupted_update(
    spark, store, crash_before_commit, stop_in
):
    build_test_index(
        store, create_chunks_df(spark, generate_clustered_vectors(60, 1.0))
    )
    crash_before_commit(stop_in.name, after_commits=int(stop_in is CHUNK_CELLS))
    with pytest.raises(OSError, match="staged crash"):
        publish_rows(
            store,
            CHUNKS,
            create_chunks_df(
                spark, generate_clustered_vectors(20, 1.0, seed=1), first=50
            ),
        )
    publish_rows(
        store,
        CHUNKS,
        create_chunks_df(spark, generate_clustered_vectors(10, 1.0, seed=2), first=65),
    )
    assert_consistent(store)


def test_search_returns_k_hits_after_most_chunks_are_deleted(spark, store):
    chunks_df = create_chunks_df(spark, generate_clustered_vectors(400, 0.5))
    build_test_index(store, chunks_df)
    replace_chunks(store, chunks_df.filter("int(article_id) >= 6"), chunks_df.limit(0))
    assert_consistent(store)
    queries_df = create_queries_df(
        spark, generate_clustered_vectors(20, 0.5, seed=1)
    ).filter("ticker IS NULL")
    assert (
        approx_vector_topk(open_vector_index(store), queries_df, probes=1).count()
        == 5 * 16
    )


def test_compressed_index_omits_embeddings_and_returns_exact_similarities(spark, store):
    build_test_index(
        store,
        create_chunks_df(spark, generate_clustered_vectors(3_000, 1.0, subjects=10)),
        compress=True,
    )
    new_vectors = generate_clustered_vectors(5, 1.0, seed=2)
    publish_rows(store, CHUNKS, create_chunks_df(spark, new_vectors, first=2_998))
    index = open_vector_index(store)
    chunks_df = store.table(CHUNKS).read()
    members_df = spark.read.parquet(*folders(index.members))
    assert not {"embedding", "chunk_text"} & set(members_df.columns)
    assert_consistent(store)

    queries_df = create_queries_df(
        spark,
        [*generate_clustered_vectors(60, 1.0, seed=1, subjects=10), new_vectors[-1]],
    )
    approx_hits = collect_sorted_rows(
        approx_vector_topk(index, queries_df, carry=["chunk_text"]),
        *HIT_COLUMNS,
        "chunk_text",
    )
    exact_hits = collect_sorted_rows(
        vector_topk(chunks_df, queries_df, carry=["chunk_text"]),
        *HIT_COLUMNS,
        "chunk_text",
    )
    assert [row[:2] for row in approx_hits] == [row[:2] for row in exact_hits]
    common_hits = {(row[0], *row[2:]) for row in approx_hits} & {
        (row[0], *row[2:]) for row in exact_hits
    }
    assert (
        len(common_hits) >= 0.9 * len(exact_hits) and approx_hits[-5][-1] == "text 3002"
    )


def test_quantization_codes_are_scale_invariant(spark):
    vectors = generate_clustered_vectors(2_000, 1.0)
    quantizer = train_quantizer(create_chunks_df(spark, vectors), sample_size=1_500)
    chunks_df = create_chunks_df(
        spark, [*vectors, *(4 * vectors[::-1]), np.eye(EMBEDDING_DIMENSION)[0]]
    )
    encoded_df = chunks_df.repartition(7).withColumn(
        "code", quantizer.encode("embedding")
    )
    rows = encoded_df.withColumn("back", quantizer.decode("code")).sort(
        encoded_df.article_id.cast("int")
    )
    codes, decoded = (rows := rows.toArrow())["code"].to_pylist(), to_matrix(
        rows["back"]
    )
    assert codes[:2_000] == codes[2_000:-1][::-1] and set(map(len, codes)) == {96}
    assert (normalize_rows(decoded[:2_000]) * normalize_rows(vectors)).sum(
        axis=1
    ).mean() > 0.9
    assert decoded.any(axis=1).all() and quantizer.centroids.nbytes < 10**6


def test_decoded_vectors_meet_fidelity_and_recall_targets(spark, data_root, caplog):
    inputs = Inputs(spark, str(data_root / "sf0.1"))
    with caplog.at_level(logging.INFO, compression.__name__):
        rows = (
            search_queries.compress_vectors(spark, inputs.folder)
            .toArrow()
            .sort_by("chunk_id")
        )
    original = normalize_rows(
        to_matrix(inputs.read(CHUNKS).toArrow().sort_by("id")["embedding"])
    )
    original, decoded = original[original.any(axis=1)], normalize_rows(
        to_matrix(rows["restored"])
    )
    np.testing.assert_allclose(rows["fidelity"], (original * decoded).sum(axis=1))
    assert np.mean(rows["fidelity"]) >= 0.9

    requests_df = inputs.read(SEARCH_REQUESTS).filter(
        f"size(embedding) = {EMBEDDING_DIMENSION}"
    )
    query_vectors = to_matrix(requests_df.toArrow()["embedding"])
    exact_ranking, approx_ranking = (
        np.argsort(-query_vectors @ matrix.T, kind="stable")
        for matrix in (original, decoded)
    )
    recall = (
        (exact_ranking[:, :5, None] == approx_ranking[:, None, :50]).any(axis=2).mean()
    )
    assert recall >= 0.9 and caplog.records[-1].args[-1] == pytest.approx(
        recall, abs=0.005
    )


def test_decode_rejects_codes_from_different_quantizer(
    spark, store, crash_before_commit
):
    chunks_df = create_chunks_df(spark, generate_clustered_vectors(5, 1.0))
    compression.write_codes(store, chunks_df)
    crash_before_commit(compression.CHUNK_CODES.name)
    with pytest.raises(OSError, match="staged crash"):
        compression.write_codes(store, chunks_df)
    with pytest.raises(FileNotFoundError):
        compression.decode_vectors(store)


def test_router_ranks_only_cells_in_nearest_coarse_cells(monkeypatch):
    centroids = normalize_rows(generate_clustered_vectors(10_000, 0.7))
    query_vectors = normalize_rows(generate_clustered_vectors(200, 0.7, seed=1))
    router = cells.Router(centroids)
    candidate_counts = []
    original_best_columns = cells.best_columns

    def spy_best_columns(scores, k):
        candidate_counts.append(scores.shape[1])
        return original_best_columns(scores, k)

    monkeypatch.setattr(cells, "best_columns", spy_best_columns)
    approx_ranking = router.rank(query_vectors, 10, np.ones(10_000, bool))
    exact_ranking = np.argsort(-query_vectors @ centroids.T)
    assert max(candidate_counts) < 2_500
    assert (approx_ranking[:, :, None] == exact_ranking[:, None, :10]).any(
        axis=2
    ).mean() >= 0.9

    is_eligible = np.arange(10_000) % 2_500 == 7
    assert np.array_equal(
        router.rank(query_vectors, 10, is_eligible),
        exact_ranking[is_eligible[exact_ranking]].reshape(-1, 4),
    )


@pytest.mark.parametrize("noise, most_scored", [(0.25, 0.5), (30.0, 1.0)])
def test_bounded_search_matches_brute_force(
    spark, store, monkeypatch, noise, most_scored
):
    vectors = generate_clustered_vectors(2_000, noise, subjects=8)
    chunks_df = create_chunks_df(spark, [*vectors, *vectors[:30], *vectors[:30]])
    nearby_vectors = generate_clustered_vectors(40, noise, seed=1, subjects=8)
    queries_df = create_queries_df(spark, [*nearby_vectors, *vectors[:5], -vectors[0]])
    exact_hits = collect_sorted_rows(vector_topk(chunks_df, queries_df), *HIT_COLUMNS)
    monkeypatch.setattr(
        nearest, "MAX_BROADCAST_VALUES", 10**7 if most_scored < 1 else 0
    )
    bounded_hits = collect_sorted_rows(
        bounded_vector_topk(build_test_index(store, chunks_df), queries_df),
        *HIT_COLUMNS,
        "chunks_scored",
    )
    assert [row[:-1] for row in bounded_hits] == exact_hits
    assert np.mean([row[-1] for row in bounded_hits]) <= most_scored * 2_060


def graph_recall(spark, vectors, **graph_options):
    chunks_df = create_chunks_df(spark, vectors)
    unit_vectors = normalize_rows(vectors.astype(np.float32))
    graph_df = neighbour_graph.related_passages(
        chunks_df, cells.train_cells(chunks_df).cells, **graph_options
    )
    edges = collect_sorted_rows(graph_df, "chunk_id", "neighbor_id", "similarity")
    src_ids, dst_ids = np.array(
        [[int(key[:-2]) for key in edge[:2]] for edge in edges]
    ).T
    similarities = unit_vectors @ unit_vectors.T
    assert len(set(edges)) == 3 * len(vectors) and (src_ids != dst_ids).all()
    np.testing.assert_allclose(
        [edge[2] for edge in edges], similarities[src_ids, dst_ids], atol=1e-12
    )
    return np.mean(
        similarities[src_ids, dst_ids] >= np.sort(similarities, axis=1)[src_ids, -4]
    )


@pytest.mark.parametrize(
    "dimensions, most_probes", [(24, 2), (EMBEDDING_DIMENSION, 25)]
)
def test_nn_descent_finds_neighbours_in_unclustered_data(
    spark, caplog, dimensions, most_probes
):
    noise = np.random.default_rng(4).normal(size=(2_500, dimensions))
    vectors = np.pad(noise, [(0, 0), (0, EMBEDDING_DIMENSION - dimensions)])
    assert graph_recall(spark, vectors, probes=neighbour_graph.FIRST_PROBES) < 0.6
    with caplog.at_level(logging.INFO, neighbour_graph.__name__):
        assert graph_recall(spark, vectors) >= 0.9
    probes, rounds, _ = caplog.records[-1].args
    assert rounds > 0 and probes <= most_probes


def record_first_argument(monkeypatch, module, function_name):
    recorded_args = []
    original_function = getattr(module, function_name)

    def spy(first, *args, **kwargs):
        recorded_args.append(first)
        return original_function(first, *args, **kwargs)

    monkeypatch.setattr(module, function_name, spy)
    return recorded_args


def test_multi_cell_clusters_need_one_join_with_limited_replication(
    spark, caplog, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    shuffled_dfs = record_first_argument(monkeypatch, nearest, "nearest_within_cells")
    with caplog.at_level(logging.INFO, neighbour_graph.__name__):
        assert (
            graph_recall(spark, generate_clustered_vectors(4_900, 1.0, subjects=12))
            >= 0.9
        )
    probes, rounds, _ = caplog.records[-1].args
    assert rounds == 0 and probes > neighbour_graph.FIRST_PROBES
    assert len(shuffled_dfs) == 1 and shuffled_dfs[0].count() < 2 * 4_900


def test_candidate_is_shuffled_once_per_tile(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "HOSTS_PER_TILE", 300)
    candidate_dfs = record_first_argument(monkeypatch, neighbour_graph, "salted_join")
    assert graph_recall(spark, np.random.default_rng(4).normal(size=(500, 24))) >= 0.9
    assert candidate_dfs and all(df.count() <= 5 * 500 for df in candidate_dfs)


def test_regions_respect_size_limit_and_colocate_nearby_cells():
    sizes = np.array([*[10] * 40, 500, 0])
    regions = cells.Cells(
        generate_clustered_vectors(42, 0.1, subjects=8), sizes
    ).regions(60)
    assert (
        np.bincount(regions[:40], sizes[:40]).max() <= 60
        and regions[40] not in regions[:40]
    )
    assert all(len(set(regions[cluster:40:8])) == 1 for cluster in range(1, 8))
