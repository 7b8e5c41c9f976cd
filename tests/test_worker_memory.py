"""Test that Python workers process a full batch with low memory overhead. Texts are synthetic."""

import html
import inspect
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string

from tests.builders import create_df, collect_sorted_rows, table
from tickerloom.functions import html_text
from tickerloom.functions.encoders import HashingEncoder, embed
from tickerloom.functions.matrices import to_binary, to_vectors, normalize_rows
from tickerloom.functions.vectors import cosine
from tickerloom.operators import nearest, search
from tickerloom.operators.passages import embed_chunks
from tickerloom.operators.quantization import Quantizer
from tickerloom.operators.semantics import learn_word_vectors
from tickerloom.schemas import CHUNKS, EMBEDDING_DIMENSION, SEARCH_REQUESTS

BATCH_ROWS = 10_000

# An Arrow memory pool must outlive every buffer allocated from it.
COUNTING_POOLS = []


def measure_peak_memory_mb(func) -> float:
    """Return the peak Python and NumPy memory usage, in MB, while running `func`."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


@pytest.fixture
def worker_mb(spark, monkeypatch):
    """Measure the peak memory, in MB, of an expression's Arrow UDF on a single batch."""
    udf_funcs, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F, "arrow_udf", lambda f, dtype: udf_funcs.append(f) or arrow_udf(f, dtype)
    )

    def measure(_expression, *columns: pa.Array) -> float:
        func = udf_funcs.pop()
        if not inspect.isgeneratorfunction(func):
            return measure_peak_memory_mb(lambda: func(*columns))
        lengths = []
        results = func([columns if len(columns) > 1 else columns[0]])
        peak_mb = measure_peak_memory_mb(lambda: lengths.extend(map(len, results)))
        assert sum(lengths) == len(columns[0])
        return peak_mb

    return measure


@pytest.fixture(scope="module")
def matrix():
    return (
        np.random.default_rng(0)
        .normal(size=(BATCH_ROWS, EMBEDDING_DIMENSION))
        .astype("f4")
    )


def test_quantization_and_cosine_peak_memory(worker_mb, matrix):
    quantizer = Quantizer(matrix[:256].reshape(96, 256, 4))
    vectors = to_vectors(matrix)
    codes = to_binary(np.ones((BATCH_ROWS, 96), np.uint8))
    assert worker_mb(quantizer.encode("vector"), vectors) < 10
    assert worker_mb(quantizer.decode("code"), codes) < 10
    assert worker_mb(cosine("left", "right"), vectors, vectors) < 10


def test_top_k_search_is_exact_within_memory_limit(matrix):
    probes = pa.table({"probe_id": np.arange(100), "vector": to_vectors(matrix[:100])})
    members = pa.table(
        {"chunk_id": np.arange(BATCH_ROWS), "embedding": to_vectors(matrix)}
    )
    columns = ["probe_id", "chunk_id", "similarity"]
    results = []
    assert (
        measure_peak_memory_mb(
            lambda: results.append(
                nearest._search_members(probes, members, columns, 50, None)
            )
        )
        < 25
    )
    expected = np.argsort(-normalize_rows(matrix[:100]) @ normalize_rows(matrix).T)[
        :, :50
    ]
    assert results[0]["chunk_id"].to_pylist() == expected.ravel().tolist()


@pytest.fixture(scope="module")
def passages():
    words = [f"word{number}" for number in range(1_100)]
    return pa.array(" ".join(words[n % 1_000 :][:80]) for n in range(BATCH_ROWS))


def test_embed_chunks_peak_memory(spark, worker_mb, passages):
    chunks = table(spark, CHUNKS, [])
    assert worker_mb(embed_chunks(chunks, HashingEncoder()), passages) < 15


def test_main_text_peak_memory_with_many_pages(worker_mb):
    pages = pa.array(["Profit &amp; loss 📈 " + "and more " * 200] * BATCH_ROWS)
    assert worker_mb(html_text.main_text("html"), pages) < 15


def test_text_blocks_preserves_row_alignment_in_large_batch(spark):
    page = format_string("<p>%d &amp; co</p><p>end</p>", "id")
    blocks = spark.range(1_200, numPartitions=1).select(
        "id", html_text.text_blocks(page)["text"]
    )
    assert collect_sorted_rows(blocks.toDF("id", "texts")) == [
        (n, [f"{n} & co", "end"]) for n in range(1_200)
    ]


def test_reembedding_peak_memory(worker_mb, passages):
    assert worker_mb(embed("chunk_text", HashingEncoder(), decimals=6), passages) < 15


def test_main_text_peak_memory_with_long_articles(worker_mb):
    pages = pa.array(["Profit &amp; loss 📈 " + "and more " * 20_000] * 100)
    assert worker_mb(html_text.main_text("html"), pages) < 15


def test_lexical_search_encoding_peak_memory(worker_mb, passages):
    assert (
        worker_mb(embed("chunk_text", HashingEncoder(), unit_length=False), passages)
        < 15
    )


def test_learn_word_vectors_peak_memory(spark, monkeypatch, passages):
    chunks = create_df(
        spark, "chunk_text string", [(text,) for text in passages[:20].to_pylist()]
    )
    funcs_by_schema = {}
    map_in_arrow = type(chunks).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        if df.columns == ["chunk_text"]:
            funcs_by_schema[schema] = func
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(chunks), "mapInArrow", spy_map_in_arrow)
    learn_word_vectors(chunks)
    count_words, multiply = funcs_by_schema.values()
    batch = pa.record_batch({"chunk_text": passages})
    assert measure_peak_memory_mb(lambda: list(count_words([batch]))) < 10
    assert measure_peak_memory_mb(lambda: list(multiply([batch]))) < 10


@pytest.fixture
def arrow_mb():
    """Measure peak Arrow memory in MB, which `measure_peak_memory_mb` does not track."""

    def measure(func) -> float:
        default_pool = pa.default_memory_pool()
        COUNTING_POOLS.append(pa.proxy_memory_pool(default_pool))
        pa.set_memory_pool(COUNTING_POOLS[-1])
        try:
            func()
        finally:
            pa.set_memory_pool(default_pool)
        return COUNTING_POOLS[-1].max_memory() / 1e6

    return measure


def test_scan_does_not_copy_batch_or_materialize_all_scores(arrow_mb, matrix):
    probes = pa.table({"probe_id": np.arange(200), "vector": to_vectors(matrix[:200])})
    members = pa.table(
        {"chunk_id": np.arange(BATCH_ROWS), "embedding": to_vectors(matrix)}
    )
    scan = partial(
        nearest._search_members,
        probes,
        members,
        ["probe_id", "chunk_id", "similarity"],
        5,
        None,
    )
    assert measure_peak_memory_mb(scan) < 10
    assert arrow_mb(scan) < 2


def test_merge_copies_text_only_for_top_k_hits(arrow_mb):
    def make_hits(similarity: float) -> pa.Table:
        ids = np.arange(5_000)
        columns = {
            "chunk_text": ["word " * 200] * 5_000,
            "similarity": [similarity] * 5_000,
        }
        return pa.table({"probe_id": ids // 5, "chunk_id": ids, **columns})

    partial_hits = [make_hits(0.25), make_hits(0.5)]
    merged = []
    assert arrow_mb(lambda: merged.extend(nearest._merge_top_k(partial_hits, 5))) < 8
    assert merged[0].sort_by("chunk_id") == partial_hits[1]


def test_search_handles_ties_exclusions_and_invalid_vectors_across_batch_slices():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1, 2, (1_500, 6)).astype("f4")
    vectors[:40, 0], vectors[700] = 1, np.nan
    chunk_ids = rng.permutation(1_500)
    article_ids = np.arange(1_500) % 7
    members = pa.table(
        {
            "chunk_id": chunk_ids,
            "article_id": article_ids,
            "embedding": to_vectors(vectors),
        }
    )
    probes = members[:40].rename_columns(["probe_id", "not_article", "vector"])
    hits = nearest._search_members(
        probes, members, ["probe_id", "chunk_id", "similarity"], 9, 6
    )
    scores = (normalize_rows(vectors[:40]) @ normalize_rows(vectors).T).round(6)
    scores[article_ids[:40, None] == article_ids] = -np.inf
    expected = [chunk_ids[np.lexsort((chunk_ids, -row))[:9]] for row in scores]
    assert hits["chunk_id"].to_pylist() == np.concatenate(expected).tolist()


def test_main_text_peak_memory_with_article_exceeding_slice_size(worker_mb):
    page = pa.array(["Profit &amp; loss 📈 " + "and more " * 1_000_000])
    assert worker_mb(html_text.main_text("html"), page) < 2.5 * page.nbytes / 1e6


def test_decodes_html_entities_across_slice_boundaries():
    suffix = "&amp;amp; é&#x1F4C8;📈&notin;&notit;&copy中&#65&lt-&CounterClockwiseContourIntegral;&"
    pages = [
        " " * (2**16 - offset) + suffix for offset in range(len(suffix.encode()) + 1)
    ]
    decoded = html_text._decode_entities(pa.array([*pages, "", None]))
    assert decoded.to_pylist() == [*map(html.unescape, pages), "", None]


def test_text_search_encodes_and_scores_in_one_worker(spark, monkeypatch, passages):
    texts = [
        None,
        "",
        "?!",
        *(f"{text} row{n}" for n, text in enumerate(passages[:2_500])),
    ]
    rows = [
        {"id": f"c{n}", "ticker": "AB"[n % 2], "chunk_text": t}
        for n, t in enumerate(texts)
    ]
    chunks = table(spark, CHUNKS, rows).coalesce(1)
    encoder = HashingEncoder()
    query_rows = [
        {"query_id": n, "query_text": texts[n]} for n in (3, 2_047, 2_048, 2_502)
    ]
    queries = table(
        spark,
        SEARCH_REQUESTS,
        [*query_rows, {**query_rows[0], "query_id": 0, "ticker": "A"}],
    )

    def with_embedding(df, text_col):
        return df.withColumn("embedding", embed(text_col, encoder, unit_length=False))

    embedded_dfs = with_embedding(chunks, "chunk_text"), with_embedding(
        queries, "query_text"
    )
    expected = collect_sorted_rows(
        search.vector_topk(*embedded_dfs, carry=["chunk_text"], decimals=6)
    )
    hits = search.text_topk(chunks, queries, encoder, carry=["chunk_text"])
    assert len(expected) == 25 and collect_sorted_rows(hits) == expected
    plan = hits._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("MapInArrow") + plan.count("EvalPython") == 1

    monkeypatch.setattr(nearest, "MAX_BROADCAST_VALUES", 0)
    assert (
        collect_sorted_rows(
            search.text_topk(chunks, queries, encoder, carry=["chunk_text"])
        )
        == expected
    )
