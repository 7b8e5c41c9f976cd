"""Vector and lexical search queries over stored article chunks."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from tickerloom.functions.encoders import (
    MODEL_SETTING,
    Encoder,
    HashingEncoder,
    get_configured_encoder,
)
from tickerloom.functions.times import instant
from tickerloom.functions.vectors import cosine, has_direction
from tickerloom.operators import approx_search, bounded_search, neighbour_graph, search
from tickerloom.operators.cells import train_cells
from tickerloom.operators.joins import anti_join_keys
from tickerloom.operators.passages import non_blank_queries, with_stored_embedding
from tickerloom.plans import compression
from tickerloom.plans.indexing import build_vector_index, open_vector_index
from tickerloom.plans.learning import compare_encoders, learn_encoder
from tickerloom.plans.publish import publish_rows, replace_chunks
from tickerloom.queries.context import read_metrics, read_signals, create_scratch_store
from tickerloom.queries.passages import reembed_chunks
from tickerloom.schemas import ARTICLES, CHUNKS, SEARCH_REQUESTS
from tickerloom.scratch import materialize, new_scratch_folder, stage
from tickerloom.sources.inputs import Inputs

log = logging.getLogger(__name__)

INDEX_BUILT_AT = datetime(2025, 4, 1, tzinfo=UTC)


def search_news(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the exact top-k chunks for each query vector, joined to their source articles."""
    chunks, queries, articles = _read_search_tables(spark, data_dir)
    hits = search.vector_topk(chunks, queries, k, carry=["chunk_text"])
    return search.enrich_hits(hits, articles, *search.SOURCE_COLUMNS)


def search_news_graded(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Return search results for the web UI, with rounded scores, relevance grades and snippets."""
    chunks, queries, articles = _read_search_tables(spark, data_dir)
    hits = search.vector_topk(
        chunks, non_blank_queries(queries), k, carry=["chunk_text"]
    )
    graded_hits = search.grade_hits(hits).drop("chunk_text")
    return search.enrich_hits(
        graded_hits,
        articles,
        "title",
        "article_url",
        "publisher_name",
        "published_utc",
        "sentiment",
    )


def search_news_lexical(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Run lexical search with feature hashing, for clusters without a pretrained model."""
    chunks, queries, articles = _read_search_tables(spark, data_dir)
    hits = search.text_topk(chunks, queries, HashingEncoder(), k)
    return search.enrich_hits(hits, articles, "title", "article_url")


def search_news_by_text(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Run semantic search with `spark.tickerloom.model`, training an encoder if it is unset."""
    chunks, queries, articles = _read_search_tables(spark, data_dir)
    encoder = get_configured_encoder(spark)
    if isinstance(encoder, HashingEncoder):
        log.warning(
            "%s is not set, so an encoder is learnt from the chunks first",
            MODEL_SETTING,
        )
        encoder = learn_encoder(chunks, new_scratch_folder(spark))
    hits = search.text_topk(chunks, queries, encoder, k, carry=["chunk_text"])
    enriched_hits = search.enrich_hits(hits, articles, *search.SOURCE_COLUMNS)
    return enriched_hits.withColumn("model_name", lit(encoder.name))


def learn_text_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an encoder on the stored chunks, then embed the chunks and all non-blank queries."""
    inputs = Inputs(spark, data_dir)
    chunks = inputs.read(CHUNKS)
    queries = inputs.read(SEARCH_REQUESTS)
    encoder = learn_encoder(chunks, new_scratch_folder(spark))
    compare_encoders(
        [encoder, HashingEncoder()], chunks, inputs.read_optional(ARTICLES), queries
    )
    query_texts = non_blank_queries(queries).selectExpr(
        "'query'", "string(query_id)", "query_text"
    )
    texts = chunks.selectExpr("'chunk' AS kind", "id", "chunk_text AS text").union(
        query_texts
    )
    return with_stored_embedding(texts, "text", encoder).drop("text")


def encoder_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retrieval quality of trained and hashing encoders on titles and search requests."""
    chunks, queries, articles = _read_search_tables(spark, data_dir)
    encoders = [learn_encoder(chunks, new_scratch_folder(spark)), HashingEncoder()]
    return compare_encoders(encoders, chunks, articles, queries)


def search_stored_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Embed only the queries and search stored chunk embeddings from the same encoder.

    If the chunks in `data_dir` were embedded by another model, write a re-embedded table first.
    """
    chunks, queries, articles = _read_search_tables(spark, data_dir)
    encoder = _load_and_log_encoder(spark)
    if (stored_model := search.other_model(chunks, encoder)) is not None:
        log.warning(
            "the stored chunks come from %s, so a re-embedded copy is searched",
            stored_model,
        )
        chunks = reembed_chunks(spark, data_dir)
    embedded_queries = search.embed_questions(queries, chunks, encoder)
    passthrough_cols = ["chunk_text", "model_name"]
    hits = search.vector_topk(
        chunks, embedded_queries, k, carry=passthrough_cols, dimension=encoder.dimension
    )
    return search.enrich_hits(hits, articles, *search.SOURCE_COLUMNS)


def rejected_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search requests rejected for blank text or an invalid vector."""
    return search.rejected_queries(Inputs(spark, data_dir).read(SEARCH_REQUESTS))


def research_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features, strongest signal and citations for each ticker-specific query."""
    chunks, queries, articles = _read_search_tables(spark, data_dir)
    metrics = read_metrics(spark, data_dir)
    signals = read_signals(spark, data_dir)
    return search.research_briefs(queries, chunks, articles, metrics, signals)


def train_vector_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the approximate index and return each chunk's cell assignment."""
    return _build_scratch_index(spark, data_dir).members.select(
        "chunk_id", "cell", "similarity"
    )


def update_vector_index(
    spark: SparkSession, data_dir: str, built_at: datetime = INDEX_BUILT_AT
) -> DataFrame:
    """Index chunks older than `built_at`, publish the newer ones, and return the index entries."""
    inputs = Inputs(spark, data_dir)
    chunks = inputs.read(CHUNKS).filter(has_direction("embedding"))
    store = create_scratch_store(inputs)
    in_initial_build = col(CHUNKS.stamp) < instant(built_at)
    if chunks.filter(in_initial_build).isEmpty():
        in_initial_build = lit(True)
    build_vector_index(
        store, store.table(CHUNKS).overwrite(chunks.filter(in_initial_build))
    )
    publish_rows(store, CHUNKS, chunks.filter(~in_initial_build))
    return open_vector_index(store).members.select(
        "chunk_id", "ticker", "article_id", "chunk_text", "is_new", "cell", "similarity"
    )


def prune_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all chunks, delete those with no matching article, and return the remaining entries."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    chunks = store.table(CHUNKS).overwrite(inputs.read(CHUNKS))
    build_vector_index(store, chunks)
    orphaned_chunks = anti_join_keys(
        chunks, inputs.read(ARTICLES).selectExpr("id AS article_id")
    )
    replace_chunks(store, stage(orphaned_chunks.select("id")), chunks.limit(0))
    return open_vector_index(store).members.select("chunk_id", "article_id", "ticker")


def approx_vector_topk(
    spark: SparkSession, data_dir: str, k: int = 5, probes: int | None = None
) -> DataFrame:
    """Build the approximate index and search only the `probes` nearest cells for each query."""
    queries = Inputs(spark, data_dir).read(SEARCH_REQUESTS)
    return approx_search.approx_vector_topk(
        _build_scratch_index(spark, data_dir), queries, k, probes
    )


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to 96-byte codes and score each reconstruction by cosine similarity."""
    inputs = Inputs(spark, data_dir)
    chunks = inputs.read(CHUNKS)
    store = create_scratch_store(inputs)
    compression.write_codes(store, chunks)
    compression.report_recall(store, chunks, inputs.read(SEARCH_REQUESTS))
    original_vectors = chunks.selectExpr("id AS chunk_id", "embedding")
    vector_pairs = compression.decode_vectors(store).join(original_vectors, "chunk_id")
    return vector_pairs.withColumn("fidelity", cosine("restored", "embedding")).drop(
        "embedding"
    )


def compressed_vector_topk(
    spark: SparkSession, data_dir: str, k: int = 5, probes: int | None = None
) -> DataFrame:
    """Search a quantized index and rerank the candidates using the original chunk embeddings."""
    inputs = Inputs(spark, data_dir)
    index = build_vector_index(
        create_scratch_store(inputs, CHUNKS), inputs.read(CHUNKS), compress=True
    )
    queries = inputs.read(SEARCH_REQUESTS)
    return approx_search.approx_vector_topk(
        index, queries, k, probes, carry=["chunk_text"]
    )


def bounded_vector_topk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Run exact top-k search on the index, pruning cells that cannot contain a better match."""
    queries = Inputs(spark, data_dir).read(SEARCH_REQUESTS)
    index = _build_scratch_index(spark, data_dir)
    hits = materialize(bounded_search.bounded_vector_topk(index, queries, k))
    avg_chunks_scored = (
        hits.filter("rank = 1").agg(avg("chunks_scored")).first()[0] or 0
    )
    log.info(
        "a query scored %d of %d chunks on average",
        avg_chunks_scored,
        index.cells.sizes.sum(),
    )
    return hits.drop("chunks_scored")


def approx_search_recall(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Measure recall against exact search and the fraction of chunks scored as probes increase."""
    queries = Inputs(spark, data_dir).read(SEARCH_REQUESTS)
    return approx_search.search_recall(
        _build_scratch_index(spark, data_dir), queries, k
    )


def related_passages(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Build a nearest-neighbour graph linking each chunk to similar chunks in other articles."""
    chunks = Inputs(spark, data_dir).read(CHUNKS)
    return neighbour_graph.related_passages(chunks, train_cells(chunks).cells, k)


def _load_and_log_encoder(spark: SparkSession) -> Encoder:
    encoder = get_configured_encoder(spark)
    if isinstance(encoder, HashingEncoder):
        log.warning(
            "%s is not set, so texts match by shared words, not by meaning",
            MODEL_SETTING,
        )
    return encoder


def _read_search_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.read(CHUNKS), inputs.read(SEARCH_REQUESTS), inputs.read(ARTICLES)


def _build_scratch_index(
    spark: SparkSession, data_dir: str
) -> approx_search.VectorIndex:
    inputs = Inputs(spark, data_dir)
    return build_vector_index(create_scratch_store(inputs), inputs.read(CHUNKS))
