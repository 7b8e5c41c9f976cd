"""Queries that extract, chunk and embed article text for the search table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from tickerloom.functions.encoders import get_configured_encoder
from tickerloom.functions.vectors import round_vector
from tickerloom.operators import ingest, passages
from tickerloom.operators.boilerplate import strip_boilerplate
from tickerloom.plans import indexing, repair
from tickerloom.plans.reporting import bodies_without_boilerplate, log_cut_articles
from tickerloom.queries.context import CAPPED_CHUNKING, FIXED_NOW, create_scratch_store
from tickerloom.schemas import (
    ARTICLE_PAGES,
    ARTICLES,
    CHUNKS,
    EMBEDDINGS,
    NEWS_RESPONSES,
    SEARCH_REQUESTS,
)
from tickerloom.scratch import materialize
from tickerloom.sources.inputs import Inputs


def extract_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the body text of each downloaded page."""
    bodies = passages.extract_bodies(Inputs(spark, data_dir).read_spread(ARTICLE_PAGES))
    return bodies.select("fetch_id", "article_url", "body").dropDuplicates(["fetch_id"])


def strip_site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's text with link lists and site boilerplate removed."""
    inputs = Inputs(spark, data_dir)
    bodies = bodies_without_boilerplate(
        create_scratch_store(inputs), inputs.read_spread(ARTICLE_PAGES)
    )
    return bodies.select("fetch_id", "article_url", "site", "body", "dropped_blocks")


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's boilerplate blocks (banners, menus, footers) with their URL counts."""
    return strip_boilerplate(
        Inputs(spark, data_dir).read_spread(ARTICLE_PAGES)
    ).boilerplate


def article_source_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested article's page body for indexing, falling back to its summary."""
    inputs = Inputs(spark, data_dir)
    articles = ingest.ingest_news(inputs.read_spread(NEWS_RESPONSES))
    return passages.source_text(articles, inputs.read_spread(ARTICLE_PAGES))


def chunk_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article's text into at most 20 overlapping chunks."""
    texts = materialize(article_source_text(spark, data_dir))
    log_cut_articles(passages.cut_articles(texts, CAPPED_CHUNKING))
    return passages.chunk_articles(texts, CAPPED_CHUNKING)


def cut_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles truncated by the 20-chunk limit, with dropped chunk and character counts."""
    return passages.cut_articles(article_source_text(spark, data_dir), CAPPED_CHUNKING)


def chunk_whole_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article's full text into overlapping chunks, with no chunk limit."""
    return passages.chunk_articles(article_source_text(spark, data_dir))


def embed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each non-blank search query with the same encoder used for chunks."""
    queries = (
        Inputs(spark, data_dir).read(SEARCH_REQUESTS).select("query_id", "query_text")
    )
    return passages.embed_queries(queries, get_configured_encoder(spark))


def round_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round embeddings to six decimal places, the precision used for storage and search."""
    vectors = Inputs(spark, data_dir).read(EMBEDDINGS)
    rounded = round_vector("embedding").alias("rounded")
    return vectors.select("vec_id", rounded, array_size("embedding").alias("dimension"))


def reembed_chunks(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Re-embed all stored chunks with the configured encoder and write them to a new table."""
    inputs = Inputs(spark, data_dir)
    files = inputs.read(CHUNKS).inputFiles()
    return indexing.reembed_chunks(
        create_scratch_store(inputs), files, get_configured_encoder(spark), now
    )


def repair_search_table(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Embed missing and stale articles in full, delete orphaned chunks and return the table."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, ARTICLES, CHUNKS)
    pages = inputs.read_spread(ARTICLE_PAGES)
    repair.repair_search_table(store, pages, get_configured_encoder(spark), now)
    return store.table(CHUNKS).read()
