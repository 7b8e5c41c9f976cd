"""Reconcile the search table with the stored articles."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, isnull, when

from tickerloom.functions.encoders import Encoder
from tickerloom.functions.vectors import has_direction
from tickerloom.operators.joins import semi_join_keys
from tickerloom.operators.passages import chunk_articles, embed_chunks, source_text
from tickerloom.operators.search import other_model
from tickerloom.plans.indexing import update_vector_index
from tickerloom.plans.publish import replace_chunks, to_serving_rows
from tickerloom.plans.reporting import summary
from tickerloom.schemas import ARTICLES, CHUNKS
from tickerloom.scratch import stage
from tickerloom.settings import Chunking
from tickerloom.sources.store import Store

log = logging.getLogger(__name__)

_FAULT_TYPES = ("missing", "empty", "stale", "orphaned")


def find_articles_to_repair(articles: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the `article_id`, `article_url` and first matching `fault` of each article to repair.

    The fault is 'missing' (no chunks), 'empty' (a chunk has no usable embedding), 'stale' (the
    article was synced after a chunk was embedded) or 'orphaned' (the article does not exist).
    """
    chunk_stats = chunks.groupBy("article_id").agg(
        F.min(CHUNKS.stamp).alias("oldest"),
        every(has_direction("embedding")).alias("is_whole"),
    )
    article_metadata = articles.selectExpr(
        "id AS article_id", "article_url", ARTICLES.stamp, "id"
    )
    fault = (
        when(isnull("id"), "orphaned")
        .when(isnull("is_whole"), "missing")
        .when(~col("is_whole"), "empty")
        .when(col("oldest") < col(ARTICLES.stamp), "stale")
    )
    classified = article_metadata.join(chunk_stats, "article_id", "full").withColumn(
        "fault", fault
    )
    return classified.filter("fault IS NOT NULL").select(
        "article_id", "article_url", "fault"
    )


def repair_search_table(
    store: Store,
    pages: DataFrame,
    encoder: Encoder,
    now: datetime,
    chunking: Chunking = Chunking(),
) -> DataFrame:
    """Delete orphaned chunks and rebuild all chunks of articles with any other fault.

    Only those articles' pages are extracted and embedded. The table is updated in one commit that
    rewrites only buckets with deleted or replaced rows, then the vector index is updated. Returns
    one row with the article count per fault and the number of chunks written and deleted.
    """
    table = store.table(CHUNKS)
    articles = store.table(ARTICLES).read()
    existing_chunks = table.read()
    if (model_name := other_model(existing_chunks, encoder)) is not None:
        log.warning(
            "chunks of %s cannot be searched together with those of %s",
            model_name,
            encoder.name,
        )
    to_repair = stage(find_articles_to_repair(articles, existing_chunks))
    to_embed = to_repair.filter("fault != 'orphaned'")
    texts = source_text(
        semi_join_keys(articles, to_embed.selectExpr("article_id AS id")),
        semi_join_keys(pages, to_embed.select("article_url")),
    )
    new_chunks = stage(
        to_serving_rows(
            embed_chunks(chunk_articles(texts, chunking), encoder), CHUNKS, now
        )
    )
    ids_to_delete = stage(
        semi_join_keys(existing_chunks, to_repair.select("article_id")).select("id")
    )
    written_count = new_chunks.count()
    if written_count or not ids_to_delete.isEmpty() or not table.exists():
        replace_chunks(store, ids_to_delete, new_chunks)
    # A previous attempt may have failed after writing the chunks but before updating the index.
    update_vector_index(store)

    fault_counts = dict(to_repair.groupBy("fault").count().collect())
    stats = {f"{fault}_articles": fault_counts.get(fault, 0) for fault in _FAULT_TYPES}
    deleted_count = existing_chunks.count() + written_count - table.read().count()
    stats |= {"chunks_written": written_count, "chunks_deleted": deleted_count}
    log.info("repaired %s: %s", table.location, stats)
    schema = ", ".join(f"{name} bigint" for name in stats)
    return summary(store.spark, [tuple(stats.values())], schema)
