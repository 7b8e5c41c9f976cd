"""Text extraction, chunking and embedding for articles and their web pages."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    desc,
    greatest,
    isnull,
    lit,
    posexplode,
)

from tickerloom.functions.encoders import Encoder, embed
from tickerloom.functions.html_text import main_text
from tickerloom.functions.text import strip, summary_text, text_windows
from tickerloom.functions.vectors import STORED_DECIMALS
from tickerloom.operators.joins import salted_join
from tickerloom.operators.ranking import first_per_key
from tickerloom.scratch import materialize
from tickerloom.settings import Chunking


def extract_bodies(pages: DataFrame) -> DataFrame:
    """Replace `html` with a `body` column holding the page's main text, or null if it has none."""
    return pages.withColumn("body", main_text("html")).drop("html")


def attach_bodies(articles: DataFrame, bodies: DataFrame) -> DataFrame:
    """Add the latest non-null `body` for each article's URL, ignoring later failed fetches."""
    # Null bodies sort last. A filter would be pushed down and run the extraction a second time.
    order = [isnull("body"), desc("fetched_at"), desc("fetch_id")]
    latest_bodies = first_per_key(
        bodies.filter("article_url != ''"), ["article_url"], order
    )
    lookup = latest_bodies.select("article_url", "body")
    return salted_join(articles, lookup, ["article_url"], spread_by="id", how="left")


def source_text(
    articles: DataFrame,
    pages: DataFrame,
    extract: Callable[[DataFrame], DataFrame] = extract_bodies,
) -> DataFrame:
    """Select each article's text to index: the page body, falling back to title and description."""
    summary = summary_text("title", "description").alias("summary")
    summaries = materialize(articles.select("id", "ticker", "article_url", summary))
    return attach_bodies(summaries, extract(pages)).selectExpr(
        "id",
        "ticker",
        "coalesce(body, summary) AS source_text",
        "IF(body IS NULL, 'summary', 'body') AS text_source",
    )


def chunk_articles(articles: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Split each article's `source_text` into overlapping chunks, indexed from 0."""
    step = chunking.size - chunking.overlap
    chunks = text_windows("source_text", chunking.size, step, chunking.min_chars)
    if chunking.max_chunks is not None:
        chunks = F.slice(chunks, 1, chunking.max_chunks)
    return articles.select(
        col("id").alias("article_id"),
        "ticker",
        posexplode(chunks).alias("chunk_index", "chunk_text"),
    )


def cut_articles(articles: DataFrame, chunking: Chunking) -> DataFrame:
    """Return articles truncated by `max_chunks`, with counts of dropped chunks and code points."""
    step = chunking.size - chunking.overlap
    length = F.length("source_text").cast("bigint")
    max_chunks = lit(chunking.max_chunks).cast("int")
    return articles.select(
        col("id").alias("article_id"),
        (ceil((length - chunking.min_chars) / step) - max_chunks).alias("chunks_cut"),
        greatest(length - max_chunks * step - chunking.overlap, lit(0)).alias(
            "chars_cut"
        ),
    ).filter("chunks_cut > 0")


def embed_chunks(chunks: DataFrame, encoder: Encoder) -> DataFrame:
    """Add a `chunk_id`, a unit-length `embedding` and the encoder's name to each chunk."""
    return chunks.select(
        concat_ws(":", "article_id", "chunk_index").alias("chunk_id"),
        "article_id",
        "ticker",
        "chunk_index",
        "chunk_text",
        embed("chunk_text", encoder).alias("embedding"),
        lit(encoder.name).alias("model_name"),
    )


def with_stored_embedding(
    rows: DataFrame, text_column: str, encoder: Encoder
) -> DataFrame:
    """Embed `text_column` at the precision of stored vectors; set `embedding` and `model_name`."""
    embedding = embed(text_column, encoder, decimals=STORED_DECIMALS)
    return rows.withColumns({"embedding": embedding, "model_name": lit(encoder.name)})


def non_blank_queries(queries: DataFrame) -> DataFrame:
    """Trim `query_text` and drop queries where it is null or empty."""
    return queries.withColumn("query_text", strip("query_text")).filter(
        "query_text != ''"
    )


def embed_queries(queries: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed query texts the same way as passages, dropping blank queries."""
    return with_stored_embedding(non_blank_queries(queries), "query_text", encoder)
