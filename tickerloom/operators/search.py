"""Exact passage search for a table of queries, and reports built on the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    expr,
    isnull,
    min_by,
    size,
    sort_array,
    substring,
    when,
)

from tickerloom.functions.encoders import Encoder, embed
from tickerloom.functions.rounding import round_decimal
from tickerloom.functions.text import clean_symbol, empty_to_null, null_to_empty, strip
from tickerloom.functions.vectors import STORED_DECIMALS, has_direction, is_finite
from tickerloom.operators.features import latest_rows
from tickerloom.operators.joins import semi_join_keys, salted_join
from tickerloom.operators.lookups import period_summary
from tickerloom.operators.nearest import nearest
from tickerloom.operators.passages import embed_queries, non_blank_queries
from tickerloom.operators.signals import is_notable, signal_lists
from tickerloom.schemas import EMBEDDING_DIMENSION
from tickerloom.scratch import materialize

# Relevance thresholds. These suit a small sentence model; other encoders may need different values.
STRONG_SIMILARITY = 0.55
RELATED_SIMILARITY = 0.40
SNIPPET_CHARS = 420

# Article columns included with each hit so that it can be cited.
SOURCE_COLUMNS = ("title", "article_url", "published_utc", "sentiment")


def _vector_rejection_reason(dimension: int) -> Column:
    return (
        when(isnull("embedding"), "no_vector")
        .when(size("embedding") != dimension, "wrong_dimension")
        .when(~is_finite("embedding"), "not_finite")
        .when(~has_direction("embedding"), "zero_vector")
    )


def rejected_queries(
    queries: DataFrame, dimension: int = EMBEDDING_DIMENSION
) -> DataFrame:
    """Return queries that are invalid for text or vector search, with the rejection reasons."""
    text_error = when(null_to_empty(strip("query_text")) == "", "blank_text")
    validated = queries.select(
        "query_id",
        text_error.alias("text_fault"),
        _vector_rejection_reason(dimension).alias("vector_fault"),
    )
    return validated.dropna("all", subset=["text_fault", "vector_fault"])


def ticker_filter() -> Column:
    """Return the query's normalised ticker filter, or null if it is blank."""
    return empty_to_null(clean_symbol("ticker"))


def as_probes(queries: DataFrame, dimension: int) -> DataFrame:
    """Keep queries with a valid vector and convert them to the input schema of `nearest`."""
    return queries.filter(_vector_rejection_reason(dimension).isNull()).select(
        col("query_id").alias("probe_id"),
        col("embedding").alias("vector"),
        ticker_filter().alias("only_ticker"),
    )


def as_hits(matches: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Convert the output of `nearest` to the search result schema."""
    return matches.selectExpr(
        "probe_id AS query_id",
        "rank",
        "chunk_id",
        "ticker",
        "article_id",
        *carry,
        "similarity",
    )


def vector_topk(
    chunks: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    carry: Sequence[str] = (),
    decimals: int | None = None,
    dimension: int = EMBEDDING_DIMENSION,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Return the top `k` chunks per query by cosine similarity, passing through `carry` columns.

    The ticker filter is applied before the limit. Queries without a valid vector return no rows,
    and all-zero chunk vectors get a null `similarity` and rank last. If `encoder` is given, its
    unnormalised embeddings of the chunk texts are used instead of the stored vectors.
    """
    content_expr = "embedding" if encoder is None else "chunk_text AS text"
    candidates = chunks.selectExpr(
        "id AS chunk_id", "ticker", "article_id", *carry, content_expr
    )
    matches = nearest(
        as_probes(queries, dimension), candidates, k, dimension, decimals, encoder
    )
    return as_hits(matches, carry)


def text_topk(
    chunks: DataFrame,
    queries: DataFrame,
    encoder: Encoder,
    k: int = 5,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Search by embedding query and chunk texts with the same encoder, ignoring stored vectors.

    Similarities are rounded to six decimals, and texts that encode to a zero vector never match.
    Vectors are not normalised first, so cosine similarity is computed from exact word counts.
    """
    embedding = embed("query_text", encoder, unit_length=False)
    hits = vector_topk(
        chunks,
        materialize(non_blank_queries(queries).withColumn("embedding", embedding)),
        k,
        carry=carry,
        decimals=STORED_DECIMALS,
        dimension=encoder.dimension,
        encoder=encoder,
    )
    return hits.filter("similarity IS NOT NULL")


def other_model(chunks: DataFrame, encoder: Encoder) -> str | None:
    """Return a `model_name` in `chunks` that differs from the encoder's name, if there is one."""
    mismatch = (
        chunks.filter(col("model_name") != encoder.name).select("model_name").first()
    )
    return mismatch.model_name if mismatch else None


def embed_questions(
    queries: DataFrame, chunks: DataFrame, encoder: Encoder
) -> DataFrame:
    """Embed query texts for searching against the stored vectors of `chunks`.

    Raises ValueError if any chunk was embedded with another model, since vectors from different
    models are not comparable.
    """
    if (name := other_model(chunks, encoder)) is not None:
        raise ValueError(
            f"chunks of {name} cannot be searched with {encoder.name}; re-embed them"
        )
    return materialize(embed_queries(queries, encoder))


def enrich_hits(hits: DataFrame, articles: DataFrame, *columns: str) -> DataFrame:
    """Add the given article `columns` to each hit, with nulls if the article no longer exists.

    Articles are first filtered to the cited ones to avoid shuffling the full article table.
    """
    hits = materialize(hits)
    cited = semi_join_keys(
        articles.selectExpr("id AS article_id", *columns), hits.select("article_id")
    )
    return hits.join(cited, "article_id", "left").select(*hits.columns, *columns)


def grade_hits(
    hits: DataFrame,
    strong: float = STRONG_SIMILARITY,
    related: float = RELATED_SIMILARITY,
) -> DataFrame:
    """Round `similarity` to four decimals, then add a relevance `grade` and a text `snippet`."""
    score = col("similarity")
    grade = (
        when(score >= strong, "strong")
        .when(score >= related, "related")
        .otherwise("weak")
    )
    return hits.withColumn("similarity", round_decimal(score, 4)).withColumns(
        {"grade": grade, "snippet": substring("chunk_text", 1, SNIPPET_CHARS)}
    )


def research_briefs(
    queries: DataFrame,
    chunks: DataFrame,
    articles: DataFrame,
    metrics: DataFrame,
    signals: DataFrame,
    days: int = 30,
) -> DataFrame:
    """Return recent metrics, the strongest signal and citation URLs per single-ticker query."""
    hits = vector_topk(chunks, queries.filter(ticker_filter().isNotNull()))
    ranked_url = expr("IF(article_url != '', struct(rank, article_url), NULL)")
    urls_by_rank = sort_array(collect_list(ranked_url))["article_url"]
    sources = materialize(
        enrich_hits(hits, articles, "article_url")
        .groupBy("query_id", "ticker")
        .agg(
            min_by("similarity", "rank").alias("top_similarity"),
            array_distinct(urls_by_rank).alias("citations"),
        )
    )
    query_tickers = sources.select("ticker")
    prices = period_summary(
        latest_rows(semi_join_keys(metrics, query_tickers), days), "ticker"
    )
    strongest_signals = (
        signal_lists(semi_join_keys(signals, query_tickers).filter(is_notable()), 1)
        .filter("scope = 'ticker'")
        .selectExpr(
            "ticker",
            "article_id AS signal_article_id",
            "bar_date AS signal_date",
            "daily_return AS signal_return",
        )
    )
    ticker_summaries = prices.join(strongest_signals, "ticker", "full")
    briefs = salted_join(
        sources, ticker_summaries, ["ticker"], spread_by="query_id", how="left"
    )
    return briefs.select(
        "query_id",
        "ticker",
        "latest_close",
        "trend",
        "period_return",
        *strongest_signals.columns[1:],
        "top_similarity",
        "citations",
    )
