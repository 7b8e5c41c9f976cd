"""Streaming jobs that process news responses."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.encoders import Encoder
from tickerloom.operators.ingest import with_publication_date, dedupe_news, ingest_news
from tickerloom.operators.joins import anti_join_keys, semi_join_keys
from tickerloom.operators.merge import replace
from tickerloom.operators.passages import chunk_articles, cut_articles, embed_chunks
from tickerloom.plans.merging import KeyProbe, rewrite_rows_by_key
from tickerloom.plans.publish import replace_chunks, to_serving_rows
from tickerloom.plans.reporting import CUT_ARTICLES, log_cut_articles
from tickerloom.schemas import (
    ARTICLES,
    CHUNKS,
    TableConstraints,
    TableSpec,
    partition_by_hash,
    partition_by_month,
)
from tickerloom.scratch import materialize
from tickerloom.settings import Chunking
from tickerloom.sources.inputs import repartition_small_scan
from tickerloom.sources.responses import extract_article_records, filter_valid_records
from tickerloom.sources.store import Store, Table
from tickerloom.streaming.runner import start

# Stored articles track two deliveries: the first, which inserted the row, and the latest, which
# set its updatable columns. Both are sort keys where the smaller value takes precedence.
_DELIVERY_ORDER_SCHEMA = (
    "struct<micros: bigint, ticker: string, response_id: bigint, position: int>"
)
DELIVERED_ARTICLES = ARTICLES.with_columns(
    inserted_by=_DELIVERY_ORDER_SCHEMA, updated_by=_DELIVERY_ORDER_SCHEMA
)

NEWS_COUNTS = TableSpec(
    "news_counts",
    {
        "ticker": "string",
        "bar_date": "date",
        "articles": "bigint",
        "deliveries": "bigint",
        "first_fetched_at": "timestamp",
    },
    TableConstraints(key=("ticker", "bar_date")),
    partitioning=partition_by_month("bar_date"),
    sort_by=("ticker", "bar_date"),
)

# Facts already counted, used for deduplication. Each identifies an article or a delivery.
_FACT_COLUMNS = {
    "ticker": "string",
    "bar_date": "date",
    "is_article": "boolean",
    "fact": "string",
}
COUNTED_FACTS = TableSpec(
    "news_counts_facts",
    _FACT_COLUMNS,
    TableConstraints(key=tuple(_FACT_COLUMNS)),
    partitioning=partition_by_month("bar_date"),
    sort_by=("ticker", "bar_date"),
)


def build_latest_deliveries_spec(job: str, **columns: str) -> TableSpec:
    """Build a job's state table spec: the latest delivery per article, with extra `columns`."""
    delivery_columns = {
        "fetched_at": "timestamp",
        "response_id": "bigint",
        "position": "int",
    }
    return TableSpec(
        f"{job}_articles",
        {"id": "string", "ticker": "string", **delivery_columns, **columns},
        TableConstraints(key=("id",)),
        partitioning=partition_by_hash("id"),
        mostly_inserts=True,
    )


def read_deliveries_by_id(table: Table, ids_df: DataFrame) -> DataFrame:
    """Read the stored deliveries for the given ids, scanning only the buckets that contain them."""
    if not table.exists():
        return table.read()
    return materialize(
        semi_join_keys(table.read_around(KeyProbe(table, ids_df).stored), ids_df)
    )


def upsert_latest_deliveries(table: Table, deliveries_df: DataFrame) -> DataFrame:
    """Upsert a batch, keeping the latest delivery per article regardless of arrival order."""
    return _merge_versions(table, deliveries_df, dedupe_news)


def _merge_versions(
    table: Table, versions: DataFrame, dedupe: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge new versions with matching stored rows, using `dedupe` to produce one row per id."""
    ids_df = versions.select("id")
    return rewrite_rows_by_key(
        table, ids_df, lambda df: dedupe(df.unionByName(versions))
    )


def _combine_first_and_last_versions(versions: DataFrame) -> DataFrame:
    """Return one row per id, with updatable columns from its last version and others from its first.

    Rows not written by a delivery have null sort keys and always rank as the oldest version.
    """
    mutable_cols = [*ARTICLES.updatable, ARTICLES.stamp, "updated_by"]
    immutable_cols = [
        name for name in DELIVERED_ARTICLES.columns if name not in ("id", *mutable_cols)
    ]
    merged_df = versions.groupBy("id").agg(
        min_by(struct(*immutable_cols), struct("inserted_by")).alias("first"),
        min_by(struct(*mutable_cols), struct(isnull("updated_by"), "updated_by")).alias(
            "last"
        ),
    )
    return merged_df.select("id", "first.*", "last.*")


def stream_news_upsert(
    store: Store, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert articles from a stream. Later deliveries update title, description and sentiment."""
    # Bitwise NOT reverses the sort order of integers.
    oldest_first = "struct(unix_micros(fetched_at), ticker, response_id, position)"
    newest_first = "struct(~unix_micros(fetched_at), ticker, ~response_id, ~position)"

    def process_batch(batch_df: DataFrame) -> None:
        deliveries_df = filter_valid_records(
            extract_article_records(repartition_small_scan(batch_df))
        ).withColumns(
            {
                ARTICLES.stamp: col("fetched_at"),
                "inserted_by": expr(oldest_first).cast(_DELIVERY_ORDER_SCHEMA),
                "updated_by": expr(newest_first).cast(_DELIVERY_ORDER_SCHEMA),
            }
        )
        updates_df = materialize(_combine_first_and_last_versions(deliveries_df))
        _merge_versions(
            store.table(DELIVERED_ARTICLES),
            updates_df,
            _combine_first_and_last_versions,
        )

    return start("articles", responses, store, process_batch, interval)


def stream_search_index(
    store: Store,
    responses: DataFrame,
    chunking: Chunking,
    encoder: Encoder,
    interval: str | None = None,
) -> StreamingQuery:
    """Chunk and embed articles as they arrive, skipping those redelivered without changes."""
    spec = build_latest_deliveries_spec("search_index", source_text="string")

    def process_batch(batch_df: DataFrame) -> None:
        state_table = store.table(spec)
        deliveries_df = materialize(
            ingest_news(repartition_small_scan(batch_df)).select(*spec.columns)
        )
        changed_df = deliveries_df
        if state_table.exists():
            existing_df = read_deliveries_by_id(state_table, deliveries_df.select("id"))
            latest_df = dedupe_news(existing_df.unionByName(deliveries_df))
            changed_df = materialize(
                latest_df.join(
                    existing_df, ["id", "ticker", "source_text"], "left_anti"
                )
            )
        embedded_df = embed_chunks(chunk_articles(changed_df, chunking), encoder)
        chunks_df = materialize(to_serving_rows(embedded_df, CHUNKS, datetime.now(UTC)))
        article_ids_df = changed_df.selectExpr("id AS article_id")
        # Commit chunks first, so a failure between commits reprocesses the same articles on retry.
        replace_chunks(
            store, _find_chunk_ids(store.table(CHUNKS), article_ids_df), chunks_df
        )
        if chunking.max_chunks is not None:
            truncated_df = cut_articles(changed_df, chunking)
            store.table(CUT_ARTICLES).revise(
                article_ids_df, lambda df: replace(df, article_ids_df, truncated_df)
            )
            log_cut_articles(truncated_df)
        upsert_latest_deliveries(state_table, deliveries_df)

    return start("search_index", responses, store, process_batch, interval)


def _find_chunk_ids(chunks_table: Table, article_ids_df: DataFrame) -> DataFrame:
    """Return the given articles' chunk ids, scanning only buckets that hold their first chunks."""
    first_chunks_df = KeyProbe(
        chunks_table, article_ids_df.selectExpr("concat(article_id, ':0') AS id")
    ).stored
    return materialize(
        semi_join_keys(
            chunks_table.read_around(first_chunks_df), article_ids_df
        ).select("id")
    )


def stream_news_counts(
    store: Store,
    responses: DataFrame,
    memory: str = "3 days",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain exact counts of deliveries and distinct articles per ticker and publication date.

    Each delivery yields two facts: one for the delivery and one for its article. Spark's state
    store deduplicates a fact for at least the watermark delay (`memory`) after it arrives, and
    evicts it after twice that delay. Remaining facts are anti-joined against a table of all counted
    facts, so even duplicates that arrive weeks late count only once. The watermark uses arrival
    time, so no rows are dropped as late data.
    """
    deliveries_df = with_publication_date(
        filter_valid_records(extract_article_records(responses))
    ).filter("bar_date IS NOT NULL")
    facts_df = deliveries_df.selectExpr(
        "ticker",
        "bar_date",
        "fetched_at",
        "current_timestamp() AS arrived_at",
        "stack(2, true, id, false, concat(response_id, ':', position)) AS (is_article, fact)",
    )
    deduped_df = facts_df.withWatermark(
        "arrived_at", memory
    ).dropDuplicatesWithinWatermark(list(_FACT_COLUMNS))

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = materialize(batch_df)
        facts_table = store.table(COUNTED_FACTS)
        if incoming_df.isEmpty():
            return
        probe = KeyProbe(facts_table, incoming_df)
        new_facts_df = anti_join_keys(incoming_df, probe.stored)
        if not new_facts_df.isEmpty():
            _increment_counts(
                store.table(NEWS_COUNTS), new_facts_df, facts_table.version
            )
            facts_table.append(new_facts_df)
            probe.remember()

    return start(COUNTED_FACTS.name, deduped_df, store, process_batch, interval)


def _increment_counts(
    counts_table: Table, facts_df: DataFrame, facts_version: int
) -> None:
    """Add new facts to the counts once per `facts_version`, so retries are idempotent."""
    progress = {"facts_version": facts_version}
    key_cols = NEWS_COUNTS.key
    if counts_table.notes() == progress:
        return

    def sum_counts(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("articles", "deliveries"))
        return df.groupBy(*key_cols).agg(
            *sums, F.min("first_fetched_at").alias("first_fetched_at")
        )

    indicators_df = facts_df.selectExpr(
        *key_cols, "int(is_article)", "int(NOT is_article)", "fetched_at"
    )
    increments_df = materialize(sum_counts(indicators_df.toDF(*NEWS_COUNTS.columns)))
    if facts_version == 0:
        counts_table.overwrite(increments_df, progress)
    else:
        rewrite_rows_by_key(
            counts_table,
            increments_df.select(*key_cols),
            lambda df: sum_counts(df.union(increments_df)),
            progress,
        )
