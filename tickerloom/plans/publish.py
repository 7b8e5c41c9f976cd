"""Publish refresh outputs to the persistent serving tables."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.functions.vectors import round_vector
from tickerloom.operators.constraints import enforce
from tickerloom.operators.features import changed_histories, with_features
from tickerloom.operators.merge import checksum, replace, with_audit_timestamp
from tickerloom.operators.signals import news_price_signals
from tickerloom.plans.indexing import update_vector_index
from tickerloom.plans.merging import rewrite_rows_by_key, merge_into, find_changed_rows
from tickerloom.plans.reporting import summary
from tickerloom.plans.together import run_concurrently
from tickerloom.schemas import (
    ARTICLES,
    CHUNKS,
    MARKET_TABLES,
    METRICS,
    PRICE_BARS,
    RUN_METRICS,
    RUN_TABLES,
    SIGNALS,
    TableSpec,
)
from tickerloom.scratch import materialize
from tickerloom.settings import MOVE_THRESHOLD
from tickerloom.sources.sql_export import export_load_statements
from tickerloom.sources.store import CommitMetadata, Store


def read_run_outputs(run_store: Store) -> dict[str, DataFrame]:
    """Read the five output tables of a refresh, keyed by table name."""
    missing = [spec.name for spec in RUN_TABLES if not run_store.table(spec).exists()]
    if missing:
        raise FileNotFoundError(
            f"{run_store.root} holds no finished refresh; it lacks {missing}"
        )
    return {spec.name: run_store.table(spec).read() for spec in RUN_TABLES}


def with_full_history(
    serving_store: Store,
    outputs: Mapping[str, DataFrame],
    move_threshold: float = MOVE_THRESHOLD,
) -> dict[str, DataFrame]:
    """Return the outputs with metrics and signals recomputed over the full price history.

    A refresh only reads its lookback window, so its first rows have warm-up values and its running
    highs drift. Publishing them as is would overwrite more accurate values from earlier runs.
    """
    incoming_bars = outputs[PRICE_BARS.name]
    existing_bars = serving_store.table(PRICE_BARS).read().drop(PRICE_BARS.stamp)
    bars = replace(existing_bars, incoming_bars.select(*PRICE_BARS.key), incoming_bars)
    affected = with_features(changed_histories(bars, incoming_bars), col("is_affected"))
    metrics = materialize(affected.select(*RUN_METRICS.columns))
    signals = materialize(
        news_price_signals(outputs[ARTICLES.name], metrics, move_threshold)
    )
    return {**outputs, METRICS.name: metrics, SIGNALS.name: signals}


def to_serving_rows(output: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    """Convert a refresh output to the serving schema, with `now` as the audit timestamp."""
    if spec.name == CHUNKS.name:
        vector = round_vector("embedding").cast(CHUNKS.columns["embedding"])
        output = output.withColumnRenamed("chunk_id", "id").withColumn(
            "embedding", vector
        )
    return with_audit_timestamp(output, spec, now)


def _validate_and_count(output: DataFrame, spec: TableSpec, now: datetime) -> int:
    """Enforce the table's constraints and return the row count. Neither depends on rounding."""
    return enforce(
        with_audit_timestamp(output.withColumnRenamed("chunk_id", "id"), spec, now),
        spec,
    )


def publish_rows(
    store: Store,
    spec: TableSpec,
    rows: DataFrame,
    metadata: CommitMetadata | None = None,
) -> DataFrame:
    """Upsert rows into a serving table. For chunks, also update the vector index if one exists."""
    merged = merge_into(store.table(spec), rows, metadata)
    if spec.name == CHUNKS.name:
        update_vector_index(store, rows.select("id"))
    return merged


def replace_chunks(store: Store, doomed: DataFrame, chunks: DataFrame) -> DataFrame:
    """Delete the chunks whose `id` is in `doomed`, and upsert `chunks` by `id`.

    Also updates the store's vector index. Both inputs are evaluated multiple times.
    """
    ids = doomed.select("id").union(chunks.select("id"))
    replaced = rewrite_rows_by_key(
        store.table(CHUNKS), ids, lambda existing: replace(existing, ids, chunks)
    )
    update_vector_index(store, ids)
    return replaced


def publish_table(
    store: Store,
    spec: TableSpec,
    output: DataFrame,
    now: datetime,
    skip_unchanged: bool = False,
) -> DataFrame:
    """Validate one refresh output and upsert it into its serving table; see `publish_refresh`."""
    table = store.table(spec)
    size = _validate_and_count(output, spec, now)
    rows = to_serving_rows(output, spec, now)
    if skip_unchanged:
        rows = find_changed_rows(table, rows)
        size = rows.count()
    if not size and table.exists():
        return table.read()
    return publish_rows(store, spec, rows)


def publish_refresh(
    serving_store: Store,
    outputs: Mapping[str, DataFrame],
    now: datetime,
    skip_unchanged: bool = False,
) -> DataFrame:
    """Upsert all five outputs and return inserted, updated and untouched row counts per table.

    Nothing is written unless every output passes validation. The job is idempotent: a rerun with
    the same rows and `now` skips completed tables and reports the same counts. Published chunks
    are added to the store's vector index if one exists.

    With `skip_unchanged`, an incoming row that matches the stored row counts as untouched and
    triggers no file rewrite. It keeps its audit timestamp, which then records its last change.
    """
    spark = serving_store.spark
    row_counts = run_concurrently(
        spark,
        [partial(_validate_and_count, outputs[s.name], s, now) for s in MARKET_TABLES],
    )
    merge_steps = [
        partial(
            _publish_once,
            serving_store,
            spec,
            outputs[spec.name],
            size,
            now,
            skip_unchanged,
        )
        for spec, size in zip(MARKET_TABLES, row_counts)
    ]
    merge_stats = run_concurrently(spark, merge_steps)
    # A previous attempt may have failed after writing the chunks but before updating the index.
    update_vector_index(serving_store)
    counts_ddl = "inserted bigint, updated bigint, untouched bigint, row_count bigint"
    return summary(spark, merge_stats, f"table_name string, {counts_ddl}")


def _publish_once(
    store: Store,
    spec: TableSpec,
    output: DataFrame,
    size: int,
    now: datetime,
    skip_unchanged: bool,
) -> tuple:
    table = store.table(spec)
    idempotency_key = [
        now.isoformat(),
        output.agg(checksum(*output.columns)).first()[0],
    ]
    publication = table.notes().get("publication", {})
    if publication.get("run") != idempotency_key:
        rows = to_serving_rows(output, spec, now)
        if skip_unchanged:
            rows = find_changed_rows(table, rows)
            size = rows.count()
        publication = {
            "run": idempotency_key,
            "before": table.read().count(),
            "changed": size,
        }
        if size or not table.exists():
            publish_rows(store, spec, rows, {"publication": publication})
    # Keys are unique and nothing is deleted, so all merge statistics follow from three row counts.
    count_after = table.read().count()
    inserted = count_after - publication["before"]
    updated = publication["changed"] - inserted
    return spec.name, inserted, updated, publication["before"] - updated, count_after


def export_load_script(run_store: Store, output_dir: str) -> DataFrame:
    """Export the five refresh tables as SQL upserts, one subdirectory each, and return counts."""
    outputs = read_run_outputs(run_store)

    def export_table(spec: TableSpec) -> tuple:
        rows = outputs[spec.name].withColumnRenamed("chunk_id", "id")
        return (
            spec.name,
            ", ".join(spec.key),
            *export_load_statements(rows, spec, output_dir),
        )

    rows = run_concurrently(
        run_store.spark, [partial(export_table, spec) for spec in MARKET_TABLES]
    )
    schema = "table_name string, conflict_key string, row_count bigint, statement_count bigint"
    return summary(run_store.spark, rows, schema)
