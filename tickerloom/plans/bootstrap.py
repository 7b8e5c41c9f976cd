"""Initialize a store and backfill its derived tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tickerloom.operators.audits import union_by_name
from tickerloom.operators.constraints import enforce
from tickerloom.operators.features import with_features
from tickerloom.operators.signals import with_same_day_move
from tickerloom.plans.together import run_concurrently
from tickerloom.schemas import (
    ARTICLES,
    METRICS,
    PRICE_BARS,
    SERVING_TABLES,
    SIGNALS,
    TableSpec,
)
from tickerloom.sources.store import Store


def ensure_tables(store: Store, existing_rows: Mapping[str, DataFrame]) -> None:
    """Create any missing serving tables, seeding them from `existing_rows` where provided.

    Rows are validated against the table's constraints before commit. Existing tables are left
    unchanged, so setup is idempotent and safe to rerun after a partial failure.
    """

    def ensure_table(spec: TableSpec) -> None:
        table = store.table(spec)
        if spec.name in existing_rows and not table.exists():
            table.overwrite(existing_rows[spec.name], check=partial(enforce, spec=spec))
        else:
            table.register()

    run_concurrently(
        store.spark, [partial(ensure_table, spec) for spec in SERVING_TABLES]
    )


def _catalog_tables(store: Store) -> dict[str, DataFrame]:
    catalog_rows = store.spark.sql(f"SHOW TABLES IN {store.namespace}").collect()
    names = [row.tableName for row in catalog_rows if not row.isTemporary]
    return {name: store.spark.table(f"{store.namespace}.{name}") for name in names}


def list_tables(store: Store) -> DataFrame:
    """Return row and column counts for the namespace's tables, or the serving tables if unset."""
    if store.namespace:
        tables = _catalog_tables(store)
    else:
        tables = {spec.name: store.table(spec).read() for spec in SERVING_TABLES}
    return union_by_name(
        df.agg(
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )
        for name, df in tables.items()
    )


def metrics_history(bars: DataFrame) -> DataFrame:
    """Build the metrics table from stored bars, reusing each bar's audit timestamp."""
    metrics = with_features(bars).withColumnRenamed(PRICE_BARS.stamp, METRICS.stamp)
    return metrics.select(*METRICS.columns)


def signals_history(articles: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build the signals table from stored articles, reusing each article's audit timestamp."""
    signals = with_same_day_move(articles, metrics).withColumnRenamed(
        ARTICLES.stamp, SIGNALS.stamp
    )
    return signals.select(*SIGNALS.columns)


def backfill(store: Store) -> None:
    """Recompute metrics and signals over the full stored history and overwrite both tables."""
    metrics = store.table(METRICS).overwrite(
        metrics_history(store.table(PRICE_BARS).read())
    )
    store.table(SIGNALS).overwrite(
        signals_history(store.table(ARTICLES).read(), metrics)
    )
