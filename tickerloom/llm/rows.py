"""Helpers for passing document columns through an operator and appending its result columns."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickerloom.session import session_setting

# Identifies a document even if its id is null or not unique. Only duplicate rows share a key.
DOCUMENT_KEY = ["id_hash", "text_hash"]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def key_columns() -> dict[str, Column]:
    """Return the expressions for the `DOCUMENT_KEY` columns, which are never null."""
    return {"id_hash": xxhash64("doc_id"), "text_hash": xxhash64("text")}


def select_with_key(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select only the document key and the given columns."""
    return docs.select(
        *(expr.alias(name) for name, expr in (key_columns() | columns).items())
    )


def select_with_passthrough(docs: DataFrame, **columns: Column) -> DataFrame:
    """Like `select_with_key`, but also keep the input columns under collision-free aliases."""
    columns = key_columns() | columns
    aliased = (expr.alias(f"_{name}") for name, expr in columns.items())
    return docs.select("*", *aliased).toDF(*_passthrough_names(docs), *columns)


def restore_columns(rows: DataFrame, docs: DataFrame, **results: Column) -> DataFrame:
    """Restore the passthrough columns of `docs` and append `results`, replacing same-named ones."""
    name_pairs = zip(_passthrough_names(docs), docs.columns)
    passthrough = {
        alias: name for alias, name in name_pairs if name.lower() not in results
    }
    # Rename in a second step: inside a lambda, an alias would shadow an intermediate column with
    # the same name.
    computed = rows.select(
        *passthrough, *(expr.alias(f"_{name}") for name, expr in results.items())
    )
    return computed.toDF(*passthrough.values(), *results)


def _passthrough_names(docs: DataFrame) -> list[str]:
    return [f"_carried_{index}" for index in range(len(docs.columns))]


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (`start`, `end`) rows into sorted `spans` per document key."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    return (
        spans.withColumn("opening", merged_start)
        .select(*DOCUMENT_KEY, F.max("opening").over(doc_window).alias("start"), "end")
        .groupBy(*DOCUMENT_KEY, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def total_length(spans: Column) -> Column:
    """Sum the lengths of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, s: acc + s["end"] - s["start"]
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files when each job ends, without waiting for garbage collection."""
    return session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")
