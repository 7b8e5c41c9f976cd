"""Ranking and running aggregates that stay parallel under heavy key skew."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tickerloom.operators.joins import has_hot_key
from tickerloom.scratch import materialize

Columns = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_per_key(rows: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Return the first row per key. Each task deduplicates its rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def top_n(rows: DataFrame, keys: Sequence[str], order: Columns, n: int) -> DataFrame:
    """Return the top `n` rows per key, or overall if `keys` is empty, with a 1-based `rank`.

    For `n` up to a threshold (1,000 by default), Spark limits each task to `n` rows per key before
    the shuffle. Above it, a window would send a whole group to one task, so `number_rows` is used.
    """
    n = max(n, 0)
    if n > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        ranked = number_rows(rows, keys, order, "rank").filter(col("rank") <= n)
        return ranked.withColumn("rank", col("rank").cast("int"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    if not keys:
        return rows.orderBy(*order).limit(n).withColumn("rank", rank)
    return rows.withColumn("rank", rank).filter(col("rank") <= n)


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Columns, name: str
) -> DataFrame:
    """Add a 1-based bigint row number within each key. Scales to groups of any size."""
    return with_running_aggregates(
        rows, keys, order, F.sum, {name: lit(1).cast("bigint")}
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Columns,
    aggregate: Callable[[str], Column],
    values: Mapping[str, Column],
    skew_check_rows: DataFrame | None = None,
) -> DataFrame:
    """Add a running aggregate per key for each of `values`, including the current row.

    `aggregate` must be able to merge its own partial results, as `sum`, `min` and `max` can, and
    `order` should be unique within a key. A plain window is used only if there are no hot keys.
    If given, `skew_check_rows` is used as a cheaper proxy for `rows` when counting group sizes.
    """
    if not keys or has_hot_key(
        rows if skew_check_rows is None else skew_check_rows, keys
    ):
        return _running_aggregates_by_range(rows, keys, order, aggregate, values)
    return rows.withColumns(dict(values)).withColumns(
        {name: aggregate(name).over(_cumulative_window(keys, order)) for name in values}
    )


def _cumulative_window(keys: Sequence[str], order: Columns) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _running_aggregates_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: Columns,
    aggregate: Callable[[str], Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Compute running aggregates over equal-sized range partitions to parallelise large groups.

    Each partition is seeded with an offset row holding the group's aggregate over the preceding
    partitions. Range boundaries are sampled, so the checkpoint keeps them consistent across both
    reads and any task retries.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumns(
            {**values, "_range": spark_partition_id(), "_is_row": lit(True)}
        )
    )
    group_keys = list(keys) or ["_is_row"]
    preceding_ranges = Window.partitionBy(*group_keys).orderBy("_range")
    preceding_ranges = preceding_ranges.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("_range", *group_keys)
        .agg(*(aggregate(name).alias(name) for name in values))
        .withColumns({name: aggregate(name).over(preceding_ranges) for name in values})
        .dropna("all", subset=list(values))
        .withColumn("_is_row", lit(False))
    )
    running_window = _cumulative_window(["_range", *keys], ["_is_row", *order])
    return (
        partitioned.unionByName(offsets, allowMissingColumns=True)
        .withColumns({name: aggregate(name).over(running_window) for name in values})
        .filter("_is_row")
        .drop("_range", "_is_row")
    )
