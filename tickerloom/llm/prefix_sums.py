"""Distributed prefix sums over a sort key that is uniformly distributed in [0, 1).

A uniform key can be range-partitioned without sampling, since equal-width ranges hold roughly equal
shares of every group. One task sorts and sums each range, offset by the sum of the preceding
ranges. Large groups are therefore spread across the cluster, retried tasks see the same ranges, and
the result does not depend on the number of ranges.

Rows must have a non-null `group`, a `fraction` in [0, 1) and an `amount`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, shiftrightunsigned, xxhash64

from tickerloom.scratch import stage

# Ranges are hash-partitioned across tasks; using several per task reduces skew.
RANGES_PER_TASK = 4


def random_fraction(seed: int, *columns: str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing the seed and columns."""
    bits = xxhash64(lit(seed).cast("bigint"), *columns)
    return shiftrightunsigned(bits, 12) / float(2**52)


def range_offsets(rows: DataFrame) -> DataFrame:
    """Compute the `offset` (sum of earlier ranges) and group `total` per `group` and `range`."""
    group_window = Window.partitionBy("group")
    range_sums = (
        _with_range(rows).groupBy("group", "range").agg(F.sum("amount").alias("amount"))
    )
    return stage(
        range_sums.select(
            "group",
            "range",
            (F.sum("amount").over(group_window.orderBy("range")) - col("amount")).alias(
                "offset"
            ),
            F.sum("amount").over(group_window).alias("total"),
        )
    )


def with_prefix_sum(
    rows: DataFrame, offsets: DataFrame, *tie_breakers: str
) -> DataFrame:
    """Add `before`, the group's exclusive prefix sum of `amount`, and extra `offsets` columns."""
    running_window = (
        Window.partitionBy("group", "range")
        .orderBy("fraction", *tie_breakers)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _with_range(rows)
        .join(offsets, ["group", "range"])
        .withColumn(
            "before",
            col("offset") + F.sum("amount").over(running_window) - col("amount"),
        )
        .drop("range", "offset")
    )


def _with_range(rows: DataFrame) -> DataFrame:
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(
        "range", floor(col("fraction") * (n_partitions * RANGES_PER_TASK))
    )
