"""Sharding by proportional stratified interleaving, preserving the source mixture in each shard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lit, row_number, struct

from tickerloom.llm.prefix_sums import random_fraction, range_offsets, with_prefix_sum
from tickerloom.llm.rows import DOCUMENT_KEY, select_with_passthrough, restore_columns
from tickerloom.scratch import stage

_IDENTITY = [*DOCUMENT_KEY, "stratum"]


def interleave_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each document a `shard` and a `slot` within it, both numbered consecutively from 0.

    Rows in each `source` are randomly ordered using `seed`, and the row with rank r out of n gets
    the fractional rank (r + u) / n. The offset u in [0, 1) is drawn per source, so that small
    sources do not cluster at the same rank. Sorting by fractional rank, with the id hash as a
    tiebreaker, spreads each source evenly. The result is split into shards whose row counts differ
    by at most one.

    Only keys are ranked; the full documents are shuffled once. A null source is its own stratum,
    and null or empty texts are treated like any other. Duplicate rows, such as the epochs of a mix,
    are numbered and randomized independently. With fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError(f"shards must be at least 1, not {n_shards}")
    rows = select_with_passthrough(docs, stratum=struct("source"))
    occurrence = row_number().over(Window.partitionBy(*_IDENTITY).orderBy("id_hash"))
    keys = stage(rows.select(*_IDENTITY, occurrence.alias("repeat")))

    randomized = keys.withColumn(
        "fraction", random_fraction(seed, *DOCUMENT_KEY, "repeat")
    )
    source_ranks = _rank(randomized.withColumn("group", col("stratum")))
    fractional_rank = (col("before") + random_fraction(seed, "stratum")) / col("total")
    interleaved = stage(
        source_ranks.select(*keys.columns, fractional_rank.alias("fraction"))
    )
    positions = (
        _rank(interleaved.withColumn("group", lit(0)))
        .withColumn("shard", expr(f"before * {n_shards} DIV total"))
        .withColumn(
            "slot", expr(f"before - (shard * total + {n_shards - 1}) DIV {n_shards}")
        )
        .selectExpr(*_IDENTITY, "struct(int(shard) AS shard, slot) AS place")
    )
    assigned = _assign_positions(rows, positions)
    return restore_columns(
        assigned, docs, shard=col("place.shard"), slot=col("place.slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a new `shard=<n>` partition directory, sorted by slot across files."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _rank(rows: DataFrame) -> DataFrame:
    unit_counts = rows.withColumn("amount", lit(1))
    return with_prefix_sum(
        unit_counts, range_offsets(unit_counts), *_IDENTITY, "repeat"
    )


def _assign_positions(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Match each key's n-th row to its n-th position, avoiding join fan-out on duplicate keys."""
    combined = rows.unionByName(positions, allowMissingColumns=True).repartition(
        *_IDENTITY
    )
    occurrence = row_number().over(
        Window.partitionBy(*_IDENTITY, "is_row").orderBy("place")
    )
    pairing_window = Window.partitionBy(*_IDENTITY).orderBy("turn", "is_row")
    return (
        combined.withColumn("is_row", col("place").isNull())
        .withColumn("turn", occurrence)
        .withColumn("place", lag("place").over(pairing_window))
        .filter("is_row")
    )
