"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    expr,
    from_json,
    inline,
    least,
    lit,
    struct,
    to_json,
    xxhash64,
)

from tickerloom.scratch import materialize

# Keys with more rows than this are considered hot and are split across multiple tasks.
HOT_KEY_ROWS = 50_000

# No key outside the largest 10,000 can account for more than 0.01% of the rows.
MAX_HOT_KEYS = 10_000

# Maximum number of salts per key, which also caps the replication of its lookup rows.
MAX_SALTS = 10_000

MAX_LISTED_KEYS = 200
MAX_BROADCAST_KEYS = 500_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys to handle skew in `rows`.

    Rows with a hot key are distributed across tasks by the hash of `spread_by`, and only that key's
    lookup rows are replicated per salt. Without hot keys this is a plain join. Detecting them takes
    a pass over the key columns, so `rows` should be a scan or a checkpoint. `fan_out` estimates the
    lookup matches per row and lowers the hot key threshold by that factor.

    Adaptive query execution (AQE) cannot split these joins: it skips joins whose lookup side is
    already partitioned by the key, and it measures skew in input bytes, ignoring join fan-out.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    column_types = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).cast(column_types[key]) for key in keys))
    num_salts = ceil(F.count("*") * min(fan_out, HOT_KEY_ROWS) / HOT_KEY_ROWS)
    hot_keys_json = (
        rows.groupBy(key_hash.alias("_hot"))
        .agg(least(num_salts, lit(MAX_SALTS)).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_hot")
        .limit(MAX_HOT_KEYS)
        .agg(to_json(collect_list(struct("_hot", "_salts"))))
        .first()[0]
    )
    if hot_keys_json == "[]":
        return rows.join(lookup, list(keys), how)
    hot_keys = from_json(
        lit(hot_keys_json), "array<struct<_hot: bigint, _salts: bigint>>"
    )
    salt_counts = broadcast(
        rows.sparkSession.range(1, numPartitions=1).select(inline(hot_keys))
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined = df.join(salt_counts, key_hash == col("_hot"), "left")
        return joined.withColumn("_salt", expr(salt_sql)).drop("_hot", "_salts")

    salted_rows = add_salt(rows, f"pmod(xxhash64({spread_by}), coalesce(_salts, 1))")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has more than `HOT_KEY_ROWS` rows."""
    return not rows.groupBy(*keys).count().filter(col("count") > HOT_KEY_ROWS).isEmpty()


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys` on all of its columns.

    `keys` is counted first, so it should be a scan or a checkpoint. A small single-column key set
    becomes an `isin` filter, which Spark pushes down through windows and joins to the file scan.
    """
    count = keys.count()
    if count <= MAX_LISTED_KEYS and len(keys.columns) == 1:
        return rows.filter(
            col(*keys.columns).isin(keys.toArrow()[0].unique().to_pylist())
        )
    return _filter_by_keys(rows, keys, count, "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`. Eagerly counts `keys`."""
    return _filter_by_keys(rows, keys, keys.count(), "left_anti")


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, count: int, how: str
) -> DataFrame:
    """Semi- or anti-join `rows` to `keys`, broadcasting small key sets to avoid a shuffle."""
    if count <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    else:
        # After a checkpoint both sides are plain shuffles, so AQE can split skewed partitions.
        keys = materialize(keys.distinct())
    return rows.join(keys, keys.columns, how).select(*rows.columns)
