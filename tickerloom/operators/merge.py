"""Keyed upserts and deletes, expressed as DataFrame transformations."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, transform, xxhash64

from tickerloom.functions.times import instant
from tickerloom.operators.joins import MAX_BROADCAST_KEYS, anti_join_keys
from tickerloom.operators.ranking import first_per_key
from tickerloom.schemas import TableSpec


def with_audit_timestamp(rows: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    """Set the audit timestamp to `now` and select the table's columns."""
    return rows.withColumn(spec.stamp, instant(now)).select(*spec.columns)


def checksum(*columns: str) -> Column:
    """Return an aggregate checksum for detecting changed batches, independent of row order."""
    return F.sum(xxhash64(*columns).cast("decimal(38)")).cast("string")


def upsert(stored: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Insert rows with new keys; update the updatable columns and audit timestamp of matched rows.

    The operation is idempotent: nulls overwrite like any other value and no rows are deleted.
    `changes` must have the table's columns and one row per key.
    """
    update_columns = {*spec.updatable, spec.stamp}

    def build_merge_expr(name: str) -> str:
        if name in spec.key:
            return name
        use_new_value = (
            "new._present" if name in update_columns else "old._present IS NULL"
        )
        return f"IF({use_new_value}, new.{name}, old.{name}) AS {name}"

    old = stored.withColumn("_present", lit(True)).alias("old")
    new = changes.withColumn("_present", lit(True)).alias("new")
    return old.join(new, spec.key, "full").selectExpr(
        *map(build_merge_expr, spec.columns)
    )


def drop_unchanged(stored: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop changes whose `upsert` would only update the audit timestamp. Comparison is null-safe.

    Values are compared by a 128-bit fingerprint to avoid shuffling stored text or vectors.
    """
    fingerprint = _fingerprint(spec)
    old = stored.withColumns(fingerprint).select(*spec.key, *fingerprint).alias("old")
    new = changes.withColumns(fingerprint).alias("new")
    join_conditions = [
        col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in old.columns
    ]
    return new.join(old, join_conditions, "left_anti").drop(*fingerprint)


def _fingerprint(spec: TableSpec) -> dict[str, Column]:
    """Return two hashes of the updatable columns, with null flags since `xxhash64` skips nulls."""
    hash_inputs = []
    for name in spec.updatable:
        hash_inputs += [isnull(name), col(name).cast(spec.columns[name])]
        if spec.columns[name].startswith("array"):
            hash_inputs.append(transform(name, lambda element: element.isNull()))
    return {f"_hash_{seed}": xxhash64(lit(seed), *hash_inputs) for seed in range(2)}


def change_matching(
    stored: DataFrame, keys: DataFrame, change: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `change` to the rows matching `keys` without shuffling the other rows.

    Triggers a count of `keys`. If there are too many to broadcast, `change` receives all rows, so
    it must leave unmatched rows as they are.
    """
    if keys.count() > MAX_BROADCAST_KEYS:
        return change(stored)
    matched, unmatched = (
        stored.join(broadcast(keys), keys.columns, how)
        for how in ("left_semi", "left_anti")
    )
    return change(matched).unionByName(unmatched)


def replace(stored: DataFrame, doomed: DataFrame, rows: DataFrame) -> DataFrame:
    """Delete the rows matching the keys in `doomed`, then append `rows`."""
    return anti_join_keys(stored, doomed).unionByName(rows.select(*stored.columns))


def deletion_results(
    stored: DataFrame, requests: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Flag each deletion request with `hit`, true only for the earliest request for a stored key.

    Hits are joined back on `request_id` to avoid skew from frequently requested keys.
    """
    distinct_requests = requests.select("request_id", "requested_at", *key).distinct()
    first_requests = first_per_key(
        distinct_requests, key, ["requested_at", "request_id"]
    )
    hits = first_requests.join(stored, list(key), "left_semi").selectExpr(
        "request_id", "true AS hit"
    )
    results = distinct_requests.join(hits, "request_id", "left")
    return results.selectExpr("request_id", *key, "hit IS NOT NULL AS hit")
