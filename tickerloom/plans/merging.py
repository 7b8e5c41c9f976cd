"""Merge into stored tables without rewriting partitions for inserts.

In a hash-partitioned table, a few dozen new keys touch every bucket, so a `mostly_inserts` table
maintains a sidecar Bloom filter of its keys. Each batch is probed against the filter, and the few
candidate keys are looked up in the key columns of their buckets. A single commit then appends the
new keys and rewrites only the buckets of existing keys.

Providers redeliver most rows unchanged. `find_changed_rows` drops those from a batch, so a bucket
is rewritten only when one of its rows has changed.
"""

import posixpath
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.operators import bloom
from tickerloom.operators.joins import (
    MAX_BROADCAST_KEYS,
    anti_join_keys,
    semi_join_keys,
)
from tickerloom.operators.merge import change_matching, drop_unchanged, upsert
from tickerloom.schemas import TableSpec, partition_by_hash
from tickerloom.scratch import materialize, stage
from tickerloom.sources.store import CommitMetadata, Store, Table

# Rebuild a Bloom filter once appended keys exceed this fraction of its original key count.
MAX_APPENDED_SHARE = 0.25


def key_filter_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the sidecar table that stores the Bloom filter of a table's keys."""
    columns = dict.fromkeys(["block", *bloom.WORDS], "bigint")
    name = f"{spec.name}_key_filter"
    return TableSpec(
        name, columns, partitioning=partition_by_hash("block"), sort_by=("block",)
    )


def merge_into(
    table: Table, changes: DataFrame, notes: CommitMetadata | None = None
) -> DataFrame:
    """Upsert rows according to the table's spec, rewriting partitions only where necessary."""
    merge = partial(upsert, changes=changes, spec=table.spec)
    return rewrite_rows_by_key(table, changes.select(*table.spec.key), merge, notes)


def insert_absent(table: Table, rows: DataFrame) -> DataFrame:
    """Append rows with new keys, leaving existing rows unchanged. Expects one row per key."""
    probe = KeyProbe(table, rows)
    result = table.append(anti_join_keys(rows, probe.stored))
    probe.remember()
    return result


def find_changed_rows(table: Table, changes: DataFrame) -> DataFrame:
    """Return the rows that are new or differ from the stored row in an updatable column.

    Values are read only from partitions that contain one of the keys. If the keys can be
    broadcast, only the stored rows with those keys are compared.
    """
    keys = changes.select(*table.spec.key)
    if table.spec.mostly_inserts and table.exists():
        keys = KeyProbe(table, keys).stored
    existing_rows = table.read_around(keys)
    if keys.count() <= MAX_BROADCAST_KEYS:
        existing_rows = semi_join_keys(existing_rows, keys)
    return stage(drop_unchanged(existing_rows, changes, table.spec))


def rewrite_rows_by_key(
    table: Table,
    keys: DataFrame,
    change: Callable[[DataFrame], DataFrame],
    notes: CommitMetadata | None = None,
) -> DataFrame:
    """Replace the stored rows matching `keys` with the result of applying `change` to them.

    `change` may drop or add rows, but every row it returns must have one of the keys. For very
    large batches it also receives other rows from the same partitions, which it must pass through.
    """
    if not (table.spec.mostly_inserts and table.exists()):
        return table.revise(
            keys, lambda stored: change_matching(stored, keys, change), notes
        )
    probe = KeyProbe(table, keys)
    if probe.stored.isEmpty():
        result = table.append(change(table.read().limit(0)), notes)
    else:
        rewrite = partial(change_matching, keys=probe.stored, change=change)
        result = table.revise(probe.stored, rewrite, notes)
    probe.remember()
    return result


class KeyProbe:
    """Look up a batch of keys in a table. `stored` holds the matches, with no false positives.

    The Bloom filter records the table version it covers. It automatically catches up with writes
    that bypassed it, such as a bulk load or a merge that failed before calling `remember`.
    """

    def __init__(self, table: Table, keys: DataFrame) -> None:
        spec = table.spec
        self._table = table
        self._filter = _sibling_table(keys.sparkSession, table, key_filter_spec(spec))
        key_columns = (col(name).cast(spec.columns[name]) for name in spec.key)
        self._keys = materialize(keys.select(*key_columns))
        self._count = self._keys.count()
        candidates = self._keys
        if table.exists():
            self._catch_up()
            num_blocks = self._filter.notes()["blocks"]
            filter_rows = self._filter.read_around(
                self._keys.select(bloom.block_index(self._keys, num_blocks))
            )
            candidates = materialize(
                bloom.probe_bloom_filter(
                    self._keys, self._count, filter_rows, num_blocks
                )
            )
        existing_keys = table.read_around(candidates).select(*spec.key)
        self.stored = materialize(semi_join_keys(existing_keys, candidates))

    def remember(self) -> None:
        """Add the keys to the Bloom filter. Call after a single write that added no other keys."""
        if self._filter.notes().get("covers") == self._table.version - 1:
            self._add(self._keys, self._count)

    def _catch_up(self) -> None:
        covered_version = self._filter.notes().get("covers", 0)
        if not 0 < covered_version <= self._table.version:
            self._rebuild()
        elif covered_version < self._table.version:
            keys = self._table.read_since(covered_version).select(*self._table.spec.key)
            self._add(keys, keys.count())

    def _add(self, keys: DataFrame, count: int) -> None:
        metadata = self._filter.notes()
        progress = {
            "covers": self._table.version,
            "appended": metadata["appended"] + count,
        }
        if (
            progress["appended"]
            > MAX_APPENDED_SHARE * metadata["blocks"] * bloom.KEYS_PER_BLOCK
        ):
            self._rebuild()
        else:
            self._filter.append(
                bloom.build_bloom_filter(keys, metadata["blocks"]), progress
            )

    def _rebuild(self) -> None:
        keys = self._table.read().select(*self._table.spec.key)
        num_blocks = keys.count() // bloom.KEYS_PER_BLOCK + 1
        metadata = {"covers": self._table.version, "appended": 0, "blocks": num_blocks}
        self._filter.overwrite(bloom.build_bloom_filter(keys, num_blocks), metadata)


def _sibling_table(spark: SparkSession, table: Table, spec: TableSpec) -> Table:
    """Return another table in the same store without registering it in the catalog."""
    return Store(spark, posixpath.dirname(table.location)).table(spec)
