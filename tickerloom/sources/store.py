"""Parquet tables with atomic overwrite, append and merge operations.

Parquet has no MERGE, and overwriting a table in place loses data if the job fails mid-write. Each
write therefore goes to a new folder, followed by a small commit file listing the table's folders:

    <store>/<table>/data/<write>/part=<partition>/*.parquet
    <store>/<table>/commits/00000007.json

A merge rewrites only the affected partitions. Each commit also carries metadata (`notes`), so jobs
can record progress atomically with the data. Files are never deleted, so a DataFrame read before
a write remains valid after it. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickerloom.operators.joins import semi_join_keys
from tickerloom.schemas import TableSpec
from tickerloom.sources.files import Folder

CommitMetadata = Mapping[str, Any]
WriteValidator = Callable[[DataFrame], None]

# Session config key for the number of hash buckets. Takes effect on a full table rewrite.
BUCKETS_SETTING = "spark.tickerloom.hashBuckets"
DEFAULT_BUCKETS = 8

# Target bucket size. A full rewrite adds buckets if they average at least twice this size.
BUCKET_BYTES = 2**30

# Compact a partition's small folders once appends have spread it across this many folders.
MAX_FOLDERS_PER_PARTITION = 16

# Each task writes one file per partition. Above this many tasks, shuffle to avoid small files.
MAX_DIRECT_WRITERS = 32

_PARTITION = "part"


@dataclass(frozen=True)
class Store:
    """A collection of tables under one root folder.

    If `namespace` is set, tables are also kept in sync with the Spark catalog for SQL access.
    `seeds` maps table names to the initial rows each table holds until its first write.
    """

    spark: SparkSession
    root: str
    namespace: str | None = None
    seeds: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.namespace:
            location = _quote_sql_string(Folder(self.spark, self.root).uri)
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {location}"
            )

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def superseded_folders(self) -> list[str]:
        """List data folders that no table references, for cleanup by a retention policy.

        This includes in-progress writes, so the policy should skip recent folders.
        """
        names = Folder(self.spark, self.root).children(".")
        tables = [self.table(TableSpec(name, {})) for name in names]
        return [folder for table in tables for folder in table.superseded_folders()]


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    folders: Sequence[str] = ()
    notes: CommitMetadata = field(default_factory=dict)
    buckets: int = DEFAULT_BUCKETS
    partitioned_by: str | None = None


class Table:
    """A versioned table in a store. Each write is atomic and returns the new table snapshot.

    A write's `check` callback validates the new rows before the commit and raises to abort it.
    Its `notes` are merged into the metadata from earlier commits.
    """

    def __init__(self, store: Store, spec: TableSpec) -> None:
        self.spec = spec
        self._store = store
        self._folder = Folder(store.spark, f"{store.root}/{spec.name}")
        self._known = _Commit()

    @property
    def location(self) -> str:
        return self._folder.uri

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._current().version

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version > 0

    def notes(self) -> CommitMetadata:
        """Return the commit metadata recorded by jobs."""
        return self._current().notes

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        commit = self._current()
        seed_df = self._store.seeds.get(self.spec.name)
        if commit.version == 0 and seed_df is not None:
            return self._conform(
                seed_df.unionByName(self._scan([]), allowMissingColumns=True)
            )
        return self._scan(commit.folders)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that may contain rows matching `keys_df` on all of its columns."""
        commit = self._current()
        if commit.version == 0:
            return self.read().filter(self._is_seed_around(keys_df))
        return self._scan(self._folders_around(commit, keys_df))

    def read_since(self, version: int) -> DataFrame:
        """Read the current rows of all partitions written to after `version`."""
        if version == 0:
            return self.read()
        folders = self._current().folders
        changed = set(
            map(_parse_partition, set(folders) - set(self._commit(version).folders))
        )
        return self._scan(
            [folder for folder in folders if _parse_partition(folder) in changed]
        )

    def overwrite(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        check: WriteValidator | None = None,
    ) -> DataFrame:
        """Replace all rows."""
        return self._write(self._current(), rows, [], notes, check)

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Append rows without rewriting existing data."""
        commit = self._current()
        if commit.version == 0:
            rows = self.read().unionByName(self._conform(rows))
        return self._write(commit, rows, commit.folders, notes)

    def revise(
        self,
        keys_df: DataFrame,
        change: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
    ) -> DataFrame:
        """Rewrite the partitions that may match `keys_df` by applying `change` to their rows.

        `change` may insert any row, but may only update or delete rows guaranteed to be in those
        partitions.
        """
        commit = self._current()
        if commit.version == 0:
            seed_df = self.read()
            is_affected = self._is_seed_around(keys_df)
            updated_df = self._conform(change(seed_df.filter(is_affected)))
            return self._write(
                commit, updated_df.unionByName(seed_df.filter(~is_affected)), [], notes
            )
        affected_folders = self._folders_around(commit, keys_df)
        retained_folders = sorted(set(commit.folders) - set(affected_folders))
        return self._write(
            commit, change(self._scan(affected_folders)), retained_folders, notes
        )

    def register(self) -> None:
        """Create the table in the store's namespace if needed and point it at the current data."""
        if not self._store.namespace:
            return
        name = f"{self._store.namespace}.{self.spec.name}"
        folders = self._current().folders or ["empty"]
        pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        location = _quote_sql_string(f"{self.location}/{pattern}")
        sql = self._store.spark.sql
        sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.spec.ddl}) USING parquet "
            f"OPTIONS (skipHiveMetadata true) LOCATION {location}"
        )
        sql(f"ALTER TABLE {name} SET LOCATION {location}")

    def superseded_folders(self) -> list[str]:
        """List data folders that the current commit does not reference."""
        if not self._folder.exists("data"):
            return []
        active_folders = set(self._current().folders)
        write_dirs = [f"data/{name}" for name in self._folder.children("data")]
        all_folders = [
            folder for path in write_dirs for folder in self._partitions(path) or [path]
        ]
        return [
            f"{self.location}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _current(self) -> _Commit:
        # Versions are contiguous, so exponential search finds the latest without listing commits.
        version, step = self._known.version, 1
        while step:
            if self._folder.exists(_commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._known.version:
            self._known = self._commit(version)
        return self._known

    def _commit(self, version: int) -> _Commit:
        return _Commit(**json.loads(self._folder.read_text(_commit_file(version))))

    def _conform(self, rows: DataFrame) -> DataFrame:
        columns = self.spec.columns.items()
        return rows.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns)
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        spark = self._store.spark
        if not folders:
            null_exprs = (f"NULL AS {name}" for name in self.spec.columns)
            return self._conform(spark.range(1).limit(0).selectExpr(*null_exprs))
        paths = (f"{self.location}/{folder}" for folder in folders)
        return spark.read.schema(self.spec.ddl).parquet(*paths)

    def _partitions(self, write_dir: str) -> list[str]:
        names = self._folder.children(write_dir)
        return [
            f"{write_dir}/{name}" for name in names if name.startswith(f"{_PARTITION}=")
        ]

    def _partition_sql(self, buckets: int) -> str:
        expression = self.spec.partitioning.expression.format(buckets=buckets)
        return f"coalesce(string({expression}), 'none') AS {_PARTITION}"

    def _folders_around(self, commit: _Commit, keys_df: DataFrame) -> list[str]:
        folders = list(commit.folders)
        partitioning = self.spec.partitioning
        if (
            partitioning is None
            or partitioning.expression != commit.partitioned_by
            or not folders
        ):
            return folders
        if not set(partitioning.columns) <= set(keys_df.columns):
            keys_df = semi_join_keys(self._scan(folders), keys_df)
        partition_values = {None, *self._partition_names(keys_df, commit.buckets)}
        return [
            folder for folder in folders if _parse_partition(folder) in partition_values
        ]

    def _is_seed_around(self, keys_df: DataFrame) -> Column:
        """Build a predicate selecting seed rows in the partitions that may match `keys_df`."""
        partitioning = self.spec.partitioning
        is_seeded = self.spec.name in self._store.seeds
        if not (
            is_seeded
            and partitioning
            and set(partitioning.columns) <= set(keys_df.columns)
        ):
            return lit(True)
        partition_values = self._partition_names(keys_df, DEFAULT_BUCKETS)
        return expr(self._partition_sql(DEFAULT_BUCKETS)).isin(partition_values)

    def _partition_names(self, rows: DataFrame, buckets: int) -> list[str]:
        """Collect distinct partition values: one per month or bucket, regardless of row count."""
        partitions_df = rows.selectExpr(self._partition_sql(buckets)).distinct()
        return [name for (name,) in partitions_df.collect()]

    def _write(
        self,
        base_commit: _Commit,
        rows: DataFrame,
        kept: Sequence[str],
        notes: CommitMetadata | None,
        check: WriteValidator | None = None,
    ) -> DataFrame:
        partition_folders = defaultdict(list)
        for folder in kept:
            partition_folders[_parse_partition(folder)].append(folder)
        to_compact = [
            folder
            for folders in partition_folders.values()
            for folder in self._to_fold(folders)
        ]
        rows = self._conform(rows)
        configured_buckets = int(
            self._store.spark.conf.get(BUCKETS_SETTING, str(base_commit.buckets))
        )
        buckets = base_commit.buckets if kept else configured_buckets
        new_folders = self._save(
            rows.unionByName(self._scan(to_compact)) if to_compact else rows, buckets
        )
        if check:
            check(self._scan(new_folders))
        partitioning = self.spec.partitioning
        if partitioning and partitioning.is_hashed and not kept:
            target_buckets = sum(map(self._folder.size, new_folders)) // BUCKET_BYTES
            if target_buckets >= 2 * buckets:
                buckets = target_buckets
                new_folders = self._save(self._scan(new_folders), target_buckets)
        folders = sorted({*kept, *new_folders} - set(to_compact))
        partitioned_by = (
            base_commit.partitioned_by
            if kept
            else partitioning and partitioning.expression
        )
        notes = {**base_commit.notes, **(notes or {})}
        commit = _Commit(
            base_commit.version + 1, folders, notes, buckets, partitioned_by
        )
        self._folder.create_text(
            _commit_file(commit.version), json.dumps(asdict(commit), indent=1)
        )
        self._known = commit
        self.register()
        return self._scan(folders)

    def _to_fold(self, folders: Sequence[str]) -> list[str]:
        """Select the folders to compact in a fragmented partition.

        The largest folders are skipped while they exceed all smaller ones combined.
        """
        if len(folders) < MAX_FOLDERS_PER_PARTITION:
            return []
        by_size = sorted((self._folder.size(folder), folder) for folder in folders)
        while len(by_size) > 2 and by_size[-1][0] > sum(
            size for size, _ in by_size[:-1]
        ):
            by_size.pop()
        return [folder for _, folder in by_size]

    def _save(self, rows: DataFrame, buckets: int) -> list[str]:
        write_dir = f"data/{uuid.uuid4().hex}"
        path = f"{self.location}/{write_dir}"
        if self.spec.partitioning is None:
            sorted_df = (
                rows.sortWithinPartitions(*self.spec.sort_by)
                if self.spec.sort_by
                else rows
            )
            sorted_df.write.parquet(path)
            return [write_dir]
        partitioned_df = rows.selectExpr("*", self._partition_sql(buckets))
        if (
            int(self._store.spark.conf.get("spark.sql.shuffle.partitions"))
            > MAX_DIRECT_WRITERS
        ):
            # Rebalance to limit files per partition and split skewed partitions across tasks.
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION)
        sorted_df = partitioned_df.sortWithinPartitions(_PARTITION, *self.spec.sort_by)
        sorted_df.write.partitionBy(_PARTITION).parquet(path)
        return self._partitions(write_dir)


def _commit_file(version: int) -> str:
    return f"commits/{version:08d}.json"


def _parse_partition(folder: str) -> str | None:
    """Return a folder's partition value, or None if it is unpartitioned and may hold any row."""
    return folder.partition(f"/{_PARTITION}=")[2] or None


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
