"""Batch and streaming readers for an input directory, using explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerloom.schemas import TableSpec
from tickerloom.sources.files import Folder
from tickerloom.sources.store import Store


@dataclass(frozen=True)
class Inputs:
    """An input directory in which each table is a Parquet file or directory `<name>.parquet`.

    Tables written by a `Store` to the same directory take precedence, so queries can run against
    either an export or a live store.
    """

    spark: SparkSession
    folder: str

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists in the input directory."""
        return self._is_stored(spec) or Folder(self.spark, self.folder).exists(
            _file_name(spec)
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table as a batch DataFrame."""
        if self._is_stored(spec):
            return Store(self.spark, self.folder).table(spec).read()
        return self.spark.read.schema(spec.ddl).parquet(
            f"{self.folder}/{_file_name(spec)}"
        )

    def read_optional(self, spec: TableSpec) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        return (
            self.read(spec)
            if self.has(spec)
            else self.spark.createDataFrame([], spec.ddl)
        )

    def read_spread(self, spec: TableSpec) -> DataFrame:
        """Read a table for expensive per-row processing; see `repartition_small_scan`."""
        return repartition_small_scan(self.read(spec))

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(spec.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # A glob can match a file or a directory, whereas a plain path must be a directory.
        return reader.parquet(f"{self.folder}/{{{_file_name(spec)}}}")

    def _is_stored(self, spec: TableSpec) -> bool:
        return Store(self.spark, self.folder).table(spec).exists()


def _file_name(spec: TableSpec) -> str:
    return f"{spec.name}.parquet"


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    Otherwise a few compressed files would be parsed by only one task each. A scan with enough
    splits or files to use all cores is returned unchanged, so large inputs avoid the shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small_scan = (
        df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if is_small_scan else df
