"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, creating it if needed.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not shared_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="tickerloom-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{get_checkpoint_folder(spark)}/scratch-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage as Parquet and read it back.

    Unlike a checkpoint, this gives Spark accurate size statistics and allows column pruning.
    """
    spark = rows.sparkSession
    staging_path = new_scratch_folder(spark)
    rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(staging_path)
