"""Export results as JSON Lines for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, json_object_keys, size

from tickerloom.sources.files import reserve_export_path

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_json(rows: DataFrame, folder: str, name: str) -> str:
    """Write one JSON object per row to `<folder>/<name>`, overwriting any previous export there.

    Null fields are included and timestamps are serialized as strings. Return the output path.
    """
    path = reserve_export_path(rows.sparkSession, folder, name)
    rows.write.mode("overwrite").options(**_JSON_OPTIONS).json(path)
    return path


def read_json_export(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read an export with the given schema, adding each object's `field_count`."""
    parsed_df = spark.read.text(folder).select(
        from_json("value", schema, {**_JSON_OPTIONS, "mode": "FAILFAST"}).alias("row"),
        size(json_object_keys("value")).alias("field_count"),
    )
    return parsed_df.select("row.*", "field_count")
