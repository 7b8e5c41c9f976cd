"""Export tables as idempotent PostgreSQL upserts, for a database the cluster cannot reach."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    replace,
    timestamp_add,
    to_json,
    unix_micros,
    when,
)

from tickerloom.functions.vectors import STORED_DECIMALS
from tickerloom.schemas import TableSpec
from tickerloom.sources.files import reserve_export_path

ROWS_PER_STATEMENT = 200
VECTOR_ROWS_PER_STATEMENT = 50


def _quote_literal(text: Column, cast: str = "") -> Column:
    escaped = replace(text, lit("'"), lit("''"))
    return concat(lit("'"), escaped, lit(f"'::{cast}" if cast else "'"))


def _format_vectors(vectors: pa.Array) -> pa.Array:
    """Format vectors as comma-separated fixed-point values. Arrow is far faster than the JVM."""
    doubles = vectors.cast(pa.list_(pa.float64()))
    decimals = doubles.cast(pa.list_(pa.decimal128(18, STORED_DECIMALS)))
    return pc.binary_join(decimals.cast(pa.list_(pa.string())), ",")


def sql_literal(value: Column, data_type: str, is_json: bool = False) -> Column:
    """Format a value of the given Spark type as a PostgreSQL literal."""
    if data_type == "array<float>":
        components = arrow_udf(_format_vectors, "string")(value)
        literal = concat(lit("'["), components, lit("]'::vector"))
    elif data_type.startswith("array"):
        literal = _quote_literal(to_json(value), "jsonb")
    elif data_type == "timestamp":
        utc_timestamp = timestamp_add(
            "microsecond", unix_micros(value), expr("TIMESTAMP_NTZ '1970-01-01'")
        )
        iso_string = replace(utc_timestamp.cast("string"), lit(" "), lit("T"))
        literal = _quote_literal(concat(iso_string, lit("Z")), "timestamptz")
    elif data_type in ("string", "date"):
        literal = _quote_literal(value.cast("string"), "jsonb" if is_json else "")
    else:
        numeric_string = value.cast("string")
        is_non_finite = numeric_string.isin("NaN", "Infinity", "-Infinity")
        literal = when(is_non_finite, _quote_literal(numeric_string)).otherwise(
            numeric_string
        )
    return coalesce(literal, lit("NULL"))


def build_load_statements(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Batch rows into upsert statements, returning `statement` and `row_count` columns.

    Each row appears in exactly one statement. Batching is done per partition to avoid a shuffle.
    """
    columns = {
        name: data_type
        for name, data_type in spec.columns.items()
        if name != spec.stamp
    }
    updates = [f"{name} = EXCLUDED.{name}" for name in spec.updatable] + [
        f"{spec.stamp} = now()"
    ]
    insert_clause = f"INSERT INTO {spec.name} ({', '.join(columns)}) VALUES\n("
    conflict_clause = (
        f")\nON CONFLICT ({', '.join(spec.key)}) DO UPDATE SET {', '.join(updates)};"
    )
    max_rows = (
        VECTOR_ROWS_PER_STATEMENT if spec.rules.dimensions else ROWS_PER_STATEMENT
    )

    def generate_statements(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        formatted_rows = (
            row for batch in batches for row in batch.column(0).to_pylist()
        )
        while statement_rows := list(islice(formatted_rows, max_rows)):
            statement = insert_clause + "),\n(".join(statement_rows) + conflict_clause
            yield pa.record_batch(
                {"statement": [statement], "row_count": [len(statement_rows)]}
            )

    literals = [
        sql_literal(col(name), data_type, name in spec.json_columns)
        for name, data_type in columns.items()
    ]
    values_df = rows.select(concat_ws(", ", *literals).alias("row"))
    return values_df.mapInArrow(
        generate_statements, "statement string, row_count bigint"
    )


def export_load_statements(
    rows: DataFrame, spec: TableSpec, folder: str
) -> tuple[int, int]:
    """Overwrite the SQL export in `<folder>/<table>/` and return its row and statement counts."""
    write_metrics = Observation()
    statements = build_load_statements(rows, spec).observe(
        write_metrics, F.sum("row_count").alias("rows"), count("*").alias("statements")
    )
    path = reserve_export_path(rows.sparkSession, folder, spec.name)
    statements.select("statement").write.mode("overwrite").text(path)
    return write_metrics.get["rows"] or 0, write_metrics.get["statements"]
