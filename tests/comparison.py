"""Helpers for comparing query results with each other and with DuckDB."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa

# JSON string columns, compared ignoring whitespace, escaping and key order.
JSON_COLUMNS = ("payload", "item")


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run a statement in DuckDB, registering each Parquet table in `data_dir` as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(statement))


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "local time"
    return str(data_type)


def _sorted_rows(table: pa.Table) -> list[dict]:
    exact_columns = [
        f.name
        for f in table.schema
        if not pa.types.is_nested(f.type) and f.type != "double"
    ]
    sort_keys = [
        (name, "ascending") for name in exact_columns if name not in JSON_COLUMNS
    ]
    return table.sort_by(sort_keys).to_pylist()


def is_close(actual, expected) -> bool:
    """Return whether two values or lists of values are equal within floating-point tolerance."""
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match within floating-point tolerance, ignoring row order."""
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ], f"{actual.schema} is not {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, value in actual_row.items():
            is_equal = is_close(value, expected_row[name])
            if not is_equal and name in JSON_COLUMNS:
                is_equal = json.loads(value) == json.loads(expected_row[name])
            assert (
                is_equal
            ), f"{name} is {value!r}, not {expected_row[name]!r}, in {actual_row}"
