"""Builders for small test tables. All people, companies and texts are fictional."""

import json
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.schemas import PRICE_BARS, PRICE_RESPONSES, USER_REQUESTS, TableSpec

START = datetime(2025, 6, 25, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 1 June 2025."""
    return date(2025, 5, 31) + timedelta(number)


def noon(number: int) -> datetime:
    return datetime(2025, 5, 31, 12, tzinfo=UTC) + timedelta(number)


def create_df(spark, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that reading it starts no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark, spec: TableSpec, rows, **defaults) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with their default or null."""
    filled_rows = ({**defaults, **row} for row in rows)
    return create_df(
        spark, spec.ddl, (tuple(map(row.get, spec.columns)) for row in filled_rows)
    )


def write_tables(path, **tables: DataFrame) -> str:
    """Write each table to `<path>/<name>.parquet` and return the directory for queries to read."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), f"{path}/{name}.parquet")
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by columns from left to right with nulls last."""
    arrow_table = df.select(*columns or df.columns).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def evaluate_column_function(
    spark, function, values, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        value
        for _, value in collect_sorted_rows(
            df.select("place", function(df.value).alias("out"))
        )
    ]


def bars(spark, **closes_by_ticker) -> DataFrame:
    """Create daily price bars from each ticker's closing prices."""
    rows = (
        {"ticker": ticker, "bar_date": day(day_number), "close": close}
        for ticker, closes in closes_by_ticker.items()
        for day_number, close in enumerate(closes, 1)
    )
    return table(spark, PRICE_BARS, rows, volume=100, ingested_at=START)


def bar_json(number: int, close) -> dict:
    return {"t": int(noon(number).timestamp() * 1000), "c": close, "v": 100}


def body(*results) -> str:
    return json.dumps({"status": "OK", "results": results})


def create_responses_df(spark, endpoint: str, *rows) -> DataFrame:
    """Create raw responses with ids starting at 1. Each row is a body or a dict of columns."""
    records = (row if isinstance(row, dict) else {"body": row} for row in rows)
    rows_with_ids = (
        {"response_id": response_id, **row}
        for response_id, row in enumerate(records, 1)
    )
    defaults = {"ticker": "AAA", "endpoint": endpoint, "fetched_at": START, "page": 0}
    return table(spark, PRICE_RESPONSES, rows_with_ids, **defaults)


def requests(spark, request_type: str | None, *rows) -> DataFrame:
    """Create user requests with ids starting at 1 and timestamps one second apart."""
    rows_with_ids = (
        {"request_id": request_id, "requested_at": at(request_id), **row}
        for request_id, row in enumerate(rows, 1)
    )
    defaults = {
        "email": "ann@test.example",
        "surface": "agent",
        "request_type": request_type,
    }
    return table(spark, USER_REQUESTS, rows_with_ids, **defaults)
