"""Compare every catalog query with its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_same_table, run_sql
from tickerloom.plans import bootstrap
from tickerloom.plans.refresh import NoBarsError
from tickerloom.queries.catalog import all_queries, get_sql_statement
from tickerloom.schemas import SERVING_TABLES
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.store import Store

QUERIES = all_queries()

# Physical operators that process every pair of rows or make one Python call per row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Queries that raise NoBarsError instead of overwriting a table when the input has no bars.
QUERIES_REQUIRING_BARS = {
    "refresh_metrics",
    "refresh_signals",
    "largest_moves",
    "market_refresh",
    "export_load_script",
    "publish_refresh",
    "publish_changes",
    "publish_whole_articles",
    "ingest_bars",
    "upsert_bars",
    "upsert_metrics",
    "upsert_signals",
    "adjust_split_history",
}

# Queries that read materialized metrics or signals when the input directory contains them.
DERIVED_TABLE_QUERIES = [
    name
    for name, query in QUERIES.items()
    if {"read_metrics", "read_signals"} & set(query.__code__.co_names)
    or name == "compare_tickers"
]

CASES = [(name, tables) for tables in ("sample", "odd", "empty") for name in QUERIES]
CASES += [(name, "store") for name in DERIVED_TABLE_QUERIES]


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    store_dir = tmp_path_factory.mktemp("store")
    for file in (data_root / "sf0.001").glob("*.parquet"):
        pq.write_table(pq.read_schema(file).empty_table(), empty_dir / file.name)
        (store_dir / file.name).symlink_to(file)
    inputs = Inputs(spark, str(store_dir))
    store = Store(spark, str(store_dir))
    seed_dfs = {
        spec.name: inputs.read(spec) for spec in SERVING_TABLES if inputs.has(spec)
    }
    bootstrap.ensure_tables(store, seed_dfs)
    bootstrap.backfill(store)
    dataset_dirs = {"sample": data_root / "sf0.01", "odd": data_root / "odd"}
    return dataset_dirs | {"empty": empty_dir, "store": store_dir}


def assert_scalable(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def checked_steps(spark):
    """Check the plan of every write and checkpoint, since the final plan omits these steps."""
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def checked_write(writer, *args):
        assert_scalable(writer._df)
        return original_write(writer, *args)

    def checked_checkpoint(rows):
        assert_scalable(rows)
        return original_checkpoint(rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        patch.setattr(df_class, "checkpoint", checked_checkpoint)
        yield


@pytest.fixture(scope="module")
def results(request, spark, folders, checked_steps):
    """Yield futures for the selected queries, run concurrently as each leaves most cores idle."""

    def run_query(name, tables):
        result_df = QUERIES[name](spark, str(folders[tables]))
        assert_scalable(result_df)
        return result_df.toArrow()

    items = request.session.items
    selected_params = [
        item.callspec.params for item in items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (p["name"], p["tables"]): pool.submit(run_query, **p)
            for p in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, tables", CASES)
def test_query_matches_reference_sql(results, folders, name, tables):
    if not folders[tables].exists():
        pytest.skip(f"the test data has no folder {folders[tables].name}")
    future = results[name, tables]
    if tables == "empty" and name in QUERIES_REQUIRING_BARS:
        assert isinstance(future.exception(), NoBarsError)
        return
    actual = future.result()
    assert actual.num_rows > 0 or tables != "sample"
    if statement := get_sql_statement(QUERIES[name]):
        assert_same_table(actual, run_sql(statement, folders[tables]))
