"""Shared helpers for the built-in queries: default settings, derived tables and a scratch store."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.encoders import get_configured_encoder
from tickerloom.operators.features import ticker_metrics
from tickerloom.operators.joins import semi_join_keys
from tickerloom.operators.signals import news_price_signals
from tickerloom.schemas import ARTICLES, METRICS, PRICE_BARS, SIGNALS, TableSpec
from tickerloom.scratch import new_scratch_folder
from tickerloom.settings import Chunking, RefreshSettings
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.store import Store

# Fixed defaults keep query results reproducible regardless of the run date.
AS_OF = date(2025, 6, 30)
FIXED_NOW = datetime(2025, 7, 1, tzinfo=UTC)

# The queries reproduce a serving store limited to 20 chunks per article.
CAPPED_CHUNKING = Chunking(max_chunks=20)


def build_refresh_settings(spark: SparkSession, as_of: date = AS_OF) -> RefreshSettings:
    """Return the default settings with the chunk limit and the session's configured encoder."""
    return RefreshSettings(
        as_of, chunking=CAPPED_CHUNKING, encoder=get_configured_encoder(spark)
    )


def read_metrics(
    spark: SparkSession,
    data_dir: str,
    newest: int | None = None,
    tickers: DataFrame | None = None,
) -> DataFrame:
    """Read the metrics table, or compute it from bars if absent, optionally filtered to `tickers`.

    `newest` hints that only the latest N rows per ticker are needed; more may be returned.
    """
    inputs = Inputs(spark, data_dir)
    has_metrics = inputs.has(METRICS)
    df = inputs.read(METRICS if has_metrics else PRICE_BARS)
    if tickers is not None:
        df = semi_join_keys(df, tickers)
    return df.drop(METRICS.stamp) if has_metrics else ticker_metrics(df, newest)


def read_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the signals table, or compute it from articles and metrics if absent."""
    inputs = Inputs(spark, data_dir)
    if inputs.has(SIGNALS):
        return inputs.read(SIGNALS).drop(SIGNALS.stamp)
    return news_price_signals(inputs.read(ARTICLES), read_metrics(spark, data_dir))


def create_scratch_store(
    inputs: Inputs, *seed_specs: TableSpec, in_catalog: bool = False
) -> Store:
    """Create a store on shared storage, seeding the tables in `seed_specs` from `inputs`."""
    root = new_scratch_folder(inputs.spark)
    namespace = root.rpartition("/")[2].replace("-", "_") if in_catalog else None
    return Store(
        inputs.spark,
        root,
        namespace,
        {spec.name: inputs.read(spec) for spec in seed_specs},
    )
