"""Queries that run the refresh pipeline or its steps and publish to the serving tables."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, isnull

from tickerloom.operators import ingest, signals, symbols
from tickerloom.plans import bootstrap, daily, merging, publish, refresh
from tickerloom.queries.context import (
    AS_OF,
    FIXED_NOW,
    build_refresh_settings,
    create_scratch_store,
)
from tickerloom.queries.landing import ingest_bars, ingest_news
from tickerloom.schemas import (
    ARTICLE_PAGES,
    ARTICLES,
    CHUNKS,
    MARKET_TABLES,
    METRICS,
    NEWS_RESPONSES,
    PRICE_BARS,
    PRICE_RESPONSES,
    RUN_SIGNALS,
    SIGNALS,
    USER_TABLES,
    WATCHLIST,
    TableSpec,
)
from tickerloom.scratch import new_scratch_folder, stage
from tickerloom.settings import Chunking
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.store import Store


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist tickers to refresh, or a fallback list if there are none."""
    return symbols.ticker_universe(
        spark, lambda: Inputs(spark, data_dir).read(WATCHLIST)
    )


def refresh_metrics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the price step: write the bars in the lookback window and their metrics."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs)
    price_responses = inputs.read_spread(PRICE_RESPONSES)
    bars = refresh.load_bars(
        store, price_responses, build_refresh_settings(spark, as_of)
    )
    return refresh.refresh_metrics(store, bars)


def refresh_signals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the signal step: compute and write signals from the ingested articles and bars."""
    inputs = Inputs(spark, data_dir)
    settings = build_refresh_settings(spark, as_of)
    return refresh.signal_refresh(
        create_scratch_store(inputs), *_read_responses(inputs), settings
    )


def largest_moves(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the 10 refreshed signals with the largest price moves, as a data quality check."""
    top_moves = signals.largest_moves(refresh_signals(spark, data_dir, as_of))
    return top_moves.select("rank", *RUN_SIGNALS.columns)


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indexing step: chunk, embed and write the ingested articles using page bodies."""
    inputs = Inputs(spark, data_dir)
    articles = ingest.ingest_news(inputs.read_spread(NEWS_RESPONSES))
    pages = inputs.read_spread(ARTICLE_PAGES)
    return refresh.refresh_chunks(
        create_scratch_store(inputs), articles, pages, build_refresh_settings(spark)
    )


def market_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Refresh all five catalog tables for the watchlist tickers and return their row counts."""
    inputs = Inputs(spark, data_dir)
    return _refresh_watchlist_tickers(
        create_scratch_store(inputs, in_catalog=True), inputs, as_of
    )


def export_load_script(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Refresh and export the five tables as SQL upserts for a database Spark cannot connect to."""
    inputs = Inputs(spark, data_dir)
    run_store = create_scratch_store(inputs)
    _refresh_watchlist_tickers(run_store, inputs, as_of)
    return publish.export_load_script(run_store, new_scratch_folder(spark))


def publish_refresh(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, now: datetime = FIXED_NOW
) -> DataFrame:
    """Refresh with page bodies, upsert all five outputs into serving tables and return a report."""
    inputs = Inputs(spark, data_dir)
    run_store = create_scratch_store(inputs)
    pages = inputs.read_spread(ARTICLE_PAGES)
    refresh.refresh_tables(
        run_store, *_read_responses(inputs), build_refresh_settings(spark, as_of), pages
    )
    serving_store = _create_serving_store(inputs, *MARKET_TABLES)
    return publish.publish_refresh(
        serving_store, publish.read_run_outputs(run_store), now
    )


def publish_changes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, now: datetime = FIXED_NOW
) -> DataFrame:
    """Refresh with no chunk limit, upsert only new or changed rows and return a report."""
    inputs = Inputs(spark, data_dir)
    serving_store = _create_serving_store(inputs, *MARKET_TABLES)
    outputs = _build_full_outputs(inputs, as_of)
    return publish.publish_refresh(serving_store, outputs, now, skip_unchanged=True)


def publish_whole_articles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, now: datetime = FIXED_NOW
) -> DataFrame:
    """Refresh and publish with no chunk limit, then return the resulting search table."""
    inputs = Inputs(spark, data_dir)
    serving_store = _create_serving_store(inputs, *MARKET_TABLES)
    publish.publish_refresh(serving_store, _build_full_outputs(inputs, as_of), now)
    return serving_store.table(CHUNKS).read()


def upsert_bars(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Upsert refreshed bars into the price history, applying corrections and adding new dates."""
    return _upsert_output(
        Inputs(spark, data_dir), PRICE_BARS, ingest_bars(spark, data_dir), now
    )


def upsert_metrics(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Upsert refreshed metrics into the metrics history."""
    return _upsert_output(
        Inputs(spark, data_dir), METRICS, refresh_metrics(spark, data_dir), now
    )


def upsert_news(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Upsert refreshed articles, updating only title, description and sentiment on matched rows."""
    return _upsert_output(
        Inputs(spark, data_dir), ARTICLES, ingest_news(spark, data_dir), now
    )


def upsert_changed_news(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Upsert only new or changed articles, so `synced_at` records when each last changed."""
    store = _create_serving_store(Inputs(spark, data_dir), ARTICLES)
    incoming = ingest_news(spark, data_dir)
    return publish.publish_table(store, ARTICLES, incoming, now, skip_unchanged=True)


def insert_new_articles(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Insert only new articles into an existing table and flag the rows stored in new files."""
    inputs = Inputs(spark, data_dir)
    table = create_scratch_store(inputs).table(ARTICLES)
    file_column = input_file_name().alias("file")
    existing_files = (
        table.overwrite(inputs.read(ARTICLES))
        .select(file_column)
        .groupBy("file")
        .count()
    )
    incoming = stage(
        publish.to_serving_rows(ingest_news(spark, data_dir), ARTICLES, now)
    )
    merged = merging.insert_absent(table, incoming).select("*", file_column)
    joined = merged.join(existing_files, "file", "left")
    return joined.select(*ARTICLES.columns, isnull("count").alias("was_written"))


def upsert_signals(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Upsert refreshed signals, updating only the price move and its strength on matched rows."""
    return _upsert_output(
        Inputs(spark, data_dir), SIGNALS, refresh_signals(spark, data_dir), now
    )


def upsert_chunks(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Upsert refreshed chunks, updating only the text and embedding on matched rows."""
    return _upsert_output(
        Inputs(spark, data_dir), CHUNKS, build_search_index(spark, data_dir), now
    )


def daily_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process pending daily runs in order, updating bars and full-history metrics."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, PRICE_BARS)
    return daily.catch_up(store, inputs.read_spread(PRICE_RESPONSES)).drop(
        METRICS.stamp
    )


def adjust_split_history(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Upsert refreshed bars and adjust older ones for stock splits to avoid spurious returns."""
    store = create_scratch_store(Inputs(spark, data_dir), PRICE_BARS)
    key_columns = PRICE_BARS.key
    changed_bars = daily.merge_adjusting_splits(
        store, ingest_bars(spark, data_dir), now
    )
    metrics = (
        store.table(METRICS)
        .read()
        .select(*key_columns, "daily_return", "drawdown_from_high")
    )
    bars = store.table(PRICE_BARS).read().drop(PRICE_BARS.stamp)
    adjusted_bars = bars.join(
        changed_bars.select(*key_columns, "factor"), key_columns, "left"
    ).fillna({"factor": 1.0})
    return adjusted_bars.join(metrics, key_columns)


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, seed and list the nine serving tables, running setup twice to show idempotency."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, in_catalog=True)
    seeds = {
        spec.name: inputs.read(spec)
        for spec in (PRICE_BARS, ARTICLES, CHUNKS, *USER_TABLES)
    }
    bootstrap.ensure_tables(store, seeds)
    bootstrap.ensure_tables(store, seeds)
    return bootstrap.list_tables(store)


def _read_responses(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.read_spread(PRICE_RESPONSES), inputs.read_spread(NEWS_RESPONSES)


def _refresh_watchlist_tickers(store: Store, inputs: Inputs, as_of: date) -> DataFrame:
    settings = build_refresh_settings(inputs.spark, as_of)
    return refresh.market_refresh(
        store, lambda: inputs.read(WATCHLIST), *_read_responses(inputs), settings
    )


def _build_full_outputs(inputs: Inputs, as_of: date) -> dict[str, DataFrame]:
    """Run a refresh with page bodies and no chunk limit, and return its five output tables."""
    run_store = create_scratch_store(inputs)
    pages = inputs.read_spread(ARTICLE_PAGES)
    settings = replace(build_refresh_settings(inputs.spark, as_of), chunking=Chunking())
    refresh.refresh_tables(run_store, *_read_responses(inputs), settings, pages)
    return publish.read_run_outputs(run_store)


def _load_seed_rows(inputs: Inputs, spec: TableSpec) -> DataFrame:
    """Read a serving table from the input directory, backfilling metrics or signals if missing."""
    if spec is METRICS and not inputs.has(spec):
        return bootstrap.metrics_history(inputs.read(PRICE_BARS))
    if spec is SIGNALS and not inputs.has(spec):
        return bootstrap.signals_history(
            inputs.read(ARTICLES), _load_seed_rows(inputs, METRICS)
        )
    return inputs.read(spec)


def _create_serving_store(inputs: Inputs, *specs: TableSpec) -> Store:
    def prepare_seed(spec: TableSpec) -> DataFrame:
        # Stage backfilled rows: a merge reads its target several times, which would otherwise
        # recompute the backfill's joins and windows.
        seed_rows = _load_seed_rows(inputs, spec)
        return seed_rows if inputs.has(spec) else stage(seed_rows)

    seeds = {spec.name: prepare_seed(spec) for spec in specs}
    return Store(inputs.spark, new_scratch_folder(inputs.spark), seeds=seeds)


def _upsert_output(
    inputs: Inputs, spec: TableSpec, output: DataFrame, now: datetime
) -> DataFrame:
    return publish.publish_table(_create_serving_store(inputs, spec), spec, output, now)
