"""Batch queries over all users' watchlists, visits, notes and reports."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickerloom.operators import dashboard, lookups, notes, symbols
from tickerloom.operators.features import SPARKLINE_ROWS
from tickerloom.plans import user_state
from tickerloom.queries.context import (
    FIXED_NOW,
    read_metrics,
    read_signals,
    create_scratch_store,
)
from tickerloom.queries.landing import parse_quotes
from tickerloom.schemas import (
    ARTICLES,
    NOTE_RETRACTIONS,
    NOTES,
    PRICE_BARS,
    REPORTS,
    USER_REQUESTS,
    USER_TABLES,
    VISITS,
    WATCHLIST,
    TableSpec,
)
from tickerloom.scratch import new_scratch_folder
from tickerloom.settings import DEFAULT_ACCOUNT, REPORT_MODEL
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.json_export import export_json, read_json_export
from tickerloom.sources.store import Store


def watchlist_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's watchlist symbols with their latest metrics and price direction."""
    watchlist = Inputs(spark, data_dir).read(WATCHLIST)
    metrics = read_metrics(spark, data_dir, newest=SPARKLINE_ROWS)
    return dashboard.watchlist_snapshot(watchlist, metrics)


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's watchlist symbols that have metrics and list those still pending."""
    inputs = Inputs(spark, data_dir)
    return dashboard.watchlist_coverage(inputs.read(WATCHLIST), inputs.read(PRICE_BARS))


def list_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's watchlist, numbered in symbol order."""
    return dashboard.list_watchlist(Inputs(spark, data_dir).read(WATCHLIST))


def export_watchlists_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every watchlist as JSON lines with explicit nulls, and read the files back."""
    export_dir = export_json(
        list_watchlist(spark, data_dir), new_scratch_folder(spark), "watchlists"
    )
    return read_json_export(
        spark, export_dir, WATCHLIST.with_columns(position="int").ddl
    )


def moves_since_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's largest unseen price moves without advancing their visit cursor."""
    inputs = Inputs(spark, data_dir)
    metrics = read_metrics(spark, data_dir)
    return dashboard.moves_since_visit(
        inputs.read(WATCHLIST), inputs.read(VISITS), metrics
    )


def headlines_since_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top unseen headlines without advancing their visit cursor."""
    inputs = Inputs(spark, data_dir)
    signals = read_signals(spark, data_dir)
    return dashboard.headlines_since_visit(
        inputs.read(WATCHLIST), inputs.read(VISITS), signals
    )


def visit_digest(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Return each user's unseen price moves and headlines, and advance their visit cursor."""
    store = create_scratch_store(Inputs(spark, data_dir), WATCHLIST, VISITS)
    metrics = read_metrics(spark, data_dir)
    signals = read_signals(spark, data_dir)
    return user_state.visit_digest(store, metrics, signals, now)


def advance_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each user's visit cursor to their latest visit."""
    return user_state.advance_visits(*_load_store_and_requests(spark, data_dir, VISITS))


def validate_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each `add_symbol` request."""
    add_requests = (
        Inputs(spark, data_dir)
        .read(USER_REQUESTS)
        .filter("request_type = 'add_symbol'")
    )
    validation_results = symbols.validate_symbols(add_requests)
    return validation_results.select(
        "request_id", "surface", "symbol", "accepted", "reason"
    ).distinct()


def approx_symbol_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users requesting each symbol, to help allocate the fetch quota."""
    return symbols.symbol_audience(Inputs(spark, data_dir).read(USER_REQUESTS))


def add_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all add requests to the watchlist, looking up quote prices for web requests."""
    store, requests = _load_store_and_requests(spark, data_dir, WATCHLIST)
    return user_state.add_watchlist(store, requests, parse_quotes(spark, data_dir))


def seed_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert preset symbols that are not already in the user's watchlist."""
    return user_state.seed_watchlist(
        *_load_store_and_requests(spark, data_dir, WATCHLIST)
    )


def remove_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all removal requests and return the number of rows deleted by each."""
    return user_state.remove_watchlist(
        *_load_store_and_requests(spark, data_dir, WATCHLIST)
    )


def replay_watchlist_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay add, preset and removal requests in chronological order."""
    store, requests = _load_store_and_requests(spark, data_dir, WATCHLIST)
    return user_state.replay_watchlist_requests(
        store, requests, parse_quotes(spark, data_dir)
    )


def list_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's latest notes for each `get_notes` request."""
    inputs = Inputs(spark, data_dir)
    return lookups.list_notes(inputs.read(USER_REQUESTS), inputs.read(NOTES))


def append_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate new notes, assign IDs and append them."""
    return user_state.append_notes(
        *_load_store_and_requests(spark, data_dir, NOTES)
    ).drop("request_id")


def delete_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete notes at their owner's request and return whether each request deleted a note."""
    return user_state.delete_notes(*_load_store_and_requests(spark, data_dir, NOTES))


def list_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 25 latest reports with decoded citations."""
    return notes.list_reports(Inputs(spark, data_dir).read(REPORTS))


def append_reports(
    spark: SparkSession,
    data_dir: str,
    owner: str = DEFAULT_ACCOUNT,
    model_name: str = REPORT_MODEL,
) -> DataFrame:
    """Normalize the agent's new reports, assign IDs and append them."""
    store, requests = _load_store_and_requests(spark, data_dir, REPORTS)
    return user_state.append_reports(store, requests, owner, model_name).drop(
        "request_id"
    )


def apply_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all write requests chronologically and return the union of the four user tables."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(inputs, *USER_TABLES)
    requests = inputs.read(USER_REQUESTS)
    quotes = parse_quotes(spark, data_dir)
    user_state.apply_user_requests(
        store, requests, inputs.read_optional(NOTE_RETRACTIONS), quotes
    )
    tables = [
        store.table(spec).read().withColumn("table_name", lit(spec.name))
        for spec in USER_TABLES
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    key_cols = ["table_name", "email", "symbol", "note_id", "report_id"]
    return combined.select(
        *key_cols, *combined.drop(*key_cols, "created_at").columns, "created_at"
    )


def citation_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report citation joined to its stored article, if one exists."""
    inputs = Inputs(spark, data_dir)
    return notes.citation_sources(inputs.read(REPORTS), inputs.read(ARTICLES))


def _load_store_and_requests(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> tuple[Store, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return create_scratch_store(inputs, spec), inputs.read(USER_REQUESTS)
