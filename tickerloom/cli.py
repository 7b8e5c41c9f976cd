"""Command-line interface with one subcommand per job, for manual and scheduled runs."""

import argparse
import inspect
import logging
import posixpath
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.desk import ResearchClient
from tickerloom.functions.encoders import (
    MODEL_SETTING,
    HashingEncoder,
    get_configured_encoder,
)
from tickerloom.plans import (
    bootstrap,
    colocation,
    daily,
    indexing,
    learning,
    publish,
    refresh,
    repair,
    user_state,
)
from tickerloom.queries.catalog import all_queries
from tickerloom.queries.context import read_metrics, read_signals
from tickerloom.schemas import (
    ARTICLE_PAGES,
    ARTICLES,
    CHUNKS,
    NEWS_RESPONSES,
    NOTE_RETRACTIONS,
    PRICE_BARS,
    PRICE_RESPONSES,
    SEARCH_REQUESTS,
    SERVING_TABLES,
    USER_REQUESTS,
    WATCHLIST,
)
from tickerloom.session import build_session
from tickerloom.settings import (
    DEFAULT_ACCOUNT,
    FALLBACK_TICKERS,
    LOOKBACK_DAYS,
    MOVE_THRESHOLD,
    REPORT_MODEL,
    Chunking,
    RefreshSettings,
)
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.jdbc import Database, jdbc_symbols
from tickerloom.sources.json_export import export_json
from tickerloom.sources.responses import parse_quotes
from tickerloom.sources.store import Store
from tickerloom.streaming import news, prices, requests, signals

Arguments = argparse.Namespace

STREAMS = (
    "bars",
    "metrics",
    "alerts",
    "signals",
    "articles",
    "search-index",
    "news-counts",
    "watchlist",
    "notes",
)


def run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined, read-only query on a data folder or a store."""
    result = all_queries()[args.name](spark, args.data)
    return result.filter(args.where) if args.where else result


def run_bootstrap(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create missing serving tables, loading existing rows from a data folder."""
    inputs = Inputs(spark, args.data)
    store = _store(spark, args)
    seed_tables = {
        spec.name: inputs.read(spec) for spec in SERVING_TABLES if inputs.has(spec)
    }
    bootstrap.ensure_tables(store, seed_tables)
    return bootstrap.list_tables(store)


def run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the store's metrics and signals from its full history."""
    bootstrap.backfill(_store(spark, args))


def run_study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute all headline signals at a given threshold, using table copies bucketed by ticker."""
    return colocation.colocate(_store(spark, args), args.buckets).signals(
        args.move_threshold
    )


def run_refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build a run's five output tables from raw responses for the watchlist tickers."""
    inputs = Inputs(spark, args.data)

    def read_watchlist() -> DataFrame:
        if args.watchlist.startswith("jdbc:"):
            return jdbc_symbols(spark, Database(args.watchlist))
        return Inputs(spark, args.watchlist or args.data).read(WATCHLIST)

    return refresh.market_refresh(
        Store(spark, args.run, args.namespace),
        read_watchlist,
        inputs.read_spread(PRICE_RESPONSES),
        inputs.read_spread(NEWS_RESPONSES),
        _build_refresh_settings(spark, args),
        inputs.read_spread(ARTICLE_PAGES) if args.bodies else None,
    )


def run_publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a run's five output tables into the store."""
    store = _store(spark, args)
    outputs = publish.read_run_outputs(Store(spark, args.run))
    if args.adjust_splits:
        daily.merge_adjusting_splits(store, outputs[PRICE_BARS.name], args.clock)
    if args.full_history:
        outputs = publish.with_full_history(store, outputs, args.move_threshold)
    return publish.publish_refresh(store, outputs, args.clock, args.skip_unchanged)


def run_export_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export a run's five output tables as SQL upserts."""
    return publish.export_load_script(Store(spark, args.run), args.target)


def run_catch_up(spark: SparkSession, args: Arguments) -> None:
    """Process pending daily price runs, oldest first."""
    responses = Inputs(spark, args.data).read_spread(PRICE_RESPONSES)
    daily.catch_up(_store(spark, args), responses, args.through)


def run_apply_requests(spark: SparkSession, args: Arguments) -> None:
    """Apply a request log to watchlists, notes, reports and visit cursors."""
    inputs = Inputs(spark, args.data)
    store = _store(spark, args)
    request_log = inputs.read(USER_REQUESTS)
    quotes = parse_quotes(inputs.read(PRICE_RESPONSES))
    retractions = inputs.read_optional(NOTE_RETRACTIONS)
    user_state.apply_user_requests(
        store, request_log, retractions, quotes, args.report_owner, args.report_model
    )


def run_digest(spark: SparkSession, args: Arguments) -> DataFrame:
    """List updates since each user's last visit and advance their visit cursors."""
    metrics = read_metrics(spark, args.store)
    headlines = read_signals(spark, args.store)
    return user_state.visit_digest(_store(spark, args), metrics, headlines, args.clock)


def run_index(spark: SparkSession, args: Arguments) -> None:
    """Build or update the approximate search index over the store's chunks."""
    store = _store(spark, args)
    if args.update and indexing.index_lag(store) is not None:
        indexing.update_vector_index(store)
    else:
        indexing.build_vector_index(
            store, store.table(CHUNKS).read(), not args.keep_vectors
        )


def run_search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Search the store by text. Its chunks must have been embedded with the configured encoder."""
    return ResearchClient(_store(spark, args)).search(
        args.text, args.ticker, args.limit, args.probes
    )


def run_learn_encoder(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train an encoder on the stored passages and compare it with the hashing encoder."""
    inputs = Inputs(spark, args.data)
    chunks = inputs.read(CHUNKS)
    eval_dfs = map(inputs.read_optional, (ARTICLES, SEARCH_REQUESTS))
    encoders = [learning.learn_encoder(chunks, args.target), HashingEncoder()]
    return learning.compare_encoders(encoders, chunks, *eval_dfs)


def run_repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Embed articles with missing or stale chunks, and delete orphaned chunks."""
    pages = Inputs(spark, args.data).read_spread(ARTICLE_PAGES)
    encoder = get_configured_encoder(spark)
    return repair.repair_search_table(_store(spark, args), pages, encoder, args.clock)


def run_reembed(spark: SparkSession, args: Arguments) -> None:
    """Re-embed all chunks with the configured encoder and write them to another store."""
    files = Inputs(spark, args.data).read(CHUNKS).inputFiles()
    indexing.reembed_chunks(
        Store(spark, args.target), files, get_configured_encoder(spark), args.clock
    )


def run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates a store table as files arrive in a data folder."""
    inputs = Inputs(spark, args.data)
    store = _store(spark, args)
    threshold = args.move_threshold
    chunking = _build_chunking(args)
    encoder = get_configured_encoder(spark)

    def read_quotes() -> DataFrame:
        return parse_quotes(inputs.read(PRICE_RESPONSES))

    job, sources, *extra_args = {
        "bars": (prices.stream_bars_upsert, [PRICE_RESPONSES]),
        "metrics": (prices.stream_metrics, [PRICE_RESPONSES]),
        "alerts": (prices.stream_move_alerts, [PRICE_RESPONSES], threshold),
        "signals": (
            signals.stream_signals,
            [PRICE_RESPONSES, NEWS_RESPONSES],
            threshold,
        ),
        "articles": (news.stream_news_upsert, [NEWS_RESPONSES]),
        "search-index": (news.stream_search_index, [NEWS_RESPONSES], chunking, encoder),
        "news-counts": (news.stream_news_counts, [NEWS_RESPONSES]),
        "watchlist": (requests.stream_watchlist_state, [USER_REQUESTS], read_quotes),
        "notes": (requests.stream_append_notes, [USER_REQUESTS]),
    }[args.job]
    streams = [inputs.stream(source, args.files_per_batch) for source in sources]
    job(store, *streams, *extra_args, interval=args.interval).awaitTermination()


def run_superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the store folders that are no longer referenced by any table."""
    for folder in Store(spark, args.store).superseded_folders():
        print(folder)


def _store(spark: SparkSession, args: Arguments) -> Store:
    return Store(spark, args.store, args.namespace)


def _build_chunking(args: Arguments) -> Chunking:
    return Chunking(
        args.chunk_size, args.chunk_overlap, max_chunks=args.max_chunks or None
    )


def _build_refresh_settings(spark: SparkSession, args: Arguments) -> RefreshSettings:
    return RefreshSettings(
        as_of=args.as_of,
        lookback_days=args.lookback_days,
        move_threshold=args.move_threshold,
        chunking=_build_chunking(args),
        encoder=get_configured_encoder(spark),
        fallback_tickers=args.fallback_tickers,
        max_tickers=args.max_tickers,
        articles_per_ticker=args.articles_per_ticker,
        learn_boilerplate=args.bodies == "learnt",
    )


def _add_processing_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("grading and chunking").add_argument
    add("--move-threshold", type=float, default=MOVE_THRESHOLD)
    add("--chunk-size", type=int, default=Chunking.size)
    add("--chunk-overlap", type=int, default=Chunking.overlap)
    add(
        "--max-chunks", type=int, help="per article; default: as many as its text needs"
    )


def _add_scope_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("what a refresh covers").add_argument
    add(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    add("--lookback-days", type=int, default=LOOKBACK_DAYS)
    add("--fallback-tickers", default=FALLBACK_TICKERS)
    add("--max-tickers", type=int)
    add("--articles-per-ticker", type=int)


_FOLDER_HELP = {
    "data": "folder of input tables",
    "store": "folder of the serving tables",
    "run": "folder of one refresh's tables",
    "target": "folder to write to",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `handler` to the function that runs it."""
    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf", action="append", default=[], help="Spark setting as KEY=VALUE"
    )
    parser.add_argument("--model", help="folder of a pretrained or a learnt encoder")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        handler=None
    )

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, output=None)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_HELP[folder]
            )
        if "store" in folders or name == "refresh":
            subparser.add_argument(
                "--namespace", help="catalog namespace for the written tables"
            )
        if inspect.signature(handler).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="write the result here instead of showing it"
            )
            subparser.add_argument(
                "--format", choices=("parquet", "json"), default="parquet"
            )
        return subparser

    def add_clock_arg(subparser: argparse.ArgumentParser) -> None:
        now = datetime.now(UTC)
        subparser.add_argument(
            "--clock", type=datetime.fromisoformat, default=now, help="default: now"
        )

    query_parser = add_command("query", run_query, "data")
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--where", help="SQL condition on the result, such as one user's email"
    )

    add_command("bootstrap", run_bootstrap, "data", "store")
    add_command("backfill", run_backfill, "store")

    study_parser = add_command("study", run_study, "store")
    study_parser.add_argument("--move-threshold", type=float, default=MOVE_THRESHOLD)
    study_parser.add_argument(
        "--buckets", type=int, help="default: as many as shuffle partitions"
    )

    refresh_parser = add_command("refresh", run_refresh, "data", "run")
    refresh_parser.add_argument(
        "--watchlist", default="", help="store or JDBC URL; default: --data"
    )
    refresh_parser.add_argument(
        "--bodies",
        nargs="?",
        const="tagged",
        choices=("tagged", "learnt"),
        help="index page bodies: what tags mark as such, or what a site does not repeat",
    )
    _add_scope_args(refresh_parser)
    _add_processing_args(refresh_parser)

    publish_parser = add_command("publish", run_publish, "run", "store")
    publish_parser.add_argument(
        "--full-history", action="store_true", help="avoid warm-up values"
    )
    publish_parser.add_argument(
        "--adjust-splits", action="store_true", help="rescale older bars"
    )
    publish_parser.add_argument(
        "--skip-unchanged", action="store_true", help="write only real changes"
    )
    publish_parser.add_argument("--move-threshold", type=float, default=MOVE_THRESHOLD)
    add_clock_arg(publish_parser)

    add_command("export-sql", run_export_sql, "run", "target")

    catch_up_parser = add_command("catch-up", run_catch_up, "data", "store")
    catch_up_parser.add_argument(
        "--through", type=date.fromisoformat, help="last run date to make"
    )

    apply_parser = add_command("apply-requests", run_apply_requests, "data", "store")
    apply_parser.add_argument("--report-owner", default=DEFAULT_ACCOUNT)
    apply_parser.add_argument("--report-model", default=REPORT_MODEL)

    add_clock_arg(add_command("digest", run_digest, "store"))
    index_parser = add_command("index", run_index, "store")
    index_parser.add_argument(
        "--update", action="store_true", help="keep an existing index's centres"
    )
    index_parser.add_argument(
        "--keep-vectors", action="store_true", help="copy vectors instead of codes"
    )

    search_parser = add_command("search", run_search, "store")
    search_parser.add_argument("text")
    search_parser.add_argument("--ticker", default="")
    search_parser.add_argument("--limit", type=int, default=5)
    search_parser.add_argument(
        "--probes", type=int, help="use the index, probing this many cells"
    )

    add_command("learn-encoder", run_learn_encoder, "data", "target")
    add_clock_arg(add_command("reembed", run_reembed, "data", "target"))
    add_clock_arg(add_command("repair", run_repair, "data", "store"))

    stream_parser = add_command("stream", run_stream, "data", "store")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; default: stop when caught up"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    _add_processing_args(stream_parser)

    add_command("superseded", run_superseded, "store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, and show or write its result."""
    args = build_parser().parse_args(argv)
    if args.handler is None:
        for name, query in all_queries().items():
            print(f"{name:<27}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.getActiveSession() or build_session(args.master, conf)
    if args.model:
        spark.conf.set(MODEL_SETTING, args.model)
    result = args.handler(spark, args)
    if result is None:
        return
    if not args.output:
        result.show(truncate=60)
    elif args.format == "json":
        folder, name = posixpath.split(args.output.rstrip("/"))
        export_json(result, folder or ".", name)
    else:
        result.write.parquet(args.output)
