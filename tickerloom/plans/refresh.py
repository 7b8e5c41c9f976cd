"""Weekday refresh job that builds five analytic tables from landed responses.

Each stage overwrites its table and the next stage reads it back, so every stage is computed once
and losing an executor recomputes at most one stage.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tickerloom.operators import ingest
from tickerloom.operators.audits import table_counts
from tickerloom.operators.features import ticker_metrics
from tickerloom.operators.joins import semi_join_keys
from tickerloom.operators.passages import (
    chunk_articles,
    cut_articles,
    embed_chunks,
    extract_bodies,
    source_text,
)
from tickerloom.operators.signals import news_price_signals
from tickerloom.operators.symbols import numbered_universe, watched_symbols
from tickerloom.plans.reporting import (
    CUT_ARTICLES,
    bodies_without_boilerplate,
    log_cut_articles,
    log_reason_counts,
)
from tickerloom.plans.together import run_concurrently
from tickerloom.schemas import (
    QUARANTINE,
    RUN_ARTICLES,
    RUN_BARS,
    RUN_CHUNKS,
    RUN_METRICS,
    RUN_SIGNALS,
    RUN_TABLES,
)
from tickerloom.scratch import materialize, stage
from tickerloom.settings import RefreshSettings
from tickerloom.sources.responses import (
    extract_article_records,
    extract_bar_records,
    unusable,
    filter_valid_records,
)
from tickerloom.sources.store import Store


class NoBarsError(RuntimeError):
    """No valid bars were received, which indicates a broken feed rather than a quiet market."""


def _require_bars(bars: DataFrame) -> None:
    if bars.isEmpty():
        raise NoBarsError(
            "no usable bars in the lookback window; the tables were left as they are"
        )


def load_bars(
    store: Store, responses: DataFrame, settings: RefreshSettings
) -> DataFrame:
    """Overwrite the bars table from price responses, or raise `NoBarsError` if they have no bars."""
    bars = ingest.ingest_bars(responses, settings.as_of, settings.lookback_days)
    return store.table(RUN_BARS).overwrite(bars, check=_require_bars)


def load_news(store: Store, responses: DataFrame) -> DataFrame:
    """Overwrite the article table from news responses."""
    return store.table(RUN_ARTICLES).overwrite(ingest.ingest_news(responses))


def refresh_metrics(store: Store, bars: DataFrame) -> DataFrame:
    """Overwrite the metrics table with features computed only from `bars`."""
    return store.table(RUN_METRICS).overwrite(ticker_metrics(bars))


def refresh_signals(
    store: Store, articles: DataFrame, metrics: DataFrame, settings: RefreshSettings
) -> DataFrame:
    """Overwrite the signals table."""
    signals = news_price_signals(articles, metrics, settings.move_threshold)
    return store.table(RUN_SIGNALS).overwrite(signals)


def refresh_chunks(
    store: Store,
    articles: DataFrame,
    pages: DataFrame | None,
    settings: RefreshSettings,
) -> DataFrame:
    """Overwrite the chunk table. Without `pages`, chunks come from title and description.

    If a chunk limit is set, truncated articles are recorded in the `cut_articles` table.
    """
    texts, chunking = articles, settings.chunking
    if pages is not None:
        extract_without_boilerplate = partial(bodies_without_boilerplate, store)
        extract = (
            extract_without_boilerplate
            if settings.learn_boilerplate
            else extract_bodies
        )
        texts = source_text(articles, pages, extract)
        texts = texts if chunking.max_chunks is None else materialize(texts)

    def report_truncated_articles() -> None:
        report_table = store.table(CUT_ARTICLES)
        if chunking.max_chunks is not None or report_table.exists():
            log_cut_articles(report_table.overwrite(cut_articles(texts, chunking)))

    chunks = embed_chunks(chunk_articles(texts, chunking), settings.encoder)
    write_chunks = partial(store.table(RUN_CHUNKS).overwrite, chunks)
    return run_concurrently(store.spark, [write_chunks, report_truncated_articles])[0]


def signal_refresh(
    store: Store, prices: DataFrame, news: DataFrame, settings: RefreshSettings
) -> DataFrame:
    """Overwrite the bars, metrics, articles and signals tables, but not the chunk table."""
    metrics, articles = run_concurrently(
        store.spark,
        [
            lambda: refresh_metrics(store, load_bars(store, prices, settings)),
            lambda: load_news(store, news),
        ],
    )
    return refresh_signals(store, articles, metrics, settings)


def quarantine_responses(store: Store, prices: DataFrame, news: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with all invalid responses and response elements."""
    return store.table(QUARANTINE).overwrite(
        unusable(extract_bar_records(prices), extract_article_records(news))
    )


def refresh_tables(
    store: Store,
    prices: DataFrame,
    news: DataFrame,
    settings: RefreshSettings,
    pages: DataFrame | None = None,
) -> None:
    """Overwrite all five tables and quarantine invalid records.

    Invalid records pass through deduplication with the valid ones, so responses are parsed once.
    If there are no valid bars, the job fails before overwriting any table.
    """
    is_invalid = isnotnull("reason")
    bar_filter = ingest.in_lookback(settings.as_of, settings.lookback_days) | is_invalid
    bars, articles = run_concurrently(
        store.spark,
        [
            lambda: stage(
                ingest.dedupe_bars(extract_bar_records(prices).filter(bar_filter))
            ),
            lambda: stage(ingest.dedupe_news(_article_deliveries(news, settings))),
        ],
    )
    _require_bars(filter_valid_records(bars))
    dated_articles = ingest.with_source_text(
        ingest.with_publication_date(filter_valid_records(articles))
    )

    def write_bars_and_metrics() -> DataFrame:
        return refresh_metrics(
            store, store.table(RUN_BARS).overwrite(filter_valid_records(bars))
        )

    def write_articles_and_chunks() -> DataFrame:
        written_articles = store.table(RUN_ARTICLES).overwrite(dated_articles)
        refresh_chunks(store, written_articles, pages, settings)
        return written_articles

    def write_quarantine() -> None:
        table = store.table(QUARANTINE)
        log_reason_counts(
            "unusable responses",
            table.overwrite(unusable(bars, articles)),
            table.location,
        )

    metrics, documents, _ = run_concurrently(
        store.spark,
        [write_bars_and_metrics, write_articles_and_chunks, write_quarantine],
    )
    refresh_signals(store, documents, metrics, settings)


def _article_deliveries(news: DataFrame, settings: RefreshSettings) -> DataFrame:
    records = extract_article_records(news)
    if settings.articles_per_ticker is None:
        return records
    records = materialize(records)
    latest_articles = ingest.latest_news(
        records.filter("reason IS NULL"), settings.articles_per_ticker
    )
    return records.filter("reason IS NOT NULL").unionByName(
        latest_articles.drop("rank")
    )


def market_refresh(
    store: Store,
    read_watchlist: Callable[[], DataFrame],
    prices: DataFrame,
    news: DataFrame,
    settings: RefreshSettings,
    pages: DataFrame | None = None,
) -> DataFrame:
    """Refresh the five tables for the watched tickers and return each table's row count."""
    universe = watched_symbols(read_watchlist)
    if universe is None or settings.max_tickers is not None:
        fallback = settings.fallback_tickers
        max_tickers = settings.max_tickers
        universe = materialize(
            numbered_universe(store.spark, universe, fallback, max_tickers)
        )
    tickers = universe.selectExpr("symbol AS ticker")
    refresh_tables(
        store,
        semi_join_keys(prices, tickers),
        semi_join_keys(news, tickers),
        settings,
        pages,
    )
    return table_counts({spec.name: store.table(spec).read() for spec in RUN_TABLES})
