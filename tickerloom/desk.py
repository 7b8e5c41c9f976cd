"""Per-user client for querying and updating a store from notebooks and services."""

import secrets
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickerloom.functions.encoders import get_configured_encoder
from tickerloom.functions.text import clean_symbol
from tickerloom.operators import dashboard, lookups, notes, search, watchlist
from tickerloom.operators.approx_search import approx_vector_topk
from tickerloom.operators.joins import semi_join_keys
from tickerloom.plans import user_state
from tickerloom.plans.indexing import open_vector_index
from tickerloom.schemas import (
    ARTICLES,
    CHUNKS,
    METRICS,
    NOTES,
    PRICE_RESPONSES,
    REPORTS,
    SEARCH_REQUESTS,
    SIGNALS,
    USER_REQUESTS,
    WATCHLIST,
    TableSpec,
)
from tickerloom.settings import DEFAULT_ACCOUNT, REPORT_MODEL
from tickerloom.sources.responses import parse_quotes
from tickerloom.sources.store import Store


@dataclass(frozen=True)
class ResearchClient:
    """Client that runs each call as a single-row request log, matching batch semantics.

    `surface` is 'agent' or 'web'. It determines the default limits, how strictly symbols and notes
    are validated, and a note's author. A request that a batch job would reject raises `ValueError`.
    """

    store: Store
    email: str = DEFAULT_ACCOUNT
    surface: str = "agent"

    def metrics(self, ticker: str, days: int | None = None) -> DataFrame:
        """Return a ticker's recent metrics, newest first."""
        request = self._request("get_metrics", symbol=ticker, row_limit=days)
        return _order_by_rank(
            lookups.recent_metrics(request, self._of_tickers(METRICS, ticker))
        )

    def compare(self, tickers: str, days: int | None = None) -> DataFrame:
        """Compare comma-separated tickers, ordered by period return descending."""
        request = self._request("compare", symbol=tickers, row_limit=days)
        _raise_if_rejected(lookups.empty_comparisons(request))
        return _order_by_rank(
            lookups.compare_tickers(request, self._of_tickers(METRICS, tickers))
        )

    def signals(self, ticker: str = "", limit: int | None = None) -> DataFrame:
        """Return the headlines that best explain price moves, optionally filtered by ticker."""
        request = self._request("get_signals", symbol=ticker, row_limit=limit)
        return _order_by_rank(
            lookups.ticker_signals(request, self._of_tickers(SIGNALS, ticker))
        )

    def search(
        self, text: str, ticker: str = "", limit: int = 5, probes: int | None = None
    ) -> DataFrame:
        """Return the passages most similar to `text`.

        Search is exact by default; set `probes` for approximate search over that many index cells.
        Fails if the chunks were not embedded with the configured encoder.
        """
        if not text.strip():
            raise ValueError("the request was rejected: blank_text")
        request = self._row(SEARCH_REQUESTS, query_id=0, query_text=text, ticker=ticker)
        index = open_vector_index(self.store) if probes else None
        chunks = index.members if index else self._read(CHUNKS)
        query = search.embed_questions(
            request, chunks, get_configured_encoder(self.store.spark)
        )
        if index:
            hits = approx_vector_topk(index, query, limit, probes, carry=["chunk_text"])
        else:
            hits = search.vector_topk(chunks, query, limit, carry=["chunk_text"])
        return _order_by_rank(
            search.enrich_hits(hits, self._read(ARTICLES), *search.SOURCE_COLUMNS)
        )

    def watchlist(self) -> DataFrame:
        """Return the user's watchlist with the latest metrics for each symbol."""
        watchlist_df = self._own(WATCHLIST)
        metrics = semi_join_keys(
            self._read(METRICS), watchlist_df.selectExpr("symbol AS ticker")
        )
        return dashboard.watchlist_snapshot(watchlist_df, metrics).orderBy("symbol")

    def notes(self, ticker: str = "", limit: int | None = None) -> DataFrame:
        """Return the user's latest notes, optionally filtered by ticker."""
        request = self._request("get_notes", symbol=ticker, row_limit=limit)
        return _order_by_rank(lookups.list_notes(request, self._own(NOTES)))

    def reports(self) -> DataFrame:
        """Return the user's latest reports."""
        return _order_by_rank(notes.list_reports(self._own(REPORTS)))

    def visit(self) -> DataFrame:
        """Return price moves and headlines since the last visit and advance the user's cursor."""
        metrics = self._read(METRICS)
        signals = self._read(SIGNALS)
        digest = user_state.visit_digest(
            self.store, metrics, signals, _now(), self.email
        )
        return digest.orderBy("section", "rank")

    def add_symbol(self, symbol: str, quotes: DataFrame | None = None) -> None:
        """Add a symbol to the watchlist.

        On the web surface, its price is looked up in `quotes`, the output of `parse_quotes`.
        """
        request = self._request("add_symbol", symbol=symbol)
        _raise_if_rejected(watchlist.rejected_symbols(request, "add_symbol"))
        if quotes is None:
            quotes = parse_quotes(self._read(PRICE_RESPONSES))
        user_state.add_watchlist(self.store, request, quotes)

    def remove_symbol(self, symbol: str) -> bool:
        """Remove a symbol from the watchlist and return whether it was present."""
        request = self._request("remove_symbol", symbol=symbol)
        return user_state.remove_watchlist(self.store, request).first().removed > 0

    def save_note(self, ticker: str, text: str) -> int:
        """Save a note and return its id."""
        request = self._request("save_note", symbol=ticker, note_text=text)
        _raise_if_rejected(notes.draft_notes(request))
        saved_notes = user_state.append_notes(self.store, request)
        return semi_join_keys(saved_notes, request.select("request_id")).first().note_id

    def delete_note(self, note_id: int) -> bool:
        """Delete one of the user's notes and return whether it existed."""
        request = self._request("delete_note", note_id=note_id)
        return user_state.delete_notes(self.store, request).first().deleted

    def save_report(
        self,
        ticker: str,
        question: str,
        answer: str,
        citations: str = "",
        model: str = REPORT_MODEL,
    ) -> int:
        """Save a report for this client's user and return its id."""
        request = self._request(
            "save_report",
            symbol=ticker,
            question=question,
            answer=answer,
            citations=citations,
        )
        _raise_if_rejected(notes.draft_reports(request, self.email, model))
        saved_reports = user_state.append_reports(
            self.store, request, self.email, model
        )
        return (
            semi_join_keys(saved_reports, request.select("request_id"))
            .first()
            .report_id
        )

    def _read(self, spec: TableSpec) -> DataFrame:
        return self.store.table(spec).read()

    def _own(self, spec: TableSpec) -> DataFrame:
        return self._read(spec).filter(col("email") == self.email)

    def _of_tickers(self, spec: TableSpec, tickers: str) -> DataFrame:
        """Read the rows for the comma-separated `tickers`, or all rows if it is blank."""
        symbols = [clean_symbol(lit(ticker)) for ticker in tickers.split(",")]
        df = self._read(spec)
        return df.filter(col("ticker").isin(symbols)) if tickers.strip() else df

    def _row(self, spec: TableSpec, **values: object) -> DataFrame:
        columns = spec.columns.items()
        return self.store.spark.range(1, numPartitions=1).select(
            *(
                lit(values.get(name)).cast(data_type).alias(name)
                for name, data_type in columns
            )
        )

    def _request(self, request_type: str, **fields: object) -> DataFrame:
        return self._row(
            USER_REQUESTS,
            # Use a negative id so this is never treated as a duplicate of a logged request.
            request_id=~secrets.randbits(63),
            requested_at=_now(),
            email=self.email,
            surface=self.surface,
            request_type=request_type,
            **fields,
        )


def _now() -> datetime:
    return datetime.now(UTC)


def _order_by_rank(df: DataFrame) -> DataFrame:
    return df.drop("request_id", "query_id").orderBy("rank")


def _raise_if_rejected(validation_df: DataFrame) -> None:
    if rejected := validation_df.filter("reason IS NOT NULL").first():
        raise ValueError(f"the request was rejected: {rejected.reason}")
