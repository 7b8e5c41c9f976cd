"""Streaming jobs that process user requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators import watchlist
from tickerloom.operators.joins import semi_join_keys
from tickerloom.operators.merge import replace
from tickerloom.operators.symbols import distinct_symbols
from tickerloom.plans.reporting import report_rejections
from tickerloom.plans.together import run_concurrently
from tickerloom.plans.user_state import append_notes
from tickerloom.schemas import WATCHLIST, TableSpec
from tickerloom.scratch import materialize
from tickerloom.sources.store import Store
from tickerloom.streaming.runner import start

# Compacted event log: the events that determine each requested key's state, including removals.
WATCHLIST_EVENTS = TableSpec(
    "watchlist_events",
    {
        "email": "string",
        "symbol": "string",
        "request_type": "string",
        "requested_at": "timestamp",
        "request_id": "bigint",
        "price": WATCHLIST.columns["latest_price"],
    },
    partitioning=WATCHLIST.partitioning,
)


def stream_watchlist_state(
    store: Store,
    requests: DataFrame,
    read_quotes: Callable[[], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Update watchlists by applying requests in event-time order, regardless of arrival order.

    Quotes are reloaded for each batch so that a long-running job picks up new ones.
    """
    key_cols = WATCHLIST.key

    def apply_events(batch_df: DataFrame) -> None:
        watchlist_table = store.table(WATCHLIST)
        event_log = store.table(WATCHLIST_EVENTS)
        added_symbols_df = materialize(
            distinct_symbols(batch_df.filter("request_type = 'add_symbol'"))
        )
        new_events_df = materialize(
            watchlist.request_events(
                batch_df, semi_join_keys(read_quotes(), added_symbols_df)
            )
        )
        keys_df = materialize(new_events_df.select(*key_cols).distinct())
        logged_events_df = semi_join_keys(event_log.read_around(keys_df), keys_df)
        # On the first request for a key, seed the event log with its existing row.
        unlogged_keys_df = keys_df.join(logged_events_df, key_cols, "left_anti")
        seed_df = watchlist_table.read_around(keys_df).join(
            unlogged_keys_df, key_cols, "left_semi"
        )
        prior_events_df = logged_events_df.unionByName(watchlist.stored_events(seed_df))
        events_df = materialize(
            watchlist.compact_events(prior_events_df.unionByName(new_events_df))
        )
        # Commit the log first, so a retried batch never treats its own output as pre-existing rows.
        event_log.revise(keys_df, lambda df: replace(df, keys_df, events_df))
        watchlist_table.revise(
            keys_df, lambda df: replace(df, keys_df, watchlist.replay_events(events_df))
        )

    def process_batch(batch_df: DataFrame) -> None:
        rejected_df = watchlist.rejected_symbols(
            batch_df, "add_symbol", "preset_symbol"
        )
        run_concurrently(
            store.spark,
            [
                lambda: apply_events(batch_df),
                lambda: report_rejections(store, "watchlist", rejected_df),
            ],
        )

    return start("watchlist", requests, store, process_batch, interval)


def stream_append_notes(
    store: Store, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each valid note exactly once. An id never changes once it is written."""
    return start(
        "notes",
        requests,
        store,
        lambda batch_df: append_notes(store, batch_df),
        interval,
    )
