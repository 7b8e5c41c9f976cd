"""Apply batches of logged write requests to the user tables.

Each job takes the full request log and filters it to the request types it handles. Unless noted
otherwise, it returns the updated table.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickerloom.functions.times import instant
from tickerloom.operators import dashboard, notes, watchlist
from tickerloom.operators.joins import anti_join_keys, semi_join_keys
from tickerloom.operators.merge import deletion_results
from tickerloom.plans.merging import merge_into
from tickerloom.plans.reporting import report_rejections
from tickerloom.plans.together import run_concurrently
from tickerloom.schemas import NOTES, REPORTS, VISITS, WATCHLIST, TableSpec
from tickerloom.scratch import materialize
from tickerloom.settings import DEFAULT_ACCOUNT, REPORT_MODEL
from tickerloom.sources.store import Store, Table


def _write_and_report_rejections(
    store: Store, job_name: str, rejected: DataFrame, write: Callable[[], DataFrame]
) -> DataFrame:
    return run_concurrently(
        store.spark, [write, lambda: report_rejections(store, job_name, rejected)]
    )[0]


def add_watchlist(store: Store, requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Apply add requests. Web requests set the price; agent requests upsert without setting it."""

    def write() -> DataFrame:
        add_events = watchlist.add_events(requests, quotes)
        return store.table(WATCHLIST).revise(
            add_events.select(*WATCHLIST.key),
            lambda existing: watchlist.apply_adds(existing, add_events),
        )

    rejected = watchlist.rejected_symbols(requests, "add_symbol")
    return _write_and_report_rejections(store, "watchlist", rejected, write)


def seed_watchlist(store: Store, requests: DataFrame) -> DataFrame:
    """Append presets whose keys are not in the table, without rewriting existing rows."""
    table = store.table(WATCHLIST)
    return table.append(
        watchlist.absent_presets(table.read(), watchlist.preset_events(requests))
    )


def remove_watchlist(store: Store, requests: DataFrame) -> DataFrame:
    """Apply removal requests. Returns each request with its deleted row count in `removed`."""
    table = store.table(WATCHLIST)
    removals = watchlist.removal_events(requests)
    results = deletion_results(table.read(), removals, WATCHLIST.key)
    table.revise(
        removals.select(*WATCHLIST.key),
        lambda existing: watchlist.apply_removals(existing, removals),
    )
    return results.selectExpr("request_id", *WATCHLIST.key, "int(hit) AS removed")


def replay_watchlist_requests(
    store: Store, requests: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Apply adds, presets and removals together, in request order."""

    def write() -> DataFrame:
        events = materialize(watchlist.request_events(requests, quotes))
        return store.table(WATCHLIST).revise(
            events.select(*WATCHLIST.key),
            lambda existing: watchlist.replay_events(
                watchlist.stored_events(existing).unionByName(events)
            ),
        )

    rejected = watchlist.rejected_symbols(requests, "add_symbol", "preset_symbol")
    return _write_and_report_rejections(store, "watchlist", rejected, write)


def with_request_ids(spec: TableSpec) -> TableSpec:
    """Return the spec with a `request_id` column, used to detect duplicate requests."""
    return spec.with_columns(request_id="bigint")


def _tombstone_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the tombstone table, which prevents replays from restoring deleted rows."""
    columns = {"request_id": "bigint", "created_at": "timestamp"}
    return TableSpec(f"{spec.name}_deleted", columns, partitioning=spec.partitioning)


def _last_assigned_id(table: Table) -> int:
    """Return the highest ID ever assigned. Writes record it so that deleted IDs are not reused."""
    if "last_id" in table.notes():
        return table.notes()["last_id"]
    return table.read().agg(F.max(*table.spec.key)).first()[0] or 0


def _append_with_ids(
    store: Store, spec: TableSpec, job_name: str, drafts: DataFrame
) -> DataFrame:
    """Assign IDs to valid drafts and append them, skipping requests that were already applied."""
    table = store.table(with_request_ids(spec))

    def write() -> DataFrame:
        new_drafts = notes.accepted(drafts)
        for applied_table in filter(
            Table.exists, (table, store.table(_tombstone_spec(spec)))
        ):
            # A duplicate request has the same timestamp, so scan only those month partitions.
            applied_requests = applied_table.read_around(
                drafts.select("created_at")
            ).filter("request_id IS NOT NULL")
            new_drafts = new_drafts.join(applied_requests, "request_id", "left_anti")
        last_id = _last_assigned_id(table)
        rows_with_ids = notes.assign_ids(new_drafts, *spec.key, last_id)
        return table.append(rows_with_ids, {"last_id": last_id + rows_with_ids.count()})

    rejected = drafts.filter("reason IS NOT NULL").withColumnRenamed(
        "created_at", "requested_at"
    )
    return _write_and_report_rejections(store, job_name, rejected, write)


def append_notes(store: Store, requests: DataFrame) -> DataFrame:
    """Append valid notes, skipping requests that were already applied."""
    return _append_with_ids(store, NOTES, "notes", notes.draft_notes(requests))


def append_reports(
    store: Store, requests: DataFrame, owner: str, model_name: str
) -> DataFrame:
    """Append the agent's reports under `owner`, skipping requests that were already applied."""
    drafts = notes.draft_reports(requests, owner, model_name)
    return _append_with_ids(store, REPORTS, "reports", drafts)


def delete_notes(store: Store, requests: DataFrame) -> DataFrame:
    """Delete notes at their owner's request. Returns each request with a `deleted` flag."""
    table = store.table(with_request_ids(NOTES))
    delete_requests = requests.filter("request_type = 'delete_note'")
    keys_to_delete = delete_requests.select("email", "note_id")
    results = deletion_results(table.read(), delete_requests, keys_to_delete.columns)
    _drop_notes(store, keys_to_delete)
    return results.withColumnRenamed("hit", "deleted")


def _drop_notes(store: Store, doomed: DataFrame) -> DataFrame:
    table = store.table(with_request_ids(NOTES))
    if table.exists():
        appended_notes = table.read().filter("request_id IS NOT NULL")
        store.table(_tombstone_spec(NOTES)).append(
            semi_join_keys(appended_notes, doomed)
        )
    metadata = {"last_id": _last_assigned_id(table)}
    return table.revise(
        doomed, lambda existing: anti_join_keys(existing, doomed), metadata
    )


def replay_note_requests(
    store: Store, requests: DataFrame, retractions: DataFrame
) -> DataFrame:
    """Save, delete and retract notes as if the requests were applied sequentially.

    Deletions never affect ID assignment, so all notes are assigned IDs first. Notes that their
    owner later deleted or retracted are then dropped.
    """
    saved_notes = append_notes(store, requests)
    return _drop_notes(
        store, materialize(notes.deleted_notes(saved_notes, requests, retractions))
    )


def advance_visits(store: Store, requests: DataFrame) -> DataFrame:
    """Upsert each visiting user's `last_seen_at` cursor with the time of their latest visit."""
    visits = requests.filter("request_type = 'visit'").groupBy("email")
    return merge_into(
        store.table(VISITS), visits.agg(F.max("requested_at").alias("last_seen_at"))
    )


def apply_user_requests(
    store: Store,
    requests: DataFrame,
    retractions: DataFrame,
    quotes: DataFrame,
    owner: str = DEFAULT_ACCOUNT,
    model_name: str = REPORT_MODEL,
) -> None:
    """Apply a log of mixed writes to all four user tables. Rerun to recover from a failure."""
    run_concurrently(
        store.spark,
        [
            lambda: replay_watchlist_requests(store, requests, quotes),
            lambda: replay_note_requests(store, requests, retractions),
            lambda: append_reports(store, requests, owner, model_name),
            lambda: advance_visits(store, requests),
        ],
    )


def visit_digest(
    store: Store,
    metrics: DataFrame,
    signals: DataFrame,
    now: datetime,
    email: str | None = None,
) -> DataFrame:
    """Return a digest of activity since each user's last visit and advance their cursor to `now`.

    Covers every user with a watchlist, or only `email` if given. The digest is materialized first,
    so no cursor is updated if computing it fails.
    """
    watched = store.table(WATCHLIST).read()
    visits = store.table(VISITS)
    visitors = watched.select("email").distinct()
    if email is not None:
        watched = watched.filter(col("email") == email)
        visitors = store.spark.range(1).select(lit(email).alias("email"))
    digest = materialize(
        dashboard.visit_digest(watched, visits.read(), metrics, signals)
    )
    merge_into(visits, visitors.withColumn("last_seen_at", instant(now)))
    return digest
