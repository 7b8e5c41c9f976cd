"""Test applying write requests to the user state tables. All accounts and notes are synthetic."""

import random
from decimal import Decimal

import pytest

from tests.builders import START, at, create_df, requests, collect_sorted_rows, table
from tickerloom.operators import lookups, notes, watchlist
from tickerloom.plans import user_state
from tickerloom.plans.reporting import rejections_spec
from tickerloom.schemas import (
    ARTICLES,
    METRICS,
    NOTE_RETRACTIONS,
    NOTES,
    REPORTS,
    SIGNALS,
    VISITS,
    WATCHLIST,
)

ANN, BOB = "ann@test.example", "bob@test.example"
WATCHLIST_REQUESTS = ["add_symbol", "preset_symbol", "remove_symbol"]
QUOTES_DDL = (
    "response_id bigint, symbol string, fetched_at timestamp, price decimal(12,2)"
)


@pytest.fixture(scope="module")
def scenario():
    """Generate a watchlist, a request log with many tied timestamps, and quotes (some failed)."""
    rng = random.Random(6)
    emails = [f"user{i}@test.example" for i in range(60)]
    initial_state = {
        (email, symbol): (rng.choice([None, Decimal(7)]), rng.choice([None, at(99)]))
        for email in emails
        for symbol in rng.sample(["A", "B", "C.D", "b"], 2)
    }
    request_log = [
        {
            "request_id": request_id,
            "requested_at": at(rng.randrange(12)),
            "email": rng.choice(emails),
            "surface": rng.choice(["web", "agent"]),
            "request_type": rng.choice(WATCHLIST_REQUESTS),
            "symbol": rng.choice(
                ["A", " a", "b\t", "B", "c.d", "", None, "ELEVENCHARS"]
            ),
        }
        for request_id in range(1_200)
    ]
    quotes = [
        (response_id, rng.choice("AB"), at(rng.randrange(2, 12)), price)
        for response_id, price in enumerate(
            [*map(Decimal, range(10, 22)), None, None, None, None]
        )
    ]
    return initial_state, request_log, quotes


def apply_requests_sequentially(initial_state, request_log, quotes):
    """Return the expected watchlist rows by applying requests one at a time in event-time order."""
    state = dict(initial_state)
    for request in sorted(
        request_log, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        symbol, requested_at = (request["symbol"] or "").strip().upper(), request[
            "requested_at"
        ]
        key, request_type = (request["email"], symbol), request["request_type"]
        is_web = request["surface"] == "web"
        if request_type == "remove_symbol":
            state.pop(key, None)
        elif not 1 <= len(symbol) <= 10:
            continue
        elif request_type == "preset_symbol":
            state.setdefault(key, (None, requested_at))
        elif symbol.isalpha() or not is_web:
            prior_quotes = [
                (t, i, p) for i, s, t, p in quotes if s == symbol and t <= requested_at
            ]
            price = max(prior_quotes)[2] if prior_quotes and is_web else None
            state[key] = (price or state.get(key, [None])[0], requested_at)
    return sorted(key + values for key, values in state.items())


def create_watchlist_df(spark, state):
    return create_df(
        spark, WATCHLIST.ddl, (key + values for key, values in state.items())
    )


@pytest.mark.parametrize(
    "job, request_types, is_priced",
    [
        (user_state.add_watchlist, ["add_symbol"], True),
        (user_state.seed_watchlist, ["preset_symbol"], False),
        (user_state.remove_watchlist, ["remove_symbol"], False),
        (user_state.replay_watchlist_requests, WATCHLIST_REQUESTS, True),
    ],
)
def test_watchlist_jobs_match_sequential_replay(
    spark, store, scenario, as_on_a_cluster, job, request_types, is_priced
):
    initial_state, request_log, quotes = scenario
    store.table(WATCHLIST).overwrite(create_watchlist_df(spark, initial_state))
    job_args = [create_df(spark, QUOTES_DDL, quotes)] if is_priced else []
    job(store, requests(spark, None, *request_log, *request_log[:300]), *job_args)
    job_requests = [row for row in request_log if row["request_type"] in request_types]
    assert collect_sorted_rows(
        store.table(WATCHLIST).read()
    ) == apply_requests_sequentially(initial_state, job_requests, quotes)


def test_compacted_events_replay_correctly_with_late_arrivals(spark, scenario):
    initial_state, request_log, quotes = scenario
    events_df = watchlist.stored_events(create_watchlist_df(spark, initial_state))
    for batch in (request_log[800:], request_log[:400], request_log[400:800]):
        requests_df = requests(spark, None, *batch)
        new_events_df = watchlist.request_events(
            requests_df, create_df(spark, QUOTES_DDL, quotes)
        )
        events_df = watchlist.compact_events(
            events_df.unionByName(new_events_df).checkpoint()
        ).checkpoint()
    assert events_df.count() < len(request_log) * 0.75
    assert collect_sorted_rows(
        watchlist.replay_events(events_df)
    ) == apply_requests_sequentially(initial_state, request_log, quotes)


def test_only_first_removal_of_existing_key_is_counted(spark, store):
    store.table(WATCHLIST).overwrite(
        table(spark, WATCHLIST, [{"email": ANN, "symbol": "A"}])
    )
    requests_df = requests(
        spark,
        "remove_symbol",
        {"symbol": "A"},
        {"symbol": " a", "requested_at": START},
        {"symbol": None},
        {"symbol": "A", "email": ANN.upper()},
    )
    result_df = user_state.remove_watchlist(store, requests_df.union(requests_df))
    assert collect_sorted_rows(result_df, "request_id", "removed") == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 0),
    ]


def stored_notes(spark, *rows):
    defaults = {"email": ANN, "ticker": "A", "note_text": "n", "author": "human"}
    return table(spark, NOTES, rows, created_at=START, **defaults)


def test_append_notes_assigns_ids_in_request_order_and_is_idempotent(spark, store):
    store.table(NOTES).overwrite(stored_notes(spark, {"note_id": 7}))
    requests_df = requests(
        spark,
        "save_note",
        {
            "note_text": " later\n",
            "symbol": " b",
            "surface": "web",
            "requested_at": at(50),
        },
        {"note_text": "no ticker"},
        {"note_text": "no ticker", "surface": "web"},
        {"note_text": "\xa0", "symbol": "B"},
    )
    for _ in range(2):
        notes_df = user_state.append_notes(store, requests_df.union(requests_df))
        assert collect_sorted_rows(
            notes_df, "note_id", "ticker", "note_text", "author"
        ) == [
            (7, "A", "n", "human"),
            (8, "", "no ticker", "agent"),
            (9, "B", "later", "human"),
        ]
    rejected_df = store.table(rejections_spec("notes")).read()
    assert collect_sorted_rows(rejected_df, "request_id", "reason") == [
        (3, "blank_ticker"),
        (4, "blank_text"),
    ]


def test_only_owner_can_delete_note_and_id_is_not_reused(spark, store):
    store.table(NOTES).overwrite(stored_notes(spark, {"note_id": 1}, {"note_id": 2}))
    rows = [
        {"note_id": 1, "email": BOB},
        {"note_id": 2},
        {"note_id": 2},
        {"note_id": None},
    ]
    result_df = user_state.delete_notes(store, requests(spark, "delete_note", *rows))
    assert collect_sorted_rows(result_df.filter("deleted"), "request_id") == [(2,)]
    assert result_df.count() == 4
    notes_df = user_state.append_notes(
        store, requests(spark, "save_note", {"note_text": "new"})
    )
    assert collect_sorted_rows(notes_df, "note_id") == [(1,), (3,)]


def test_replayed_request_does_not_restore_deleted_note(spark, store):
    save_request_df = requests(spark, "save_note", {"note_text": "short-lived"})
    user_state.append_notes(store, save_request_df)
    user_state.delete_notes(store, requests(spark, "delete_note", {"note_id": 1}))
    assert user_state.append_notes(store, save_request_df).isEmpty()


def test_list_notes_returns_only_notes_owned_by_caller(spark):
    notes_df = stored_notes(
        spark,
        {"note_id": 1},
        {"note_id": 2, "ticker": ""},
        {"note_id": 3, "ticker": "B", "created_at": at(1)},
        {"note_id": 4, "email": ANN.upper()},
    )
    requests_df = requests(
        spark, "get_notes", {}, {"symbol": "a "}, {"row_limit": -1}, {"email": BOB}
    )
    result_df = lookups.list_notes(requests_df, notes_df)
    assert collect_sorted_rows(result_df, "request_id", "rank", "note_id") == [
        (1, 1, 3),
        (1, 2, 1),
        (1, 3, 2),
        (2, 1, 1),
    ]


def test_append_reports_sets_configured_owner_and_stores_citations_as_json(
    spark, store
):
    citations = {
        None: "[]",
        "": "[]",
        ' {"a": 1} ': ' {"a": 1} ',
        "42": "42",
        " ": '[" "]',
        '[2] the "Öl" memo\n📈': '["[2] the \\"Öl\\" memo\\n📈"]',
    }
    rows = [
        {"symbol": "a", "question": "", "answer": "A", "citations": c}
        for c in citations
    ]
    requests_df = requests(
        spark, "save_report", *rows, {"symbol": "A", "question": "Q"}
    )
    reports_df = user_state.append_reports(store, requests_df, BOB, "model")
    assert collect_sorted_rows(
        reports_df, "report_id", "email", "ticker", "citations"
    ) == [
        (report_id, BOB, "A", text)
        for report_id, text in enumerate(citations.values(), 1)
    ]
    assert collect_sorted_rows(
        store.table(rejections_spec("reports")).read(), "reason"
    ) == [("no_answer",)]


def test_citations_are_decoded_once_and_resolve_to_lowest_article_id(spark):
    texts = [
        '["u", 5, null, "", ["u"], "gone"]',
        '"[\\"u\\"]"',
        '"2025 filing"',
        '["u"] x',
        None,
    ]
    rows = [
        {"report_id": report_id, "citations": text}
        for report_id, text in enumerate(texts, 1)
    ]
    reports_df = table(spark, REPORTS, rows, email=ANN, ticker="A", created_at=START)
    decoded = [
        text
        for _, text in collect_sorted_rows(
            notes.list_reports(reports_df), "rank", "citations"
        )
    ]
    assert decoded == [texts[0], '["u"]', *texts[2:]]

    article_rows = [("b", "A", "u"), ("a", "B", "u"), ("c", "A", "")]
    articles_df = table(
        spark,
        ARTICLES,
        [dict(zip(("id", "ticker", "article_url"), row)) for row in article_rows],
    )
    assert collect_sorted_rows(
        notes.citation_sources(reports_df, articles_df).drop("publisher_name")
    ) == [
        (1, 0, "u", "a", False),
        (1, 3, "", None, None),
        (1, 5, "gone", None, None),
        (2, 0, "u", "a", False),
    ]


def test_visit_overwrites_cursor_unconditionally(spark, store):
    store.table(VISITS).overwrite(
        create_df(spark, VISITS.ddl, [(ANN, at(99)), ("other", START)])
    )
    visits_df = user_state.advance_visits(
        store, requests(spark, "visit", {}, {}, {"email": BOB})
    )
    assert collect_sorted_rows(visits_df) == [
        (ANN, at(2)),
        (BOB, at(3)),
        ("other", START),
    ]


def test_digest_reads_cursors_before_advancing_them(spark, store):
    store.table(VISITS).overwrite(
        create_df(spark, VISITS.ddl, [(ANN, START), ("other", START)])
    )
    watchlist_df = table(spark, WATCHLIST, [{"email": ANN}, {"email": BOB}], symbol="A")
    store.table(WATCHLIST).overwrite(watchlist_df)
    metrics_df = table(
        spark, METRICS, [{"ticker": "A", "bar_date": START.date(), "daily_return": 0.5}]
    )
    now = at(10**6)
    digest_df = user_state.visit_digest(
        store, metrics_df, table(spark, SIGNALS, []), now
    )
    assert collect_sorted_rows(store.table(VISITS).read()) == [
        (ANN, now),
        (BOB, now),
        ("other", START),
    ]
    assert collect_sorted_rows(digest_df, "email", "since") == [
        (ANN, START),
        (BOB, None),
    ]


def test_note_replay_applies_requests_in_event_time_order_and_is_idempotent(
    spark, store
):
    existing_note = {"note_id": 10, "email": ANN, "created_at": at(99)}
    store.table(NOTES).overwrite(table(spark, NOTES, [existing_note]))
    save_request = {"request_type": "save_note", "symbol": "A", "note_text": "text"}

    def create_delete_request(note_id, **extra):
        return {"request_type": "delete_note", "note_id": note_id, **extra}

    request_log = [
        create_delete_request(10),
        create_delete_request(11),
        *[save_request] * 6,
        create_delete_request(12),
        create_delete_request(13, email=BOB),
    ]
    requests_df = requests(spark, None, *request_log)
    retraction_rows = [
        (at(6), ANN, 6),
        (at(6), ANN, 7),
        (at(9), ANN.upper(), 8),
        (at(9), ANN, None),
    ]
    retractions_df = create_df(
        spark,
        NOTE_RETRACTIONS.ddl,
        [(n, *row) for n, row in enumerate(retraction_rows)],
    )
    for _ in range(2):
        notes_df = user_state.replay_note_requests(store, requests_df, retractions_df)
        assert collect_sorted_rows(notes_df, "note_id") == [(11,), (13,), (15,), (16,)]
