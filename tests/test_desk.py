"""Tests for the per-user ResearchClient API, using synthetic accounts, notes and reports."""

from dataclasses import replace

import pytest

from tests.builders import bars, day, noon, collect_sorted_rows, table
from tickerloom.desk import ResearchClient
from tickerloom.plans.bootstrap import metrics_history, signals_history
from tickerloom.schemas import ARTICLES, METRICS, SIGNALS, VISITS, WATCHLIST


@pytest.fixture
def desk(spark, store):
    metrics_df = metrics_history(bars(spark, A=[100, 110, 110], B=[100, 96]))
    articles = [
        {"id": ticker, "ticker": ticker, "published_utc": noon(2)} for ticker in "AB"
    ]
    seeds = {
        METRICS.name: metrics_df,
        SIGNALS.name: signals_history(table(spark, ARTICLES, articles), metrics_df),
        WATCHLIST.name: table(
            spark, WATCHLIST, [{"email": "bob@test.example", "symbol": "B"}]
        ),
    }
    return ResearchClient(replace(store, seeds=seeds), "ann@test.example")


def test_market_queries_return_results_and_reject_blank_input(desk):
    assert [row.bar_date for row in desk.metrics(" a", days=2).collect()] == [
        day(3),
        day(2),
    ]
    assert [row.ticker for row in desk.compare("b, a").collect()] == ["A", "B"]
    assert [row.article_id for row in desk.signals().collect()] == ["A", "B"]
    assert collect_sorted_rows(desk.signals("b"), "daily_return_pct") == [(-4.0,)]
    with pytest.raises(ValueError, match="no_tickers"):
        desk.compare(" , ")
    with pytest.raises(ValueError, match="blank_text"):
        desk.search("\t")


def test_visit_is_recorded_when_watchlist_is_empty(desk):
    assert desk.visit().isEmpty()
    assert collect_sorted_rows(desk.store.table(VISITS).read(), "email") == [
        (desk.email,)
    ]


def test_watchlist_and_visits_are_scoped_to_user(desk):
    desk.add_symbol("a ")
    assert collect_sorted_rows(desk.watchlist(), "symbol", "shown_price") == [
        ("A", 110.0)
    ]
    assert collect_sorted_rows(desk.visit(), "section", "ticker") == [
        ("headline", "A"),
        ("move", "A"),
    ]
    assert collect_sorted_rows(desk.store.table(VISITS).read(), "email") == [
        (desk.email,)
    ]
    assert desk.remove_symbol("A") and not desk.remove_symbol("B")
    with pytest.raises(ValueError, match="not_letters"):
        replace(desk, surface="web").add_symbol("BRK.B")


def test_notes_and_reports_are_scoped_to_user(desk):
    note_id = desk.save_note("a", " Worth a look. ")
    assert collect_sorted_rows(desk.notes("A"), "note_id", "note_text") == [
        (note_id, "Worth a look.")
    ]
    assert not replace(desk, email="bob@test.example").delete_note(note_id)
    assert desk.delete_note(note_id)
    report_id = desk.save_report("a", "Why?", "Demand.", "the filing")
    assert collect_sorted_rows(desk.reports(), "report_id", "citations") == [
        (report_id, '["the filing"]')
    ]
