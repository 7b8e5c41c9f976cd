"""Tests for report queries on a small synthetic store, with hand-calculated expected values."""

from dataclasses import replace

import pytest

from tests.builders import (
    at,
    bar_json,
    bars,
    body,
    write_tables,
    day,
    noon,
    create_responses_df,
    collect_sorted_rows,
    table,
)
from tickerloom.plans.merging import merge_into
from tickerloom.queries.catalog import all_queries
from tickerloom.schemas import (
    ARTICLES,
    CHUNKS,
    PRICE_BARS,
    SEARCH_REQUESTS,
    SIGNALS,
    WATCHLIST,
)


def vector(*components):
    return [*map(float, components), *[0.0] * (384 - len(components))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write test tables: A halves after March, then moves +10%, -5%; B is flat and lacks days 2 and 4."""
    march_df = table(
        spark, PRICE_BARS, [{"ticker": "A", "bar_date": day(-70), "close": 400}]
    )
    recent_df = bars(spark, A=[200, 220, 209, 209], B=[50, 0, 50]).filter("close > 0")
    articles = [
        {
            "id": "up",
            "published_utc": noon(2),
            "sentiment": "positive",
            "article_url": "u",
        },
        {
            "id": "down",
            "published_utc": noon(3),
            "sentiment": "positive",
            "article_url": "",
        },
        {"id": "may", "published_utc": noon(0), "ticker": "B"},
    ]
    chunks = [
        {
            "id": "up:0",
            "article_id": "up",
            "embedding": vector(3, 4),
            "embedded_at": at(0),
        },
        {"id": "up:1", "article_id": "up", "embedding": vector(0, 1)},
        {
            "id": "gone:0",
            "article_id": "gone",
            "embedding": vector(),
            "model_name": "old",
        },
    ]
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        price_bars=march_df.union(recent_df).fillna(
            0.0, ["open", "high", "low", "vwap"]
        ),
        ticker_news_documents=table(
            spark, ARTICLES, articles, ticker="A", synced_at=at(1)
        ),
        ticker_news_chunk_embeddings=table(
            spark, CHUNKS, chunks, ticker="A", model_name="new", embedded_at=at(1)
        ),
        watchlist=table(
            spark, WATCHLIST, [{"symbol": s} for s in ("b", "B", "A")], email="e"
        ),
        search_requests=table(
            spark,
            SEARCH_REQUESTS,
            [{"query_id": 1, "ticker": " a", "embedding": vector(1)}],
        ),
        price_responses=create_responses_df(
            spark,
            "bars",
            {"ticker": "B", "body": body(bar_json(2, 49), bar_json(3, 51))},
        ),
    )


CASES = {
    "latest_metrics": (
        "ticker bar_date daily_return_pct drawdown_from_high_pct",
        [("A", day(4), 0.0, -47.75), ("B", day(3), 0.0, 0.0)],
    ),
    "metrics_digest": (
        "rank ticker pct ma_5",
        [
            (1, "A", 0.0, 247.6),
            (2, "A", -5.0, 257.25),
            (3, "B", 0.0, 50.0),
            (4, "A", 10.0, 273.33),
            (5, "A", -50.0, 300.0),
            (6, "B", None, 50.0),
            (7, "A", None, 400.0),
        ],
    ),
    "top_signals": (
        "rank article_id daily_return_pct signal_strength",
        [(1, "up", 10.0, "strong"), (2, "down", -5.0, "material")],
    ),
    "news_since": ("id", [("down",), ("up",)]),
    "sentiment_move_summary": (
        "sentiment signals strong material up_moves down_moves mean_abs_return",
        [("positive", 2, 1, 1, 1, 1, pytest.approx(0.075))],
    ),
    "research_briefs": (
        "ticker latest_close period_return signal_article_id top_similarity citations",
        [("A", 209.0, pytest.approx(-0.45), "up", pytest.approx(0.6), ["u"])],
    ),
    "bar_revisions": (
        "bar_date change_type changed_columns old_close new_close",
        [
            (day(1), "missing", [], 50.0, None),
            (day(2), "new", [], None, 49.0),
            (day(3), "revised", ["close"], 50.0, 51.0),
        ],
    ),
    "metric_warmup_drift": (
        "ticker slice_rows ma_20_diffs volatility_diffs drawdown_diffs max_drawdown_gap",
        [("A", 4, 4, 3, 4, 0.5), ("B", 2, 0, 0, 0, 0.0)],
    ),
    "index_health": (
        "ticker articles unindexed_articles chunks orphan_chunks stale_chunks zero_vectors models",
        [("A", 2, 1, 3, 1, 1, 1, 2), ("B", 1, 1, 0, 0, 0, 0, 0)],
    ),
    "universe_freshness": (
        "symbol last_bar sessions_behind missing_sessions last_article",
        [
            ("A", day(4), 0, 0, noon(3)),
            ("B", day(3), 1, 1, noon(0)),
            ("b", None, None, None, None),
        ],
    ),
    "store_stats": (
        "bars metrics articles chunks signals latest_bar",
        [(7, 7, 3, 3, 2, day(4))],
    ),
    "watchlist_coverage": ("total scored pending pending_symbols", [(3, 2, 1, ["b"])]),
    "list_watchlist": ("position symbol", [(1, "A"), (2, "B"), (3, "b")]),
}


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(spark, folder, name):
    columns, expected = CASES[name]
    assert (
        collect_sorted_rows(all_queries()[name](spark, folder), *columns.split())
        == expected
    )


def test_signal_upsert_updates_only_returns_strength_and_timestamp(spark, store):
    def create_signal_df(text, number):
        string_fields = dict.fromkeys(
            ["ticker", "title", "sentiment", "signal_strength"], text
        )
        numeric_fields = dict.fromkeys(
            ["daily_return", "abs_return", "volume_zscore_20d"], number
        )
        row = string_fields | numeric_fields | {"computed_at": at(number)}
        return table(spark, SIGNALS, [row], article_id="a", bar_date=day(1))

    seeded_store = replace(store, seeds={SIGNALS.name: create_signal_df("old", 1)})
    assert collect_sorted_rows(
        merge_into(seeded_store.table(SIGNALS), create_signal_df("new", 2))
    ) == [("a", "old", day(1), "old", "old", 2, 2, 1, "new", at(2))]
