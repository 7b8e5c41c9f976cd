"""Tests that the visit digest matches a reference query and shuffles only what ranking needs."""

import random
import re

import pytest

from tests.builders import day, create_df, noon, collect_sorted_rows, table
from tickerloom.operators import dashboard
from tickerloom.schemas import METRICS, SIGNALS, VISITS, WATCHLIST

LIMIT = 3


@pytest.fixture(scope="module")
def inputs(spark):
    """Build synthetic users and four months of prices, with ties, nulls and duplicate rows."""
    rng = random.Random(5)
    tickers = ["A", "B", "C", None]
    emails = [*"pqrstuv", None]

    def build_entry(ticker, day_number):
        daily_return = rng.choice([0.01, 0.04, -0.04, 0.07, -0.2, None])
        return {
            "ticker": ticker,
            "bar_date": day_number and day(day_number),
            "daily_return": daily_return,
        }

    days = [None, *range(1, 120, 7)]
    metric_rows = [
        {**build_entry(t, n), "close": rng.choice([9.5, None])}
        for t in tickers
        for n in days
    ]
    signal_rows = [
        {
            **build_entry(rng.choice(tickers), rng.choice(days)),
            "article_id": f"a{n}",
            "title": title,
        }
        for n, title in enumerate(["Made up", "", None] * 20)
    ]
    watchlist_rows = [
        {"email": e, "symbol": s}
        for e in emails
        for s in rng.sample([*tickers, "Z"], 3)
    ]
    visit_rows = [
        ("p", noon(1)),
        ("q", noon(36)),
        ("r", noon(99)),
        ("s", noon(500)),
        ("t", None),
    ]
    return (
        table(spark, WATCHLIST, watchlist_rows + watchlist_rows[::5]),
        create_df(spark, VISITS.ddl, visit_rows),
        table(spark, METRICS, metric_rows + metric_rows[::5]),
        table(
            spark, SIGNALS, signal_rows + signal_rows[::5], signal_strength="material"
        ),
    )


def test_digest_matches_reference_sql(spark, inputs, as_on_a_cluster):
    expected_df = spark.sql(
        f"""
        WITH entries AS (
            SELECT 'move' AS section, ticker, bar_date, daily_return, close,
                   NULL AS article_id, NULL AS title
            FROM {{metrics}} WHERE abs(daily_return) >= 0.03
            UNION ALL
            SELECT 'headline', ticker, bar_date, daily_return, NULL, article_id, title
            FROM {{signals}}
        )
        SELECT email, last_seen_at AS since, entries.*, row_number() OVER (
            PARTITION BY email, section
            ORDER BY abs(daily_return) DESC, ticker, bar_date, article_id) AS rank
        FROM {{watchlist}} LEFT JOIN {{visits}} USING (email) JOIN entries ON symbol = ticker
        WHERE bar_date >= coalesce(date(last_seen_at), DATE '1900-01-01')""",
        **dict(zip(["watchlist", "visits", "metrics", "signals"], inputs)),
    ).filter(f"rank <= {LIMIT}")
    digest_df = dashboard.visit_digest(*inputs, limit=LIMIT)
    assert (
        collect_sorted_rows(digest_df, *expected_df.columns)
        == collect_sorted_rows(expected_df)
        != []
    )


def test_prices_and_titles_are_shuffled_once_not_per_user(inputs, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    dashboard.visit_digest(*inputs).explain("formatted")
    exchange_inputs = re.findall(r"\d\) Exchange\nInput (.*)", capsys.readouterr().out)
    (payload_columns,) = [
        columns for columns in exchange_inputs if re.search("title#|close#", columns)
    ]
    assert "email#" not in payload_columns


def test_digest_is_empty_without_metrics_or_signals(inputs):
    watchlist_df, visits_df, metrics_df, signals_df = inputs
    assert dashboard.visit_digest(
        watchlist_df, visits_df, metrics_df.limit(0), signals_df.limit(0)
    ).isEmpty()
