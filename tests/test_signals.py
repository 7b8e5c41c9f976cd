import json
import random
from collections import Counter
from itertools import permutations

import pytest

from tests.builders import bars, day, noon, requests, collect_sorted_rows, table
from tickerloom.operators import coverage, dashboard, lookups, mentions, signals
from tickerloom.operators.event_study import news_event_study
from tickerloom.operators.features import ticker_metrics
from tickerloom.schemas import ARTICLES, VISITS, WATCHLIST


@pytest.fixture(scope="module")
def metrics(spark):
    """AAA has a null return on day 1, then material, strong and routine moves. Day 5 has no bar."""
    bars_df = bars(spark, AAA=[100, 103, 96, 96, 1, 120], BBB=[7, 7.21], CCC=[100, 106])
    return ticker_metrics(bars_df.filter(bars_df.bar_date != day(5))).checkpoint()


def articles(spark, *rows):
    """Create an articles DataFrame from (id, day, dict of extra columns) tuples."""
    records = (
        {"id": key, "published_utc": n and noon(n), **extra} for key, n, extra in rows
    )
    return table(spark, ARTICLES, records, ticker="AAA", title="T", payload="{}")


@pytest.fixture(scope="module")
def headlines(spark, metrics):
    days = {
        "first": 1,
        "material": 2,
        "strong": 3,
        "strong too": 3,
        "routine": 4,
        "weekend": 5,
    }
    articles_df = articles(spark, *((key, n, {}) for key, n in days.items()))
    return signals.news_price_signals(articles_df, metrics).checkpoint()


def test_thresholds_are_inclusive_and_unrounded(metrics):
    day2_df = metrics.filter(metrics.bar_date == day(2))
    assert collect_sorted_rows(
        signals.grade_moves(day2_df), "ticker", "signal_strength"
    ) == [
        ("AAA", "material"),
        ("BBB", "routine"),
        ("CCC", "strong"),
    ]
    assert set(
        collect_sorted_rows(signals.grade_moves(day2_df, 0.01), "signal_strength")
    ) == {("strong",)}


def test_signal_lists_flag_repeats_and_rank_null_returns_first_within_routine(
    headlines,
):
    ranked_df = signals.flag_repeats(signals.signal_lists(headlines, 15))
    assert collect_sorted_rows(
        ranked_df, "scope", "rank", "article_id", "is_repeat", "direction"
    ) == [
        ("market", 1, "strong", False, "down"),
        ("market", 2, "strong too", True, None),
        ("market", 3, "material", False, None),
        ("ticker", 1, "strong", False, "down"),
        ("ticker", 2, "strong too", True, None),
        ("ticker", 3, "material", False, None),
        ("ticker", 4, "first", False, None),
        ("ticker", 5, "routine", False, None),
    ]
    assert collect_sorted_rows(signals.largest_moves(headlines), "rank", "article_id")[
        -1
    ] == (5, "first")


def test_ticker_signals_applies_row_limit_per_request(spark, headlines):
    requests_df = requests(
        spark,
        "get_signals",
        {"symbol": " aaa", "row_limit": 2**31 - 1},
        {"symbol": "AAA", "row_limit": 1},
        {"symbol": "\t"},
        {"symbol": None, "row_limit": 0},
        {"symbol": "NONE"},
    )
    result_df = lookups.ticker_signals(requests_df.union(requests_df), headlines)
    assert collect_sorted_rows(result_df.groupBy("request_id").count()) == [
        (1, 5),
        (2, 1),
        (3, 3),
    ]


def test_compare_tickers_sums_returns_and_ranks_nulls_last(spark):
    metrics_df = ticker_metrics(bars(spark, A=[8, 4, 8], B=[8, 10], C=[5]))
    requests_df = requests(
        spark,
        "compare",
        {"symbol": "c, b,a,A,none"},
        {"symbol": "A", "row_limit": 1},
        {"symbol": " , "},
        {"symbol": None},
    )
    result_df = lookups.compare_tickers(requests_df, metrics_df)
    assert collect_sorted_rows(
        result_df, "request_id", "rank", "ticker", "period_return", "trading_days"
    ) == [
        (1, 1, "A", 0.5, 3),
        (1, 2, "B", 0.25, 2),
        (1, 3, "C", None, 1),
        (2, 1, "A", 1.0, 1),
    ]
    assert collect_sorted_rows(
        lookups.empty_comparisons(requests_df), "request_id"
    ) == [(3,), (4,)]


def test_digest_starts_on_last_visit_date(spark, metrics, headlines):
    watchlist_df = table(
        spark, WATCHLIST, [{"email": e} for e in ("new", "back", "late")], symbol="AAA"
    )
    cursors = {"back": noon(3), "late": noon(7), "watches nothing": noon(1)}
    visits_df = table(
        spark, VISITS, [{"email": e, "last_seen_at": t} for e, t in cursors.items()]
    )
    digest_df = dashboard.visit_digest(
        watchlist_df, visits_df, metrics, headlines, limit=3
    )
    assert collect_sorted_rows(
        digest_df, "email", "section", "rank", "bar_date", "article_id"
    ) == [
        ("back", "headline", 1, day(3), "strong"),
        ("back", "headline", 2, day(3), "strong too"),
        ("back", "move", 1, day(6), None),
        ("back", "move", 2, day(3), None),
        ("new", "headline", 1, day(3), "strong"),
        ("new", "headline", 2, day(3), "strong too"),
        ("new", "headline", 3, day(2), "material"),
        ("new", "move", 1, day(6), None),
        ("new", "move", 2, day(3), None),
        ("new", "move", 3, day(2), None),
    ]


def test_every_unmatched_article_has_a_reason(spark, metrics):
    articles_df = articles(
        spark,
        ("matched", 2, {}),
        ("gap", 5, {}),
        ("early", -3, {}),
        ("late", 9, {}),
        ("undated", None, {"ticker": "NONE"}),
        ("unknown", 2, {"ticker": "NONE"}),
    )
    unmatched_df = coverage.unmatched_news(articles_df, metrics).drop("ticker")
    assert collect_sorted_rows(unmatched_df) == [
        ("early", "before_first_bar", day(1), None, "routine"),
        ("gap", "no_session", day(6), 0.25, "strong"),
        ("late", "after_last_bar", None, None, None),
        ("undated", "no_time", None, None, None),
        ("unknown", "no_bars", None, None, None),
    ]


def test_disconnect_requires_majority_sentiment_opposing_price_move(spark, metrics):
    sentiments = {"z": "positive", "a": "positive", "n": "negative", "m": None}
    down_day_rows = [
        (key, 3, {"sentiment": label}) for key, label in sentiments.items()
    ]
    tied_rows = [(label, 6, {"sentiment": label}) for label in ("positive", "negative")]
    result_df = coverage.sentiment_disconnects(
        metrics, articles(spark, *down_day_rows, *tied_rows)
    )
    columns = (
        "bar_date",
        "prior_return",
        "articles",
        "positive",
        "negative",
        "opposing_ids",
    )
    assert collect_sorted_rows(result_df, *columns) == [
        (day(3), 0.03, 4, 2, 1, ["a", "z"])
    ]


def test_mentions_ignore_non_string_tickers_and_use_matching_insight(spark, metrics):
    insights = [None, {"ticker": "CCC", "sentiment": "negative"}, {"ticker": "CCC"}]
    payload = json.dumps(
        {"tickers": ["CCC", "CCC", "AAA", 5, None, "bbb"], "insights": insights}
    )
    # The other two payloads are intentionally malformed.
    malformed_payload = '{"x": 1, "x": 2, "insights": "none", "tickers": ["BBB"]}'
    payloads = {"a": payload, "b": payload + "x", "c": malformed_payload}
    articles_df = articles(
        spark, *((key, 2, {"payload": text}) for key, text in payloads.items())
    )
    result_df = mentions.mention_signals(articles_df, metrics)
    assert collect_sorted_rows(
        result_df, "article_id", "ticker", "is_primary", "sentiment", "signal_strength"
    ) == [
        ("a", "AAA", True, None, "material"),
        ("a", "CCC", False, "negative", "strong"),
        ("b", "AAA", True, None, "material"),
        ("c", "AAA", True, None, "material"),
        ("c", "BBB", False, None, "routine"),
    ]


def create_articles_with_mentions(spark, mention_lists):
    rows = [
        (
            str(i),
            1,
            {"ticker": tickers[0], "payload": json.dumps({"tickers": list(tickers)})},
        )
        for i, tickers in enumerate(mention_lists)
    ]
    return articles(spark, *rows)


def test_peer_groups_count_all_links_in_long_mention_lists(spark):
    rng = random.Random(12)
    all_tickers = [f"T{i}" for i in range(300)]
    mention_lists = [
        rng.sample(all_tickers, size) for size in [200, 60, 60, 30, 20, *[2, 3] * 100]
    ]
    mention_lists.append(mention_lists[4])
    pair_counts = Counter(
        pair for tickers in mention_lists for pair in permutations(tickers, 2)
    )
    expected_links = Counter(
        ticker for (ticker, _), count in pair_counts.items() if count >= 2
    )
    result_df = mentions.peer_groups(
        create_articles_with_mentions(spark, mention_lists)
    )
    assert (
        dict(collect_sorted_rows(result_df.filter("links > 0"), "ticker", "links"))
        == expected_links
    )


def test_peer_groups_avoid_pair_explosion_when_one_article_mentions_all_tickers(spark):
    all_tickers = [f"T{i}" for i in range(100_000)]
    result_df = mentions.peer_groups(
        create_articles_with_mentions(spark, [all_tickers, ["T1", "T2"]])
    )
    assert collect_sorted_rows(result_df.filter("links > 0")) == [
        ("T1", "T1", 2, 1),
        ("T2", "T1", 2, 1),
    ]


def test_peer_groups_avoid_pair_explosion_when_two_articles_mention_all_tickers(spark):
    all_tickers = [f"T{i}" for i in range(100_000)]
    mention_lists = [all_tickers, [*all_tickers, "X"], ["T5", "X"]]
    result_df = mentions.peer_groups(
        create_articles_with_mentions(spark, mention_lists)
    )
    assert collect_sorted_rows(
        result_df.groupBy("links", "group_id", "group_size").count()
    ) == [
        (1, "T0", 100_001, 1),
        (99_999, "T0", 100_001, 99_999),
        (100_000, "T0", 100_001, 1),
    ]


def test_peer_groups_avoid_pair_explosion_when_each_ticker_also_has_its_own_article(
    spark,
):
    all_tickers = [f"T{i}" for i in range(100_000)]
    short_lists = [[ticker] for ticker in all_tickers] + [
        ["T1", "T2"],
        ["T3", "X"],
        ["X", "T3"],
    ]
    result_df = mentions.peer_groups(
        create_articles_with_mentions(spark, [all_tickers, all_tickers, *short_lists])
    )
    assert collect_sorted_rows(
        result_df.groupBy("links", "group_id", "group_size").count()
    ) == [
        (1, "T0", 100_001, 1),
        (99_999, "T0", 100_001, 99_999),
        (100_000, "T0", 100_001, 1),
    ]


def test_duplicate_json_key_in_insights_does_not_drop_mentions(spark):
    payload = '{"tickers":["B"],"insights":[{"x":1,"x":2},{"ticker":"B","sentiment":"negative"}]}'
    article = {"id": "a", "ticker": "A", "payload": payload, "published_utc": noon(1)}
    articles_df = table(spark, ARTICLES, [article])
    result_df = mentions.mention_signals(
        articles_df, ticker_metrics(bars(spark, A=[1], B=[1]))
    )
    assert collect_sorted_rows(result_df, "ticker", "sentiment") == [
        ("A", None),
        ("B", "negative"),
    ]


def test_event_study_matches_hand_computed_values(spark):
    metrics = ticker_metrics(bars(spark, A=[100, 100, 150, 75], B=[100, 100, 100, 0]))
    sentiments = ["positive", "positive", "negative", None]
    rows = [{"id": str(i), "sentiment": label} for i, label in enumerate(sentiments)]
    articles_df = table(spark, ARTICLES, rows, ticker="A", published_utc=noon(3))
    assert collect_sorted_rows(news_event_study(articles_df, metrics)) == [
        ("positive", "strong", -1, 1, 0.0, None, 0.0),
        ("positive", "strong", 0, 1, 0.25, None, 0.25),
        ("positive", "strong", 1, 1, 0.0, None, 0.25),
    ]


def test_peer_groups_require_two_co_mentions(spark, as_on_a_cluster):
    mention_lists = ["DC", "CD", "CBX", "CB", "BA", "EF", "EF", "G"]
    assert collect_sorted_rows(
        mentions.peer_groups(create_articles_with_mentions(spark, mention_lists))
    ) == [
        ("A", "A", 1, 0),
        ("B", "B", 3, 1),
        ("C", "B", 3, 2),
        ("D", "B", 3, 1),
        ("E", "E", 2, 1),
        ("F", "E", 2, 1),
        ("G", "G", 1, 0),
        ("X", "X", 1, 0),
    ]
