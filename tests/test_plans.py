"""Tests that physical plans include the optimizations the design relies on."""

import pytest

from tickerloom.queries import landing, news, passages, prices, search, users


@pytest.fixture
def plan_of(spark, data_root, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1_000)

    def explain(query) -> str:
        query(spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", [prices.ticker_metrics, prices.latest_metrics])
def test_all_features_share_one_shuffle_and_one_sort(plan_of, query):
    plan = plan_of(query)
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1
    assert plan.count("stddev_samp") == 2


def test_unused_features_and_columns_are_pruned(plan_of):
    plan = plan_of(prices.grade_moves)
    assert "stddev" not in plan and "avg(" not in plan
    assert "struct<ticker:string,bar_date:date,close:double>" in plan


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(published_utc" in plan_of(news.news_since)
    assert "EqualTo(endpoint,news)" in plan_of(landing.latest_news)
    scans = [
        line
        for line in plan_of(search.research_briefs).splitlines()
        if "FileScan" in line
    ]
    assert scans and all("In(ticker" in scan for scan in scans)


@pytest.mark.parametrize("query", [prices.recent_metrics, prices.compare_tickers])
def test_ticker_filter_is_pushed_below_feature_windows(plan_of, query):
    (scan,) = [line for line in plan_of(query).splitlines() if "price_bars" in line]
    assert "In(ticker" in scan


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert "25, Partial" in plan_of(users.list_reports)
    assert "TakeOrderedAndProject" in plan_of(news.top_signals)


def test_page_extraction_udf_is_evaluated_once(plan_of):
    assert plan_of(passages.article_source_text).count("ArrowEvalPython") == 1
