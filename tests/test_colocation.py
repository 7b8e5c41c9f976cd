"""Tests that bucketing tables by ticker avoids shuffles without changing results."""

import pytest

from tests.builders import bars, noon, collect_sorted_rows, table
from tickerloom.operators.features import ticker_metrics
from tickerloom.operators.signals import news_price_signals
from tickerloom.plans import colocation
from tickerloom.plans.colocation import colocate
from tickerloom.plans.merging import merge_into
from tickerloom.schemas import ARTICLES, PRICE_BARS
from tickerloom.sources.store import Store


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def cataloged(spark, tmp_path):
    store = Store(spark, str(tmp_path), namespace=tmp_path.name)
    store.table(PRICE_BARS).overwrite(
        bars(spark, A=[9, 8, 9], B=[5, 6], C=[7], HOT=[1, 2, 4])
    )
    ticker_days = enumerate(
        [("A", 2), ("A", 9), ("B", 2), ("X", 1), *[("HOT", 2), ("HOT", 3)] * 5]
    )
    rows = [
        {"id": str(n), "ticker": ticker, "published_utc": noon(d)}
        for n, (ticker, d) in ticker_days
    ]
    store.table(ARTICLES).overwrite(table(spark, ARTICLES, rows))
    return store


def test_bucketed_metrics_and_signals_avoid_shuffles(
    cataloged, as_on_a_cluster, monkeypatch
):
    bucketed = colocate(cataloged, buckets=3)
    plans = []
    original_stage = colocation.stage

    def spy_on_stage(rows):
        plans.append(get_executed_plan(rows))
        return original_stage(rows)

    monkeypatch.setattr(colocation, "stage", spy_on_stage)
    signals_df = bucketed.signals()
    for plan in (get_executed_plan(bucketed.metrics()), plans[0]):
        assert "Window" in plan and "Exchange" not in plan
    assert "SortMergeJoin" in plans[0]
    assert set(collect_sorted_rows(bucketed.hot_headlines, "ticker")) == {("HOT",)}

    metrics_df = ticker_metrics(cataloged.table(PRICE_BARS).read())
    assert collect_sorted_rows(bucketed.metrics()) == collect_sorted_rows(metrics_df)
    expected_df = news_price_signals(cataloged.table(ARTICLES).read(), metrics_df)
    assert collect_sorted_rows(signals_df) == collect_sorted_rows(expected_df)


def test_bucketed_tables_are_reused_until_source_changes(spark, cataloged):
    initial_df = colocate(cataloged).bars
    assert set(colocate(cataloged).bars.inputFiles()) == set(initial_df.inputFiles())
    merge_into(cataloged.table(PRICE_BARS), bars(spark, D=[1]))
    assert colocate(cataloged).bars.count() == initial_df.count() + 1


def test_colocate_rejects_store_without_namespace(store):
    with pytest.raises(ValueError, match="namespace"):
        colocate(store)
