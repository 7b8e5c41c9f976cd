"""Test that skew-aware operators match standard ones and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id, when

from tests.builders import create_df, collect_sorted_rows
from tickerloom.operators import joins
from tickerloom.operators.components import connected_components
from tickerloom.operators.ranking import number_rows, with_running_aggregates, top_n

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows where two thirds share one hot key and some have a null key."""
    key_expr = (
        "CASE WHEN id < 2000 THEN 'hot' WHEN id < 2900 THEN string(id % 40) END AS key"
    )
    return spark.range(3_000).selectExpr(
        "id", key_expr, "IF(id % 7 = 0, hash(id), NULL) AS value"
    )


def max_partition_rows(rows) -> int:
    return rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("keys", [["key"], []])
def test_number_rows_matches_window_row_number(skewed, keys):
    order_by = [desc("value"), "id"]
    expected_df = skewed.withColumn(
        "n", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    result_df = number_rows(skewed, keys, order_by, "n").checkpoint()
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
    assert max_partition_rows(result_df) < 1_500


def test_running_max_carries_forward_across_all_null_ranges(skewed):
    sparse_col = when(col("id") % 1_100 == 5, col("id"))
    expected_df = skewed.withColumn(
        "top", F.max(sparse_col).over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted_rows(
        with_running_aggregates(skewed, ["key"], ["id"], F.max, {"top": sparse_col})
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("n", [-1, 3, 1_500])
def test_top_n_matches_window_below_and_above_group_limit_threshold(skewed, keys, n):
    rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("id")))
    expected_df = skewed.withColumn("rank", rank).filter(col("rank") <= n)
    result_df = top_n(skewed, keys, [desc("id")], n)
    assert result_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_df(
        spark, "key string, label int", [("hot", 1), ("hot", 2), ("3", 3), (None, 4)]
    )
    result_df = joins.salted_join(skewed, lookup_df, ["key"], "id", how).checkpoint()
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    assert max_partition_rows(result_df) < 1_500


@pytest.mark.parametrize(
    "count, operator", [(2, " IN "), (5, "BroadcastHashJoin"), (6, "SortMergeJoin")]
)
def test_key_count_determines_join_strategy(
    spark, skewed, monkeypatch, capsys, count, operator
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 5)
    matched_df = joins.semi_join_keys(skewed, spark.range(count))
    matched_df.explain()
    assert operator in capsys.readouterr().out
    assert (
        matched_df.count()
        == count
        == 3_000 - joins.anti_join_keys(skewed, spark.range(count)).count()
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = [f"n{i:03d}" for i in range(400)]
    random.Random(4).shuffle(nodes)
    chain = nodes[:250]
    star = nodes[250:390]
    cycle = nodes[390:]
    pairs = [*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle[:1])]
    pairs += [(star[0], leaf) for leaf in star[1:]]
    edges_df = create_df(
        spark, "low string, high string", map(sorted, pairs)
    ).repartition(8)
    expected = [
        (min(group), node)
        for group in (chain, star, cycle)
        for node in sorted(group)[1:]
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(expected)
