"""Tests that upserts append new keys and rewrite only the buckets containing matched keys."""

import random
from dataclasses import replace

import pytest

from tests.builders import START, at, bars, day, collect_sorted_rows, table
from tickerloom.operators import bloom, joins, merge
from tickerloom.plans import merging, publish
from tickerloom.plans.merging import (
    KeyProbe,
    insert_absent,
    key_filter_spec,
    merge_into,
)
from tickerloom.schemas import ARTICLES, CHUNKS, PRICE_BARS
from tickerloom.sources import store as store_module
from tickerloom.sources.store import Table

FILTER = key_filter_spec(ARTICLES)


def articles(spark, ids, title="old"):
    return table(
        spark, ARTICLES, [{"id": f"story {n}"} for n in ids], title=title
    ).coalesce(1)


def collect_titles(df):
    return sorted(
        (int(key.split()[1]), title)
        for key, title in collect_sorted_rows(df, "id", "title")
    )


@pytest.mark.parametrize("spec", [ARTICLES, CHUNKS], ids=lambda spec: spec.name)
def test_insert_only_merge_does_not_rewrite_existing_files(spark, store, spec):
    def create_batch(ids):
        rows = [{"id": f"{n}:0", spec.stamp: START} for n in ids]
        return table(spark, spec, rows).coalesce(1)

    original_df = store.table(spec).overwrite(create_batch(range(1_000)))
    merged_df = merge_into(store.table(spec), create_batch(range(1_000, 1_050)))
    assert len(original_df.inputFiles()) == 8 and set(original_df.inputFiles()) < set(
        merged_df.inputFiles()
    )
    assert (
        collect_sorted_rows(merged_df)
        == collect_sorted_rows(create_batch(range(1_050)))
        and store.superseded_folders() == []
    )


def test_mixed_batch_reads_and_rewrites_only_updated_bucket(spark, store, monkeypatch):
    target = store.table(ARTICLES)
    scanned_files = set()
    original_read_around = Table.read_around

    def spy_read_around(self, keys_df):
        df = original_read_around(self, keys_df)
        scanned_files.update(df.inputFiles())
        return df

    original_files = set(target.overwrite(articles(spark, range(1_000))).inputFiles())
    monkeypatch.setattr(Table, "read_around", spy_read_around)
    merged_df = merge_into(target, articles(spark, [7, *range(1_000, 1_050)], "new"))
    assert (
        len(original_files - set(merged_df.inputFiles()))
        == 1
        == len(original_files & scanned_files)
    )
    assert collect_titles(merged_df) == [
        (n, "old" if 7 != n < 1_000 else "new") for n in range(1_050)
    ]
    assert target.version == 2


def test_unchanged_articles_do_not_trigger_rewrite(spark, store):
    target = store.table(ARTICLES)
    defaults = {"ticker": "AAA", "title": "old", "payload": "{}", "synced_at": START}
    rows = [
        {"id": f"story {n}", "sentiment": "neutral" if n % 2 else None}
        for n in range(320)
    ]
    original_df = table(spark, ARTICLES, rows[:300], **defaults).coalesce(1)
    original_files = set(target.overwrite(original_df).inputFiles())
    rows[7]["sentiment"], rows[8]["author"] = None, "not updatable"
    incoming_df = table(spark, ARTICLES, rows, **defaults).coalesce(1)

    merged_df = publish.publish_table(
        store, ARTICLES, incoming_df, at(60), skip_unchanged=True
    )
    assert (
        len(original_files) == 8
        and len(original_files - set(merged_df.inputFiles())) == 1
    )
    assert collect_sorted_rows(
        merged_df, "id", "sentiment", "author", "synced_at"
    ) == sorted(
        (row["id"], row["sentiment"], None, START if 7 != n < 300 else at(60))
        for n, row in enumerate(rows)
    )
    publish.publish_table(store, ARTICLES, incoming_df, at(120), skip_unchanged=True)
    assert target.version == 2


def test_detects_chunk_text_and_embedding_changes(spark):
    defaults = {"chunk_text": "text", "embedding": [0.5, 0.25], "model_name": "first"}
    existing_df = table(spark, CHUNKS, [{"id": key} for key in "abcd"], **defaults)
    incoming_rows = [
        {"id": "a"},
        {"id": "b", "chunk_text": "Text"},
        {"id": "c", "embedding": [0.5, 0.250001]},
        {"id": "d", "model_name": "second"},
        {"id": "e"},
    ]
    changed_df = merge.drop_unchanged(
        existing_df, table(spark, CHUNKS, incoming_rows, **defaults), CHUNKS
    )
    assert collect_sorted_rows(changed_df, "id") == [("b",), ("c",), ("e",)]


def test_compacting_appends_preserves_base_files(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PARTITION", 3)
    target = store.table(ARTICLES)
    base_files = set(target.overwrite(articles(spark, range(40_000))).inputFiles())
    for start_id in range(40_000, 40_500, 100):
        result_df = target.append(articles(spark, range(start_id, start_id + 100)))
    assert base_files < set(result_df.inputFiles()) and result_df.count() == 40_500
    assert len({file.rpartition("/")[0] for file in result_df.inputFiles()}) <= 3 * len(
        base_files
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    present_df, absent_df = (
        spark.range(start, start + 64_000).toDF("key") for start in (0, 10**6)
    )
    num_blocks = 64_000 // bloom.KEYS_PER_BLOCK
    filter_df = bloom.build_bloom_filter(present_df, num_blocks)
    assert (
        bloom.probe_bloom_filter(present_df, 64_000, filter_df, num_blocks).count()
        == 64_000
    )
    assert (
        0
        < bloom.probe_bloom_filter(absent_df, 10**9, filter_df, num_blocks).count()
        < 64_000 / 400
    )


@pytest.mark.parametrize("share", [0.0, 100.0], ids=["rebuilt", "appended"])
def test_stale_bloom_filter_is_refreshed_on_merge(
    spark, store, crash_before_commit, monkeypatch, share
):
    monkeypatch.setattr(merging, "MAX_APPENDED_SHARE", share)
    target = store.table(ARTICLES)
    target.overwrite(articles(spark, range(100)))
    crash_before_commit(FILTER.name, after_commits=1)
    with pytest.raises(OSError, match="staged crash"):
        merge_into(target, articles(spark, [100]))
    target.append(articles(spark, [101]))
    merged_df = merge_into(target, articles(spark, range(99, 103), "new"))
    assert collect_titles(merged_df) == [
        (n, "old" if n < 99 else "new") for n in range(103)
    ]
    assert bool(store.table(FILTER).notes()["appended"]) == bool(share)


def test_random_upserts_above_broadcast_limit_match_reference_dict(
    spark, store, as_on_a_cluster, monkeypatch
):
    for module in (bloom, joins, merge):
        monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", 3)
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 0)
    rng, expected = random.Random(0), {}
    for title in "abc":
        ids = rng.sample(range(90), 40)
        expected |= dict.fromkeys(ids, title)
        merged_df = merge_into(store.table(ARTICLES), articles(spark, ids, title))
    assert collect_titles(merged_df) == sorted(expected.items())


def test_insert_absent_reinserts_deleted_keys_and_preserves_existing_rows(spark, store):
    target = store.table(ARTICLES)
    for title in ("old", "ignored"):
        insert_absent(target, articles(spark, range(200), title))
    delete_keys_df = articles(spark, [0]).select("id")
    target.revise(delete_keys_df, lambda df: joins.anti_join_keys(df, delete_keys_df))
    assert collect_sorted_rows(
        KeyProbe(target, articles(spark, [0, 1, 500])).stored
    ) == [("story 1",)]
    assert collect_titles(insert_absent(target, articles(spark, [0, 1], "new")))[
        :2
    ] == [
        (0, "new"),
        (1, "old"),
    ]


def test_large_batch_change_detection_does_not_shuffle_stored_embeddings(
    spark, store, as_on_a_cluster, monkeypatch, capsys
):
    for module in (joins, merging):
        monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", 1)
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(merging, "stage", lambda df: df)
    rows = [{"id": key, "embedding": [0.5, 0.25]} for key in "abc"]
    store.table(CHUNKS).overwrite(table(spark, CHUNKS, rows))
    rows[1]["embedding"] = [0.25, 0.5]
    changed_df = merging.find_changed_rows(
        store.table(CHUNKS), table(spark, CHUNKS, rows)
    )
    changed_df.explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    ]
    assert sorted("embedding#" in node for node in shuffles) == [False, True]
    assert collect_sorted_rows(changed_df, "id") == [("b",)]


def test_change_detection_respects_null_position_and_ignores_sign_of_zero(spark):
    def has_changed(spec, old_row, new_row):
        key = {"id": "a", "ticker": "A", "bar_date": day(1)}
        dfs = (table(spark, spec, [row], **key) for row in (old_row, new_row))
        return not merge.drop_unchanged(*dfs, spec).isEmpty()

    nan = float("nan")
    assert has_changed(PRICE_BARS, {"open": 1.0}, {"high": 1.0})
    assert has_changed(CHUNKS, {"embedding": [None, 1.0]}, {"embedding": [1.0, None]})
    assert not has_changed(
        CHUNKS, {"embedding": [0.0, nan]}, {"embedding": [-0.0, nan]}
    )


def test_first_merge_into_seeded_table_joins_only_affected_months(spark, store):
    history_df = bars(spark, A=range(1, 71))
    target = replace(store, seeds={PRICE_BARS.name: history_df}).table(PRICE_BARS)
    keys_df = history_df.filter(history_df.bar_date == day(65)).select(*PRICE_BARS.key)
    captured_dfs = []
    august_dates = [(day(offset),) for offset in range(62, 71)]
    assert collect_sorted_rows(target.read_around(keys_df), "bar_date") == august_dates
    revised_df = target.revise(keys_df, lambda df: captured_dfs.append(df) or df)
    assert collect_sorted_rows(
        *captured_dfs, "bar_date"
    ) == august_dates and collect_sorted_rows(revised_df) == collect_sorted_rows(
        history_df
    )
