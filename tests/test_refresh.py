"""Tests for refreshes, publishing, daily runs and exports, using synthetic responses."""

import json
import math
import uuid
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pytest

from tests.builders import (
    at,
    bar_json,
    bars,
    body,
    day,
    create_df,
    noon,
    create_responses_df,
    collect_sorted_rows,
    table,
)
from tickerloom.functions.encoders import HashingEncoder
from tickerloom.operators.constraints import ConstraintError
from tickerloom.operators.features import ticker_metrics
from tickerloom.plans import daily, publish, refresh
from tickerloom.schemas import (
    ARTICLES,
    CHUNKS,
    MARKET_TABLES,
    METRICS,
    PRICE_BARS,
    QUARANTINE,
    RUN_ARTICLES,
    SIGNALS,
    WATCHLIST,
)
from tickerloom.settings import RefreshSettings
from tickerloom.sources.json_export import export_json, read_json_export
from tickerloom.sources.sql_export import export_load_statements
from tickerloom.sources.store import Store

SETTINGS = RefreshSettings(as_of=day(30))
SPECIAL_CHARS_TITLE = (
    'It\'s a "rally";\n-- back\\slash ),\r\n( 📈 ' + "and more words " * 4
)


def make_watchlist_reader(spark, *symbols):
    return lambda: table(spark, WATCHLIST, [{"symbol": symbol} for symbol in symbols])


@pytest.fixture(scope="module")
def prices(spark):
    bars_body = body(bar_json(1, 100), bar_json(2, 107.1), {"t": "n/a"})
    return create_responses_df(
        spark, "bars", bars_body, {"ticker": "UNWATCHED", "body": bars_body}, ""
    )


@pytest.fixture(scope="module")
def news(spark):
    article = {
        "id": "a",
        "title": SPECIAL_CHARS_TITLE,
        "keywords": ["it's"],
        "published_utc": "2025-06-02",
    }
    later_response = {"ticker": "UNWATCHED", "fetched_at": at(9), "body": body(article)}
    return create_responses_df(
        spark, "news", body(article, {"id": "b"}), later_response
    )


@pytest.fixture(scope="module")
def run(spark, prices, news, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("run")), namespace="refresh_run")
    refresh.market_refresh(
        store, make_watchlist_reader(spark, " aaa"), prices, news, SETTINGS
    )
    return store


def test_refresh_embeds_full_article_text(spark, store, prices):
    long_article_df = create_responses_df(
        spark, "news", body({"id": "a", "description": "word " * 4_000})
    )
    refresh.refresh_tables(store, prices, long_article_df, SETTINGS)
    assert publish.read_run_outputs(store)[CHUNKS.name].count() == 29


def test_refresh_filters_to_watchlist_and_quarantines_invalid_records(spark, run):
    signals_df = spark.table("refresh_run.news_price_signals")
    assert collect_sorted_rows(
        signals_df, "article_id", "ticker", "signal_strength"
    ) == [("a", "AAA", "strong")]
    assert collect_sorted_rows(run.table(QUARANTINE).read(), "reason") == [
        ("bad_time",),
        ("empty_body",),
    ]


def test_refresh_without_bars_leaves_tables_unchanged(spark, run, prices, news):
    files_before = {
        name: df.inputFiles() for name, df in publish.read_run_outputs(run).items()
    }
    with pytest.raises(refresh.NoBarsError):
        refresh.market_refresh(
            run, make_watchlist_reader(spark, "OTHER"), prices, news, SETTINGS
        )
    with pytest.raises(refresh.NoBarsError):
        refresh.load_bars(run, prices, replace(SETTINGS, lookback_days=3))
    assert {
        name: df.inputFiles() for name, df in publish.read_run_outputs(run).items()
    } == files_before


def test_per_ticker_limit_keeps_latest_articles(store, prices, news):
    refresh.refresh_tables(
        store, prices, news, replace(SETTINGS, articles_per_ticker=1)
    )
    assert collect_sorted_rows(store.table(RUN_ARTICLES).read(), "id") == [("a",)]


def test_publish_resumes_after_crash_and_is_idempotent(
    spark, store, run, crash_before_commit
):
    old_chunks = [
        {"id": "a:0", "chunk_text": "old"},
        {"id": "a:1", "chunk_text": "surplus"},
    ]
    seeds = {
        PRICE_BARS.name: bars(spark, AAA=[1], OLD=[1, 2]),
        CHUNKS.name: table(
            spark, CHUNKS, old_chunks, model_name="old", embedded_at=at(0)
        ),
    }
    serving_store = replace(store, seeds=seeds)
    outputs = publish.read_run_outputs(run)
    crash_before_commit(SIGNALS.name)
    with pytest.raises(OSError, match="staged crash"):
        publish.publish_refresh(serving_store, outputs, at(5))
    for _ in range(2):
        assert collect_sorted_rows(
            publish.publish_refresh(serving_store, outputs, at(5))
        ) == [
            ("news_price_signals", 1, 0, 0, 1),
            ("price_bars", 1, 1, 2, 4),
            ("ticker_metrics", 2, 0, 0, 2),
            ("ticker_news_chunk_embeddings", 0, 1, 1, 2),
            ("ticker_news_documents", 2, 0, 0, 2),
        ]
    chunks_df = serving_store.table(CHUNKS).read()
    assert collect_sorted_rows(
        chunks_df, "id", "chunk_text", "model_name", "embedded_at"
    ) == [
        ("a:0", SPECIAL_CHARS_TITLE, "old", at(5)),
        ("a:1", "surplus", "old", at(0)),
    ]
    vector = collect_sorted_rows(chunks_df, "id", "embedding")[0][1]
    assert vector == pytest.approx(
        [round(component, 6) for component in vector], abs=3e-8
    )


def test_incremental_publish_resumes_and_skips_unchanged_tables(
    spark, store, run, crash_before_commit
):
    outputs = publish.read_run_outputs(run)
    publish.publish_refresh(store, outputs, at(5))
    original_df = outputs[PRICE_BARS.name]
    updated_df = bars(spark, AAA=[100, 50, 60]).drop(PRICE_BARS.stamp)
    unchanged_df = original_df.filter(original_df.bar_date == day(1))
    outputs[PRICE_BARS.name] = unchanged_df.unionByName(
        updated_df.filter(updated_df.bar_date > day(1))
    )
    crash_before_commit(PRICE_BARS.name)
    with pytest.raises(OSError, match="staged crash"):
        publish.publish_refresh(store, outputs, at(9), skip_unchanged=True)
    for _ in range(2):
        assert collect_sorted_rows(
            publish.publish_refresh(store, outputs, at(9), skip_unchanged=True)
        ) == [
            ("news_price_signals", 0, 0, 1, 1),
            ("price_bars", 1, 1, 1, 3),
            ("ticker_metrics", 0, 0, 2, 2),
            ("ticker_news_chunk_embeddings", 0, 0, 1, 1),
            ("ticker_news_documents", 0, 0, 2, 2),
        ]
    timestamps = collect_sorted_rows(
        store.table(PRICE_BARS).read(), "bar_date", PRICE_BARS.stamp
    )
    assert timestamps == [(day(1), at(5)), (day(2), at(9)), (day(3), at(9))]
    assert [spec for spec in MARKET_TABLES if store.table(spec).version > 1] == [
        PRICE_BARS
    ]


def test_publishes_corrected_run_with_same_timestamp(spark, store, run):
    outputs = publish.read_run_outputs(run)
    publish.publish_refresh(store, outputs, at(5))
    corrected_df = bars(spark, AAA=[100, 50]).drop(PRICE_BARS.stamp)
    publish.publish_refresh(store, outputs | {PRICE_BARS.name: corrected_df}, at(5))
    assert collect_sorted_rows(store.table(PRICE_BARS).read(), "close") == [
        (50,),
        (100,),
    ]
    assert store.table(ARTICLES).version == 1


def test_publishes_nothing_if_any_output_violates_constraints(
    spark, store, run, tmp_path
):
    outputs = publish.read_run_outputs(run)
    wrong_dim_settings = replace(SETTINGS, encoder=HashingEncoder(8))
    other_store = Store(spark, str(tmp_path / "run"))
    outputs[CHUNKS.name] = refresh.refresh_chunks(
        other_store, outputs[ARTICLES.name], None, wrong_dim_settings
    )
    with pytest.raises(ConstraintError, match="wrong_dimension"):
        publish.publish_refresh(store, outputs, at(5))
    assert not any(store.table(spec).exists() for spec in MARKET_TABLES)


def test_overlapping_runs_with_full_history_match_full_recompute(
    spark, store, tmp_path
):
    closes = [100.0, 150.0, 120.0, 90.0, 99.0, 101.0]
    prices = create_responses_df(
        spark, "bars", body(*map(bar_json, range(1, 7), closes))
    )
    news = create_responses_df(
        spark, "news", body({"id": "a", "published_utc": "2025-06-04"})
    )
    run_store = Store(spark, str(tmp_path / "run"))
    for as_of, lookback_days in ((4, 3), (6, 2)):
        refresh.refresh_tables(
            run_store, prices, news, RefreshSettings(day(as_of), lookback_days)
        )
        outputs = publish.with_full_history(store, publish.read_run_outputs(run_store))
        publish.publish_refresh(store, outputs, noon(as_of))
    published_df = store.table(METRICS).read().drop(METRICS.stamp)
    assert collect_sorted_rows(published_df) == collect_sorted_rows(
        ticker_metrics(bars(spark, AAA=closes))
    )
    assert collect_sorted_rows(store.table(SIGNALS).read(), "daily_return") == [
        (-0.25,)
    ]


def test_daily_runs_resume_and_propagate_corrections_to_later_rows(
    spark, store, crash_before_commit
):
    closes = [100.0 + i % 7 for i in range(125)]
    store = replace(
        store, seeds={PRICE_BARS.name: bars(spark, AAA=closes, IDLE=[1, 2])}
    )
    responses_df = create_responses_df(
        spark,
        "bars",
        {"fetched_at": noon(127), "body": body(bar_json(70, 500.0), bar_json(36, 9.0))},
        {"fetched_at": noon(126), "body": body(bar_json(70, 1.0), bar_json(126, 2.0))},
    )
    crash_before_commit(METRICS.name, after_commits=1)
    with pytest.raises(OSError, match="staged crash"):
        daily.catch_up(store, responses_df)
    assert daily.finished_runs(store) == [day(126)]

    closes[69] = 500.0
    expected_df = ticker_metrics(bars(spark, AAA=[*closes, 2.0], IDLE=[1, 2]))
    resumed_df = daily.catch_up(store, responses_df)
    assert collect_sorted_rows(resumed_df.drop(METRICS.stamp)) == collect_sorted_rows(
        expected_df
    )
    assert daily.catch_up(store, responses_df).inputFiles() == resumed_df.inputFiles()


def test_merges_late_arriving_responses(spark, store):
    responses_df = create_responses_df(
        spark,
        "bars",
        {"fetched_at": noon(3), "body": body(bar_json(1, 1.0))},
        {"fetched_at": noon(4), "body": body(bar_json(3, 4.0))},
        {
            "fetched_at": noon(3).replace(hour=22),
            "body": body(bar_json(2, 2.0), bar_json(3, 3.0)),
        },
    )
    daily.catch_up(store, responses_df.filter("response_id < 3"))
    assert collect_sorted_rows(daily.catch_up(store, responses_df), "close") == [
        (1.0,),
        (2.0,),
        (4.0,),
    ]


def test_incremental_metrics_read_only_recent_history(spark, store):
    closes = [900.0] + [100.0 + i % 11 for i in range(200)]
    history_df = bars(spark, AAA=closes, SHORT=closes[:3])
    bars_table = store.table(PRICE_BARS)
    bars_table.overwrite(history_df.filter(history_df.bar_date < day(201)))
    daily.affected_metrics(store, PRICE_BARS, history_df)
    # Corrupt the files for the earliest months to verify that they are not read again.
    for file in bars_table.read_around(
        history_df.filter(history_df.bar_date < day(150))
    ).inputFiles():
        Path(urlparse(file).path).write_text("gone")

    new_day_df = history_df.filter(history_df.bar_date == day(201))
    publish.merge_into(bars_table, new_day_df)
    expected_df = ticker_metrics(history_df).filter(f"bar_date = '{day(201)}'")
    assert collect_sorted_rows(
        daily.affected_metrics(store, PRICE_BARS, new_day_df)
    ) == collect_sorted_rows(expected_df)


def test_split_adjusts_older_bars_exactly_once_after_crash(
    spark, store, crash_before_commit
):
    store.table(PRICE_BARS).overwrite(
        bars(spark, SPLIT=[None, *[90] * 7], FEW=[90] * 6)
    )
    incoming_df = bars(spark, SPLIT=[30] * 9, FEW=[30] * 6).filter(
        f"bar_date > '{day(2)}'"
    )
    crash_before_commit(PRICE_BARS.name)
    with pytest.raises(OSError, match="staged crash"):
        daily.merge_adjusting_splits(store, incoming_df, at(1))
    for _ in range(2):
        daily.merge_adjusting_splits(store, incoming_df, at(1))
        older_bars_df = store.table(PRICE_BARS).read().filter(f"bar_date <= '{day(2)}'")
        assert collect_sorted_rows(older_bars_df, "ticker", "close", "volume") == [
            *[("FEW", 90, 100)] * 2,
            ("SPLIT", 30, 300),
            ("SPLIT", None, 300),
        ]
    assert collect_sorted_rows(
        store.table(METRICS).read().filter("daily_return != 0"), "ticker"
    ) == [("FEW",)]
    assert collect_sorted_rows(store.table(daily.RESTATEMENTS).read()) == [
        ("SPLIT", 1 / 3, at(1))
    ]


def load_into_duckdb(export_dir, spec, num_loads: int = 2) -> pa.Table:
    """Run a table's exported SQL in DuckDB (twice by default) and return the loaded rows."""
    type_map = {
        "timestamp": "timestamptz",
        "array<string>": "jsonb",
        "array<float>": "vector",
    }
    columns_ddl = ", ".join(
        f"{name} {type_map.get(dtype, dtype)}" for name, dtype in spec.columns.items()
    )
    with duckdb.connect() as conn:
        conn.execute("CREATE TYPE jsonb AS JSON; CREATE TYPE vector AS DOUBLE[]")
        primary_key = ", ".join(spec.key)
        conn.execute(
            f"CREATE TABLE {spec.name} ({columns_ddl}, PRIMARY KEY ({primary_key}))"
        )
        for file in sorted((export_dir / spec.name).glob("part-*")) * num_loads:
            conn.execute(file.read_bytes().decode())
        return pa.table(conn.sql(f"FROM {spec.name} ORDER BY ALL"))


def test_load_script_reproduces_tables_in_database(run, tmp_path):
    report_df = publish.export_load_script(run, str(tmp_path))
    row_counts = dict(collect_sorted_rows(report_df, "table_name", "row_count"))
    for spec in MARKET_TABLES:
        source_df = publish.read_run_outputs(run)[spec.name].withColumnRenamed(
            "chunk_id", "id"
        )
        loaded = load_into_duckdb(tmp_path, spec).drop_columns(spec.stamp)
        assert row_counts[spec.name] == loaded.num_rows > 0
        for row, expected in zip(
            loaded.to_pylist(), collect_sorted_rows(source_df, *loaded.column_names)
        ):
            if spec is ARTICLES:
                row["keywords"] = json.loads(row["keywords"])
            if spec is CHUNKS:
                row["embedding"] = pytest.approx(row["embedding"], abs=5.1e-7)
            assert tuple(row.values()) == expected


def test_sql_export_batches_rows_and_overwrites_previous_export(spark, tmp_path):
    closes = [0.1 + 0.2, 1e-7, 1e22, math.inf, None] * 90
    bars_df = bars(spark, AAA=closes).coalesce(1)
    assert export_load_statements(bars_df, PRICE_BARS, str(tmp_path)) == (450, 3)
    assert load_into_duckdb(tmp_path, PRICE_BARS)["close"].to_pylist() == closes
    assert export_load_statements(bars(spark), PRICE_BARS, str(tmp_path)) == (0, 0)
    assert load_into_duckdb(tmp_path, PRICE_BARS).num_rows == 0


def test_export_does_not_overwrite_non_export_directory(spark, store):
    stored_df = store.table(PRICE_BARS).overwrite(bars(spark, AAA=[1]))
    with pytest.raises(FileExistsError):
        export_load_statements(stored_df, PRICE_BARS, store.root)
    assert store.table(PRICE_BARS).read().count() == 1


def test_json_export_preserves_nulls_and_microseconds(spark, tmp_path):
    rows = [
        ("a\n📈", "A", None, datetime(2025, 6, 1, 0, 0, 0, 1, UTC)),
        ("b", "B", None, None),
    ]
    for _ in range(2):
        export_dir = export_json(
            create_df(spark, WATCHLIST.ddl, rows), str(tmp_path), "watchlists"
        )
    assert collect_sorted_rows(read_json_export(spark, export_dir, WATCHLIST.ddl)) == [
        (*row, 4) for row in rows
    ]
