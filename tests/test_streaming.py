"""Test streams with out-of-order, partly duplicated micro-batches and one injected crash."""

import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at,
    bar_json,
    body,
    day,
    create_responses_df,
    collect_sorted_rows,
    table,
)
from tests.comparison import assert_same_table, run_sql
from tickerloom.functions.encoders import HashingEncoder
from tickerloom.operators.ingest import dedupe_bars, ingest_news
from tickerloom.operators.passages import chunk_articles, embed_chunks
from tickerloom.plans.publish import to_serving_rows
from tickerloom.plans.reporting import CUT_ARTICLES
from tickerloom.plans.user_state import with_request_ids
from tickerloom.queries import streams_sql, users_sql
from tickerloom.queries.context import AS_OF
from tickerloom.schemas import (
    ARTICLES,
    CHUNKS,
    METRICS,
    NEWS_RESPONSES,
    NOTES,
    PRICE_BARS,
    PRICE_RESPONSES,
    SIGNALS,
    USER_REQUESTS,
    VISITS,
    WATCHLIST,
)
from tickerloom.settings import LOOKBACK_DAYS, MOVE_THRESHOLD, Chunking
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.responses import parse_quotes
from tickerloom.streaming import news, prices, requests, signals

REPLAY_ARGS = [MOVE_THRESHOLD, (AS_OF - timedelta(LOOKBACK_DAYS), AS_OF)]
EMBEDDING_ARGS = [Chunking(), HashingEncoder()]


@pytest.fixture(scope="module")
def source(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def landing(spark, source, tmp_path_factory):
    """Write each streamed table as three files in random order, duplicating a third of the rows."""
    landing_dir = tmp_path_factory.mktemp("landing")
    for spec in (PRICE_RESPONSES, NEWS_RESPONSES, USER_REQUESTS):
        rows = pq.read_table(f"{source.folder}/{spec.name}.parquet")
        indices = [*range(rows.num_rows), *range(0, rows.num_rows, 3)]
        random.Random(11).shuffle(indices)
        table_dir = landing_dir / f"{spec.name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(rows.take(indices[part::3]), table_dir / f"{part}.parquet")
    return Inputs(spark, str(landing_dir))


@pytest.fixture
def seeded(store, source):
    specs = (PRICE_BARS, ARTICLES, WATCHLIST, VISITS, NOTES)
    return replace(store, seeds={spec.name: source.read(spec) for spec in specs})


@pytest.fixture
def run_with_a_crash(seeded, landing, crash_before_commit):
    """Return a function that crashes a job on its second commit to a table, then reruns it."""

    def run(job, sources, *job_args, crash_table: str, before_restart=lambda: None):
        def run_once():
            streams = [landing.stream(spec, files_per_batch=1) for spec in sources]
            job(seeded, *streams, *job_args).awaitTermination()

        crash_before_commit(crash_table, after_commits=1)
        with pytest.raises(StreamingQueryException, match="staged crash"):
            run_once()
        callback_result = before_restart()
        run_once()
        return callback_result

    return run


@pytest.mark.parametrize(
    "job, sources, further, spec",
    [
        (prices.stream_bars_upsert, [PRICE_RESPONSES], [], PRICE_BARS),
        (prices.stream_metrics, [PRICE_RESPONSES], [], METRICS),
        (prices.stream_move_alerts, [PRICE_RESPONSES], REPLAY_ARGS, prices.MOVE_ALERTS),
        (
            signals.stream_signals,
            [PRICE_RESPONSES, NEWS_RESPONSES],
            REPLAY_ARGS,
            SIGNALS,
        ),
        (news.stream_news_upsert, [NEWS_RESPONSES], [], ARTICLES),
        (news.stream_news_counts, [NEWS_RESPONSES], [], news.NEWS_COUNTS),
    ],
)
def test_stream_output_matches_batch_result(
    run_with_a_crash, seeded, source, job, sources, further, spec
):
    run_with_a_crash(job, sources, *further, crash_table=spec.name)
    expected = run_sql(getattr(streams_sql, job.__name__.upper()), source.folder)
    assert_same_table(
        seeded.table(spec).read().select(*expected.column_names).toArrow(), expected
    )


def test_watchlist_applies_requests_in_event_time_order(
    run_with_a_crash, seeded, source
):
    def read_quotes():
        return parse_quotes(source.read(PRICE_RESPONSES))

    job = requests.stream_watchlist_state
    run_with_a_crash(job, [USER_REQUESTS], read_quotes, crash_table=WATCHLIST.name)
    expected = run_sql(streams_sql.STREAM_WATCHLIST_STATE, source.folder)
    assert_same_table(seeded.table(WATCHLIST).read().toArrow(), expected)


def test_search_index_matches_deduplicated_articles(run_with_a_crash, seeded, source):
    job = news.stream_search_index
    run_with_a_crash(
        job, [NEWS_RESPONSES], *EMBEDDING_ARGS, crash_table="search_index_articles"
    )
    articles_df = ingest_news(source.read(NEWS_RESPONSES))
    chunks_df = embed_chunks(chunk_articles(articles_df), HashingEncoder())
    expected_df = to_serving_rows(chunks_df, CHUNKS, at(0)).drop(CHUNKS.stamp)
    assert collect_sorted_rows(
        seeded.table(CHUNKS).read().drop(CHUNKS.stamp)
    ) == collect_sorted_rows(expected_df)


def test_notes_are_appended_exactly_once_with_stable_ids(
    run_with_a_crash, seeded, source
):
    notes = seeded.table(with_request_ids(NOTES))
    rows_before_restart = run_with_a_crash(
        requests.stream_append_notes,
        [USER_REQUESTS],
        crash_table=NOTES.name,
        before_restart=lambda: collect_sorted_rows(notes.read()),
    )
    assert set(rows_before_restart) < set(collect_sorted_rows(notes.read()))
    expected = run_sql(users_sql.APPEND_NOTES, source.folder)
    for columns in (["note_id"], expected.column_names[1:]):
        assert_same_table(
            notes.read().select(*columns).toArrow(), expected.select(columns)
        )


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends a newer response to a directory and returns its stream."""
    inputs = Inputs(spark, str(tmp_path))
    response_ids = iter(range(1, 100))

    def append_response(spec, *elements):
        response_id = next(response_ids)
        endpoint = "bars" if spec is PRICE_RESPONSES else "news"
        row = {
            "response_id": response_id,
            "fetched_at": at(response_id),
            "body": body(*elements),
        }
        responses_df = create_responses_df(spark, endpoint, row)
        responses_df.write.mode("append").parquet(f"{tmp_path}/{spec.name}.parquet")
        return inputs.stream(spec)

    return append_response


def test_price_correction_retracts_alert(spark, store, land):
    store.table(WATCHLIST).overwrite(
        table(spark, WATCHLIST, [{"email": "e", "symbol": "AAA"}])
    )
    for input_bars, expected in (
        ([bar_json(0, 100), bar_json(1, 110)], [(day(1), "strong")]),
        ([bar_json(0, 109)], []),
    ):
        stream = land(PRICE_RESPONSES, *input_bars)
        prices.stream_move_alerts(store, stream).awaitTermination()
        alerts_df = store.table(prices.MOVE_ALERTS).read()
        assert collect_sorted_rows(alerts_df, "bar_date", "signal_strength") == expected


@pytest.fixture
def deduplicated(monkeypatch):
    """Capture the rows passed to each `prices.dedupe_bars` call, i.e. its shuffle input."""
    calls = []

    def dedupe_bars_spy(rows):
        calls.append(rows.toArrow().to_pylist())
        return dedupe_bars(rows)

    monkeypatch.setattr(prices, "dedupe_bars", dedupe_bars_spy)
    return calls


def test_alerts_shuffle_only_required_dates_and_columns(store, land, deduplicated):
    stream = land(PRICE_RESPONSES, *(bar_json(n, 100) for n in range(6)))
    prices.stream_move_alerts(store, stream, dates=(day(2), day(3))).awaitTermination()
    shuffled_rows = [row for call in deduplicated for row in call]
    assert {row["bar_date"] for row in shuffled_rows} == {day(2), day(3)}
    assert all(
        row.keys().isdisjoint({"open", "high", "low", "vwap"}) for row in shuffled_rows
    )


def test_alerts_resume_from_full_bar_schema_and_skip_malformed_rows(
    spark, store, tmp_path
):
    store.table(WATCHLIST).overwrite(
        table(spark, WATCHLIST, [{"email": "e", "symbol": "AAA"}])
    )
    prior_bar = {
        "ticker": "AAA",
        "bar_date": day(0),
        "open": 1.0,
        "close": 100.0,
        "response_id": 0,
    }
    full_spec = prices.DELIVERED_BARS.named("move_alerts_bars")
    store.table(full_spec).overwrite(
        table(spark, full_spec, [prior_bar], ingested_at=at(-1), position=0)
    )
    # Synthetic responses with intentionally malformed records.
    response = {
        "response_id": 9,
        "body": body(bar_json(1, 300), None, {"c": 1}, bar_json(1, 104)),
    }
    responses_df = create_responses_df(
        spark,
        "bars",
        response,
        response,
        {**response, "ticker": None},
        None,
        "",
        body(),
    )
    responses_df.write.parquet(f"{tmp_path}/{PRICE_RESPONSES.name}.parquet")
    stream = Inputs(spark, str(tmp_path)).stream(PRICE_RESPONSES)
    prices.stream_move_alerts(store, stream).awaitTermination()
    alerts_df = store.table(prices.MOVE_ALERTS).read()
    assert collect_sorted_rows(alerts_df) == [
        ("e", "AAA", day(1), 104.0, 0.04, "material")
    ]


def test_upsert_into_new_month_partitions_skips_shuffle(spark, store, deduplicated):
    target = store.table(prices.ALERT_BARS)
    for n in (1, 31):
        rows = [{"ticker": ticker, "bar_date": day(n)} for ticker in ("A", None)]
        batch_df = table(spark, target.spec, rows, response_id=n, ingested_at=at(n))
        prices.upsert_bar_deliveries(
            target, batch_df.withColumnRenamed("ingested_at", "fetched_at")
        )
    assert collect_sorted_rows(target.read(), "ticker", "bar_date", "ingested_at") == [
        (ticker, day(n), at(n)) for ticker in ("A", None) for n in (1, 31)
    ]
    assert deduplicated == []


def test_upsert_skips_shuffle_for_unaffected_and_strictly_newer_bars(
    spark, store, deduplicated
):
    existing_rows = [
        {"ticker": ticker, "bar_date": day(n)} for ticker in "ABC" for n in (1, 2, 3)
    ]
    target = store.table(prices.DELIVERED_BARS)
    target.overwrite(
        table(
            spark,
            target.spec,
            existing_rows,
            close=1.0,
            response_id=1,
            ingested_at=at(1),
        )
    )
    updates = [{"ticker": "A", "bar_date": day(3)}, {"ticker": "B", "bar_date": day(2)}]
    batch_df = table(
        spark, target.spec, updates, close=2.0, response_id=2, ingested_at=at(2)
    )
    merged_df = prices.upsert_bar_deliveries(
        target, batch_df.withColumnRenamed("ingested_at", "fetched_at")
    )
    assert [
        close for *_, close in collect_sorted_rows(merged_df, *PRICE_BARS.key, "close")
    ] == [
        *(1, 1, 2),
        *(1, 2, 1),
        *(1, 1, 1),
    ]
    (shuffled_rows,) = deduplicated
    priced_keys = sorted(
        (row["ticker"], row["bar_date"]) for row in shuffled_rows if row["close"]
    )
    assert priced_keys == [("A", day(3)), ("B", day(2)), ("B", day(3))]


@pytest.mark.parametrize("groups", [2, prices.TICKER_GROUPS])
def test_incremental_upserts_match_full_deduplication(
    spark, store, monkeypatch, groups
):
    monkeypatch.setattr(prices, "TICKER_GROUPS", groups)
    rng = random.Random(3)
    target = store.table(prices.DELIVERED_BARS)
    keys = [(ticker, day(n)) for ticker in [*"ABCD", None] for n in range(1, 9)]

    def create_random_bars(count, response_ids, timestamps):
        rows = (
            {
                "ticker": ticker,
                "bar_date": bar_date,
                "close": rng.choice([rng.random(), None]),
                "ingested_at": rng.choice(timestamps),
                "response_id": rng.choice(response_ids),
            }
            for ticker, bar_date in rng.sample(keys, count)
        )
        return table(spark, target.spec, rows).withColumnRenamed(
            "ingested_at", "fetched_at"
        )

    # Preloaded bars have no response ID, so any delivered bar replaces them even if they are newer.
    all_bars_df = create_random_bars(30, [None], [at(99)])
    target.overwrite(all_bars_df.withColumnRenamed("fetched_at", "ingested_at"))
    first_df = create_random_bars(12, [5], [at(2), at(3), None])
    mixed_df = create_random_bars(16, [4, 6], [at(1), at(3), at(4), None])
    for batch_df in (first_df, mixed_df, mixed_df, mixed_df.limit(0)):
        merged_df = prices.upsert_bar_deliveries(target, batch_df)
        all_bars_df = all_bars_df.union(batch_df)
        assert collect_sorted_rows(merged_df) == collect_sorted_rows(
            dedupe_bars(all_bars_df)
        )


def test_signals_apply_article_and_bar_corrections_without_reading_unaffected_partitions(
    store, land, crash_before_commit
):
    def create_article(article_id, day_number):
        return {
            "id": article_id,
            "published_utc": day_number and f"{day(day_number)}T12:00:00Z",
        }

    def run_stream():
        signals.stream_signals(store, price_stream, news_stream).awaitTermination()

    price_stream = land(
        PRICE_RESPONSES, *(bar_json(n, 100) for n in (-100, -99, -1, 1, 2))
    )
    days = {"february": -99, "moved": -1, "undated": -1, "regraded": 2}
    news_stream = land(NEWS_RESPONSES, *map(create_article, days, days.values()))
    run_stream()

    february_files = {
        path: path.read_bytes()
        for spec in (SIGNALS, signals.DATED_HEADLINES)
        for path in Path(store.root, spec.name).glob("data/*/part=2025-02-01/*.parquet")
    }
    assert len(february_files) == 2
    for path in february_files:
        # Intentionally corrupt these files so the job fails if it reads any of them.
        path.write_bytes(b"unreadable")
    land(PRICE_RESPONSES, bar_json(2, 110))
    land(
        NEWS_RESPONSES,
        create_article("february", -99),
        create_article("moved", 1),
        create_article("undated", None),
    )
    crash_before_commit(signals.DELIVERED_HEADLINES.name)
    with pytest.raises(StreamingQueryException, match="staged crash"):
        run_stream()
    run_stream()

    for path, content in february_files.items():
        path.write_bytes(content)
    assert collect_sorted_rows(
        store.table(SIGNALS).read(), "article_id", "bar_date", "signal_strength"
    ) == [
        ("february", day(-99), "routine"),
        ("moved", day(1), "routine"),
        ("regraded", day(2), "strong"),
    ]


def test_running_stream_alerts_on_bar_dated_after_query_start(spark, store, land):
    store.table(WATCHLIST).overwrite(
        table(spark, WATCHLIST, [{"email": "e", "symbol": "AAA"}])
    )
    stream = land(PRICE_RESPONSES, bar_json(0, 100))
    query = prices.stream_move_alerts(store, stream, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        land(PRICE_RESPONSES, bar_json(20_000, 120))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(store.table(prices.MOVE_ALERTS).read(), "bar_date") == [
        (day(20_000),)
    ]


def test_search_index_skips_unchanged_articles_and_deletes_stale_chunks(store, land):
    def index_article(description):
        stream = land(NEWS_RESPONSES, {"id": "a", "description": description})
        news.stream_search_index(store, stream, *EMBEDDING_ARGS).awaitTermination()
        return collect_sorted_rows(store.table(CHUNKS).read(), "id", "embedded_at")

    initial_chunks = index_article("long " * 200)
    assert len(initial_chunks) == 2 and index_article("long " * 200) == initial_chunks
    assert index_article("too short") == []


def test_news_counts_deduplicate_late_data_after_state_eviction(spark, store, tmp_path):
    def append_response(week, *ids):
        articles = ({"id": key, "published_utc": "2025-06-01T10:00:00Z"} for key in ids)
        row = {
            "response_id": week,
            "fetched_at": at(week * 7 * 86_400),
            "body": body(*articles),
        }
        create_responses_df(spark, "news", row).write.mode("append").parquet(
            landing_path
        )

    def run_and_count_state_rows():
        stream = Inputs(spark, str(tmp_path)).stream(NEWS_RESPONSES)
        query = news.stream_news_counts(store, stream, memory="1 millisecond")
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    landing_path = f"{tmp_path}/{NEWS_RESPONSES.name}.parquet"
    state_row_counts = []
    for week, ids in ((1, "abc"), (2, "def"), (3, "ghi")):
        append_response(week, *ids)
        state_row_counts.append(run_and_count_state_rows())
    assert state_row_counts == [6, 6, 6]

    append_response(1, *"abc")
    append_response(9, *"az")
    run_and_count_state_rows()
    assert collect_sorted_rows(store.table(news.NEWS_COUNTS).read()) == [
        ("AAA", day(1), 10, 11, at(7 * 86_400))
    ]


def test_facts_are_counted_once_after_crash_between_table_commits(
    run_with_a_crash, seeded, source
):
    run_with_a_crash(
        news.stream_news_counts, [NEWS_RESPONSES], crash_table=news.COUNTED_FACTS.name
    )
    expected = run_sql(streams_sql.STREAM_NEWS_COUNTS, source.folder)
    assert_same_table(seeded.table(news.NEWS_COUNTS).read().toArrow(), expected)


def test_new_articles_do_not_rewrite_files_and_truncation_is_reported(
    store, land, caplog
):
    def ingest_and_list_files(*articles):
        stream = land(NEWS_RESPONSES, *articles)
        index_query = news.stream_search_index(
            store, stream, Chunking(max_chunks=2), HashingEncoder()
        )
        news.stream_news_upsert(store, stream).awaitTermination()
        index_query.awaitTermination()
        return {
            f
            for spec in (ARTICLES, CHUNKS)
            for f in store.table(spec).read().inputFiles()
        }

    initial_files = ingest_and_list_files(
        *({"id": f"old{n}", "title": "word " * 20} for n in range(30))
    )
    new_articles = [
        {"id": f"new{n}", "title": "word " * (20 if n else 600)} for n in range(30)
    ]
    assert initial_files < ingest_and_list_files(*new_articles)
    assert collect_sorted_rows(store.table(CUT_ARTICLES).read()) == [("new0", 3, 1_500)]
    assert "cuts 1 articles by 3 chunks" in caplog.text
