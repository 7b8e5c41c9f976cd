"""Tests for full article coverage in the search table: repairs, and refreshes with and without a chunk limit."""

from collections import Counter, defaultdict

from tests.builders import (
    START,
    at,
    bar_json,
    body,
    write_tables,
    create_df,
    create_responses_df,
    collect_sorted_rows,
    table,
)
from tests.comparison import run_sql
from tickerloom.functions.encoders import HashingEncoder
from tickerloom.plans.indexing import build_vector_index, open_vector_index
from tickerloom.plans.repair import repair_search_table
from tickerloom.queries import passages, passages_sql, refresh
from tickerloom.queries.context import FIXED_NOW
from tickerloom.schemas import ARTICLE_PAGES, ARTICLES, CHUNKS, PRICE_BARS
from tickerloom.sources.inputs import Inputs

VECTOR = [1.0] * 384


def stored_chunks(spark, *chunk_ids, **overrides):
    rows = [
        {"id": chunk_id, "article_id": chunk_id.partition(":")[0]}
        for chunk_id in chunk_ids
    ]
    defaults = {
        "chunk_text": "old",
        "embedding": VECTOR,
        "embedded_at": at(1),
        "ticker": "OLD",
    }
    return table(spark, CHUNKS, rows, **defaults | overrides)


def stored_articles(spark, *article_ids):
    rows = [
        {"id": key, "article_url": key, "title": f"{key} " * 20} for key in article_ids
    ]
    return table(spark, ARTICLES, rows, ticker="NEW", synced_at=at(1))


def test_repair_fixes_all_defects_updates_index_and_is_idempotent(spark, store):
    chunks_df = (
        stored_chunks(spark, "sound:0", "sound:7", "orphan:0", "blank:0", "stale:0")
        .union(stored_chunks(spark, "blank:1", embedding=[0.0] * 384))
        .union(stored_chunks(spark, "stale:5", "x:0", embedded_at=at(0)))
    )
    store.table(ARTICLES).overwrite(
        stored_articles(spark, "sound", "blank", "stale", "long", "x")
    )
    build_vector_index(store, store.table(CHUNKS).overwrite(chunks_df))
    pages_df = create_df(
        spark, ARTICLE_PAGES.ddl, [(1, "long", START, "<p>" + "é" * 20_000)]
    )

    report_df = repair_search_table(store, pages_df, HashingEncoder(), at(2))
    assert collect_sorted_rows(report_df) == [(1, 1, 2, 1, 31, 6)]
    repaired_rows = collect_sorted_rows(
        store.table(CHUNKS).read(), "article_id", "ticker", "embedded_at"
    )
    assert Counter(repaired_rows) == {
        ("sound", "OLD", at(1)): 2,
        ("blank", "NEW", at(2)): 1,
        ("stale", "NEW", at(2)): 1,
        ("long", "NEW", at(2)): 29,
    }
    index_entries = collect_sorted_rows(
        open_vector_index(store).members, "chunk_id", "chunk_text"
    )
    assert index_entries == collect_sorted_rows(
        store.table(CHUNKS).read(), "id", "chunk_text"
    )

    report_df = repair_search_table(store, pages_df, HashingEncoder(), at(3))
    assert collect_sorted_rows(report_df) == [(1, 0, 0, 0, 0, 0)]
    assert store.table(CHUNKS).version == 2


def test_insert_only_repair_does_not_rewrite_files(spark, store):
    article_ids = [f"story{i}" for i in range(80)]
    store.table(ARTICLES).overwrite(stored_articles(spark, *article_ids))
    before_df = store.table(CHUNKS).overwrite(
        stored_chunks(spark, *(f"{key}:0" for key in article_ids[:40]))
    )
    repair_search_table(
        store, create_df(spark, ARTICLE_PAGES.ddl, []), HashingEncoder(), at(2)
    )
    after_df = store.table(CHUNKS).read()
    assert (
        set(before_df.inputFiles()) < set(after_df.inputFiles())
        and after_df.count() == 80
    )


def test_repair_matches_python_reference_implementation(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.01"))
    columns = list(CHUNKS.columns)[:5]
    ordered_bodies_sql = f"""
        SELECT article_url, body FROM ({passages_sql.EXTRACT_BODIES}) NATURAL JOIN article_pages
        WHERE body IS NOT NULL AND article_url != '' ORDER BY fetched_at, fetch_id"""
    latest_body_by_url = dict(
        zip(*run_sql(ordered_bodies_sql, inputs.folder).to_pydict().values())
    )
    article_chunks, expected = defaultdict(list), []
    for chunk in collect_sorted_rows(
        inputs.read(CHUNKS), *columns, "embedded_at", "embedding"
    ):
        article_chunks[chunk[1]].append(chunk)
    for article in inputs.read(ARTICLES).toArrow().to_pylist():
        key, summary_parts = article["id"], filter(
            None, (article["title"], article["description"])
        )
        if article_chunks[key] and all(
            any(c[-1]) and c[-2] >= article["synced_at"] for c in article_chunks[key]
        ):
            expected += [chunk[:-1] for chunk in article_chunks[key]]
            continue
        text = latest_body_by_url.get(article["article_url"], ". ".join(summary_parts))
        windows = enumerate(
            text[start : start + 800] for start in range(0, len(text) - 50, 700)
        )
        expected += [
            (f"{key}:{i}", key, article["ticker"], i, chunk_text, FIXED_NOW)
            for i, chunk_text in windows
        ]
    repaired_df = passages.repair_search_table(spark, inputs.folder)
    assert collect_sorted_rows(repaired_df, *columns, "embedded_at") == sorted(expected)


def test_long_article_is_published_in_full_or_truncation_is_logged(
    spark, tmp_path, caplog
):
    input_dir = write_tables(
        tmp_path,
        price_responses=create_responses_df(spark, "bars", body(bar_json(1, 100))),
        news_responses=create_responses_df(
            spark, "news", body({"id": "a", "description": "word " * 4_000})
        ),
        **{
            spec.name: table(spark, spec, [])
            for spec in (ARTICLE_PAGES, PRICE_BARS, ARTICLES, CHUNKS)
        },
    )
    all_chunks_df = refresh.publish_whole_articles(spark, input_dir)
    assert collect_sorted_rows(all_chunks_df, "chunk_index") == [
        (i,) for i in range(29)
    ]
    assert "budget" not in caplog.text
    assert refresh.upsert_chunks(spark, input_dir).count() == 20
    assert "cuts 1 articles by 9 chunks and 5900 code points" in caplog.text
