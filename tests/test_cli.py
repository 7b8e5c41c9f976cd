"""End-to-end tests of the store lifecycle through the CLI."""

import pytest

from tickerloom.cli import STREAMS, build_parser, main
from tickerloom.functions.encoders import MODEL_SETTING
from tickerloom.queries.catalog import all_queries
from tickerloom.schemas import ARTICLES, CHUNKS, METRICS, NOTES, PRICE_BARS
from tickerloom.sources.inputs import Inputs


@pytest.fixture
def run(store, data_root, tmp_path):
    paths = {"data": data_root / "sf0.001", "store": store.root, "tmp": tmp_path}
    return lambda command: main([arg.format(**paths) for arg in command.split()])


def test_queries_command_lists_all_queries(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())


@pytest.mark.parametrize("job", STREAMS)
def test_parser_accepts_every_streaming_job(job):
    assert (
        build_parser().parse_args(["stream", job, "--data", "d", "--store", "s"]).job
        == job
    )


def test_bootstrap_refresh_and_query_store(spark, store, run, tmp_path):
    def count_rows(spec) -> int:
        return store.table(spec).read().count()

    run("bootstrap --data {data} --store {store}")
    run("backfill --store {store}")
    initial_bar_count = count_rows(PRICE_BARS)
    initial_note_count = count_rows(NOTES)
    run(
        "refresh --data {data} --run {tmp}/run --watchlist {store} --as-of 2025-06-30 --bodies"
    )
    options = "--clock 2025-07-01T00:00Z --full-history --adjust-splits"
    run("publish --run {tmp}/run --store {store} " + options)
    assert count_rows(METRICS) == count_rows(PRICE_BARS) > initial_bar_count

    run("apply-requests --data {data} --store {store}")
    batch_note_count = count_rows(NOTES)
    run("stream notes --data {data} --store {store}")
    assert count_rows(NOTES) == batch_note_count != initial_note_count

    run(
        "query signal_board --data {store} --where rank=1 --output {tmp}/board --format json"
    )
    assert {row.rank for row in spark.read.json(f"{tmp_path}/board").collect()} == {1}

    run("reembed --data {store} --target {tmp}/hashed")
    run("index --store {tmp}/hashed")
    for options in ("--output {tmp}/exact", "--output {tmp}/probed --probes 100"):
        run(f"search quarter --store {{tmp}}/hashed --limit 3 {options}")
    exact_df, probed_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("exact", "probed")
    )
    assert all("quarter" in row.chunk_text for row in exact_df.collect())
    assert (
        exact_df.join(probed_df, ["rank", "chunk_id"]).count() == 3 < count_rows(CHUNKS)
    )


def test_repair_with_trained_encoder_and_run_study(
    spark, store, run, data_root, tmp_path, configure
):
    configure(MODEL_SETTING, "")
    for spec in (PRICE_BARS, ARTICLES):
        store.table(spec).overwrite(
            Inputs(spark, str(data_root / "sf0.001")).read(spec)
        )
    run("learn-encoder --data {data} --target {tmp}/model")
    run("--model {tmp}/model repair --data {data} --store {store}")
    (model_row,) = store.table(CHUNKS).read().select("model_name").distinct().collect()
    assert model_row.model_name.startswith("learnt-")

    run(
        "study --store {store} --namespace study --move-threshold 9 --output {tmp}/signals"
    )
    strengths_df = (
        spark.read.parquet(f"{tmp_path}/signals").select("signal_strength").distinct()
    )
    assert strengths_df.collect() == [("routine",)]
