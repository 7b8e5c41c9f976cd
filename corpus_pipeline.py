"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents` and `benchmark` tables. Every stage except the last preserves its input columns.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tickerloom.llm.decontamination import find_contamination
from tickerloom.llm.jaccard import drop_near_duplicates
from tickerloom.llm.mixing import cycle_weights, mix_sources, repeat_epochs
from tickerloom.llm.quality import apply_quality_rules
from tickerloom.llm.queries import (
    SHARDS,
    SOURCE_WEIGHTS,
    read_benchmark,
    read_documents,
)
from tickerloom.llm.sharding import interleave_shards, write_shards
from tickerloom.scratch import stage
from tickerloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return (
        apply_quality_rules(_with_document_struct(docs))
        .filter("kept")
        .select("document.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group. Blank texts are not grouped."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Null and empty texts never match and are kept."""
    flagged_df = find_contamination(
        _with_document_struct(docs), read_benchmark(spark, sf_dir)
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source's share of the words matches its weight.

    A document appears once per epoch with the same id. At most one row per source is truncated to
    meet the budget exactly, and its `n_chars` is updated if that column exists. Texts without words
    are dropped, and a null source is treated as a separate source.
    """
    mixed_df = repeat_epochs(
        mix_sources(_with_document_struct(docs), cycle_weights(docs, SOURCE_WEIGHTS))
    )
    text, document = col("text"), col("document")
    truncated_document = document.withField("text", text)
    if "n_chars" in docs.columns:
        truncated_document = truncated_document.withField("n_chars", length(text))
    output_document = when(text == document["text"], document).otherwise(
        truncated_document
    )
    return mixed_df.select(output_document.alias("document")).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `shard` and `slot` columns for every row, including rows with nulls."""
    return interleave_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`. An empty table yields an empty result.

    Each stage is written as Parquet under `spark.checkpoint.dir` and read back for the next.
    """
    docs = read_documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.tables), args.output)


def _with_document_struct(docs: DataFrame) -> DataFrame:
    """Select the operator input columns and preserve the original row in a `document` struct."""
    return docs.select(
        "doc_id", "text", "lang", "source", struct("*").alias("document")
    )


if __name__ == "__main__":
    main()
