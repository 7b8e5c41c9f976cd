"""Predefined `(spark, data_dir)` queries that run each operator on a directory's `documents`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    array_union,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tickerloom.llm.alignment import align_tokenizers
from tickerloom.llm.byte_tokens import ByteLevelBpe, SentencePieceTokenizer
from tickerloom.llm.decontamination import find_contamination
from tickerloom.llm.jaccard import near_duplicate_groups
from tickerloom.llm.license_templates import FAMILY_NAMES, NOTICES
from tickerloom.llm.licenses import scan_licenses
from tickerloom.llm.main_text import extract_main_text
from tickerloom.llm.mixing import cycle_weights, mix_sources
from tickerloom.llm.pii import DISCOVERED_KIND, find_personal_data, redact
from tickerloom.llm.quality import apply_quality_rules
from tickerloom.llm.sharding import interleave_shards
from tickerloom.llm.suffix_dedup import remove_repeated_substrings, extract_span_texts
from tickerloom.llm.token_counts import BytePairTokenizer, count_tokens
from tickerloom.llm.token_files import read_token_files, write_token_files
from tickerloom.llm.vocabularies import (
    CachedWordEncoder,
    read_tokenizer_bytes,
    read_tokenizer_file,
)
from tickerloom.llm.words import SPACED_WORD_PATTERN, count_matches, text_or_empty
from tickerloom.scratch import new_scratch_folder

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 1

# Storage overhead per document, in addition to its text.
ID_BYTES = 8

# A passage must exceed this word count. Prose averages over four bytes per word, including spaces.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 4 * PASSAGE_WORDS


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 24 shards, balanced by row count and source mixture."""
    text_bytes = text_or_empty().cast("binary")
    docs = read_documents(spark, data_dir).withColumns(
        {
            "size": length(text_bytes).cast("bigint") + ID_BYTES,
            "text_crc32": crc32(text_bytes),
        }
    )
    return interleave_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 on 5-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(col("item_ids")).alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and results; `base_failed` flags text too short or too repetitive."""
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        *(f"counts.{name}" for name in count_fields),
        arrays_overlap("broken_rules", lit(["length", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count byte-level BPE tokens per document and per line."""
    tokenizer = BytePairTokenizer(read_tokenizer_file("byte_bpe_50k.tiktoken"))
    return count_tokens(read_documents(spark, data_dir), tokenizer)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = new_scratch_folder(spark)
    encoder = CachedWordEncoder(read_tokenizer_file("word_bpe_49k.json"))
    write_token_files(read_documents(spark, data_dir), output_dir, encoder, END_ID)
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, including every match on a bare family name.

    The base columns cover only the family name matches.
    """
    scanned = scan_licenses(read_documents(spark, data_dir), FAMILY_NAMES + NOTICES)
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _count(base_matches).alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(array_sort(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join(array_sort(array_union("labels", base_matches["label"])), ",").alias(
            "labels"
        ),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, weighting sources 5, 2, 1, 5, ... in name order."""
    docs = read_documents(spark, data_dir)
    mixed = mix_sources(docs, cycle_weights(docs, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those in known formats."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return _count(F.filter("spans", lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    base_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        _count(col("spans")).alias("n_spans"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII redacted, and the number of spans detected."""
    redacted = redact(find_personal_data(read_documents(spark, data_dir)))
    return redacted.select("doc_id", "text", _count(col("spans")).alias("n_spans"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes; report counts and a digest of the remaining text.

    A duplicate passage of over 50 words can fall below the removal threshold. `n_passages` counts
    all such passages of at least 200 bytes, whether or not they were removed.
    """
    deduplicated = remove_repeated_substrings(
        read_documents(spark, data_dir), reported_length=PASSAGE_BYTES
    )
    repeated_texts = extract_span_texts(text_or_empty(), col("repeated_spans"))
    passages = F.filter(
        repeated_texts,
        lambda text: count_matches(text, SPACED_WORD_PATTERN) > PASSAGE_WORDS,
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count(col("removed_spans")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        _count(passages).alias("n_passages"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each row in `pages`, with its length in code points."""
    texts = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE tokens with its SentencePiece tokens."""
    byte_bpe = ByteLevelBpe(read_tokenizer_file("byte_bpe_50k.json"))
    sentencepiece = SentencePieceTokenizer(read_tokenizer_bytes("piece_bpe_32k.model"))
    aligned = align_tokenizers(
        read_documents(spark, data_dir), byte_bpe, sentencepiece
    ).documents
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def _count(items: Column) -> Column:
    return size(items).cast("bigint")
