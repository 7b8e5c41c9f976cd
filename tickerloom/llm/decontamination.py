"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by its k-gram with the smallest hash. Identical windows select
the same k-gram, so joining documents and benchmark items on fingerprint finds every shared window.
Each match is then expanded to its surrounding windows and verified by comparing their words, so
the result is exact.

Items shorter than a window are fingerprinted by a prefix of one common length, and each prefix
match is expanded to every short item size. Short items therefore add only one pass, regardless of
how many distinct sizes they have.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    bit_or,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.rows import (
    DOCUMENT_KEY,
    select_with_passthrough,
    select_with_key,
    merge_spans,
    restore_columns,
    total_length,
)
from tickerloom.llm.words import (
    PLAIN_WORD_PATTERN,
    count_matches,
    plain_words,
    text_or_empty,
)
from tickerloom.operators.joins import salted_join
from tickerloom.scratch import stage

# Maximum number of 64-bit rows in the prefilter bitmap, regardless of benchmark size.
SIEVE_ROWS = 2**20

# Spark interprets lambdas but compiles plain expressions, so each row unrolls a run of windows.
# Much longer runs generate a method that is too large for the JVM's JIT compiler.
WINDOWS_PER_RUN = 9


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7
) -> DataFrame:
    """Find word spans that documents share with benchmark items (`item_id`, `text`).

    A word is a hit if it is part of a sequence that matches `window` consecutive words of an item,
    or all of a shorter item. Matching ignores ASCII punctuation and ASCII case. `gram` is the
    fingerprint length; it affects performance but not the result.

    Adds `n_words`, `hit_spans` (maximal runs of hit words, zero-based, end exclusive), `n_hit`,
    `item_ids` (sorted distinct strings) and `contaminated`. Null or empty text on either side has
    no words and never matches. Items with a null ID produce hits but are omitted from `item_ids`.
    Duplicate rows get identical results.
    """
    if not 1 <= gram <= window:
        raise ValueError(f"gram must be from 1 to the window of {window}, not {gram}")
    items = benchmark.select(
        col("item_id").cast("string"), plain_words(text_or_empty()).alias("words")
    )
    items = stage(items.withColumn("size", least(F.size("words"), lit(window))))
    sizes = _sizes_by_length(items, window, gram)
    is_full_window = col("size") == window
    prefix_length = min(sizes, default=window)
    items = items.withColumn(
        "length", when(is_full_window, window).otherwise(prefix_length)
    )
    winnowed = _winnow(items, window, gram).filter(
        is_full_window | (col("position") == 0)
    )
    item_fingerprints = stage(_trim_to_context(winnowed, window, gram))
    item_windows, item_sets = _distinct_windows(item_fingerprints)

    texts = select_with_key(docs, words=plain_words(text_or_empty()))
    texts = texts.withColumn("length", explode(lit(list(sizes)).cast("array<int>")))
    probes = _trim_to_context(
        _prefilter_fingerprints(_winnow(texts, window, gram), item_fingerprints),
        window,
        gram,
    )
    short_sizes = lit(sizes.get(prefix_length, [])).cast("array<int>")
    window_sizes = when(col("length") == window, lit([window])).otherwise(short_sizes)
    doc_windows = _explode_windows(probes.withColumn("size", explode(window_sizes)))
    candidates = _prefilter_fingerprints(
        *(df.withColumn("hash", _window_hash()) for df in (doc_windows, item_windows))
    )
    candidates = stage(
        candidates.select(*DOCUMENT_KEY, "start", "fingerprint", "words")
    )
    matched = salted_join(
        candidates, item_windows, ["fingerprint", "words"], "id_hash, start"
    )
    hits = stage(
        matched.select(
            *DOCUMENT_KEY, "start", expr("start + size(words) AS end"), "item_set"
        )
    )

    hits_by_doc = merge_spans(hits).join(_item_ids(hits, item_sets), DOCUMENT_KEY)
    joined = select_with_passthrough(
        docs, n_words=count_matches(text_or_empty(), PLAIN_WORD_PATTERN)
    ).join(hits_by_doc, DOCUMENT_KEY, "left")
    spans = coalesce("spans", array())
    return restore_columns(
        joined,
        docs,
        n_words=col("n_words"),
        hit_spans=spans,
        n_hit=total_length(spans),
        item_ids=coalesce("item_ids", array()),
        contaminated=col("spans").isNotNull(),
    )


def _sizes_by_length(items: DataFrame, window: int, gram: int) -> dict[int, list[int]]:
    """Group the items' window sizes by winnowing length. There are at most two lengths."""
    sizes = sorted(
        size for (size,) in items.select("size").distinct().collect() if size
    )
    grouped_sizes: dict[int, list[int]] = {}
    for size in sizes:
        grouped_sizes.setdefault(
            window if size == window else min(sizes[0], gram), []
        ).append(size)
    return grouped_sizes


def _window_hash() -> Column:
    return shiftrightunsigned(xxhash64("words"), 32)


def _winnow(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Winnow `words` in windows of `length`, returning one row per fingerprint (`position`, `hash`)."""
    words = col("words")
    length = col("length")
    run_start = col("first")
    gram_size = least(length, lit(gram))
    last_start = F.size(words) - length

    def pack_hash(start: Column) -> Column:
        # Pack the position into the low bits so that hash ties resolve to the leftmost k-gram.
        return shiftleft(xxhash64(F.slice(words, start + 1, gram_size)), 32).bitwiseOR(
            start
        )

    # Consecutive runs overlap by one window, and the later run skips that window's fingerprint.
    run_starts = when(
        last_start >= 0, sequence(lit(0), last_start, lit(WINDOWS_PER_RUN - 1))
    )
    hashes = array(
        [pack_hash(run_start + i) for i in range(WINDOWS_PER_RUN + window - gram)]
    )
    min_hashes = array(
        [array_min(F.slice("marks", i + 1, "choices")) for i in range(WINDOWS_PER_RUN)]
    )
    fingerprints = array_distinct(
        F.slice(min_hashes, 1, least(last_start - run_start + 1, lit(WINDOWS_PER_RUN)))
    )
    return (
        texts.withColumn("first", explode(run_starts))
        .withColumns({"marks": hashes, "choices": length - gram_size + 1})
        .select("*", posexplode(fingerprints).alias("place", "mark"))
        .filter("place > 0 OR first = 0")
        .selectExpr(
            *texts.columns, "int(mark & 2147483647) AS position", "mark >>> 32 AS hash"
        )
    )


def _prefilter_fingerprints(
    fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Filter fingerprints against a broadcast bitmap of benchmark hashes before any shuffle."""
    row = expr(f"(hash >> 6) % {SIEVE_ROWS}")
    bit = expr("1L << int(hash & 63)")
    bitmap = item_fingerprints.groupBy(row.alias("sieve_row")).agg(
        bit_or(bit).alias("bits")
    )
    is_set = (row == col("sieve_row")) & (bit.bitwiseAND(col("bits")) != 0)
    return fingerprints.join(broadcast(bitmap), is_set, "left_semi")


def _trim_to_context(fingerprints: DataFrame, window: int, gram: int) -> DataFrame:
    """Keep only the words that can fall in a window containing the fingerprint."""
    words = col("words")
    length = col("length")
    position = col("position")
    gram_size = least(length, lit(gram))
    lookback = least(position, length - gram_size)
    return fingerprints.withColumns(
        {
            "fingerprint": xxhash64(length, F.slice(words, position + 1, gram_size)),
            "ahead": F.slice(words, position + 1, window),
            "behind": F.slice(words, position - lookback + 1, lookback),
        }
    ).drop("words")


def _explode_windows(fingerprints: DataFrame) -> DataFrame:
    """Return one row (`start`, `words`) per window of `size` words around each fingerprint."""
    behind, ahead, size, shift = map(col, ("behind", "ahead", "size", "shift"))
    return (
        fingerprints.withColumn("shift", explode(sequence(lit(0), F.size(behind))))
        .withColumn("words", F.slice(concat(behind, ahead), shift + 1, size))
        .filter(F.size("words") == size)
        .withColumn("start", col("position") - F.size(behind) + shift)
    )


def _distinct_windows(item_fingerprints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated benchmark windows and the mapping from `item_set` to `item_id`.

    `item_set` is a hash of the IDs of the items containing a window. An instruction shared by
    thousands of items therefore joins to a document once instead of once per item.
    """
    window_key = ["fingerprint", "words"]
    item_windows = stage(
        _explode_windows(item_fingerprints).select(*window_key, "item_id").distinct()
    )
    hash_parts = (bit_xor(xxhash64(lit(seed), "item_id")) for seed in range(2))
    windows = stage(
        item_windows.groupBy(*window_key).agg(struct(*hash_parts).alias("item_set"))
    )
    members = salted_join(item_windows, windows, window_key, spread_by="item_id")
    return windows, stage(members.select("item_set", "item_id").distinct())


def _item_ids(hits: DataFrame, item_sets: DataFrame) -> DataFrame:
    max_set_size = (
        item_sets.groupBy("item_set").count().agg(F.max("count")).first()[0] or 1
    )
    hit_sets = stage(hits.select(*DOCUMENT_KEY, "item_set").distinct())
    return (
        salted_join(
            hit_sets, item_sets, ["item_set"], spread_by="id_hash", fan_out=max_set_size
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
