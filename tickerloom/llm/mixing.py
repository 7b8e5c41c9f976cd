"""Weighted source mixing: sample each source's documents in random order up to its token budget."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tickerloom.llm.prefix_sums import random_fraction, range_offsets, with_prefix_sum
from tickerloom.llm.rows import DOCUMENT_KEY, select_with_passthrough, restore_columns
from tickerloom.llm.words import (
    SPACED_WORD_PATTERN,
    count_matches,
    find_all,
    text_or_empty,
)
from tickerloom.operators.ranking import number_rows
from tickerloom.scratch import stage


def cycle_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in source order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = number_rows(sources, [], [asc_nulls_last("source")], "place")
    index = ((col("place") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", lit([float(w) for w in cycle])[index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Allocate a token budget across documents, adding `size`, `source_size`, `target`, `taken`.

    The budget is `share` times the corpus size, split across sources by `weights` (rows of
    `source` and `weight`). Each target is capped at `max_epochs` times the source size, and the
    excess is redistributed to the other sources. A source contributes as many full epochs as fit
    in its target, then documents in seeded random order, truncating the one that crosses the
    budget. As a result, `taken` sums to exactly the rounded target for each source.

    `size` is a document's token count and defaults to its word count. Null or negative sizes and
    empty documents count as 0 and are not sampled. A null source forms its own group. Sources
    without a positive weight get no budget, and multiple weights for a source are summed.
    Duplicate rows are counted separately.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    size = count_matches(text_or_empty(), SPACED_WORD_PATTERN) if size is None else size
    rows = select_with_passthrough(
        docs, group=struct("source"), amount=greatest(size.cast("bigint"), lit(0))
    )
    rows = rows.withColumn("fraction", random_fraction(seed, *DOCUMENT_KEY))
    offsets = range_offsets(rows)
    targets = _compute_targets(
        offsets.select("group", "total").distinct(), weights, share, max_epochs
    )
    prefix_sums = with_prefix_sum(rows, offsets.join(targets, "group"), *DOCUMENT_KEY)

    amount = col("amount")
    epochs = expr("bigint(round(target)) DIV greatest(total, 1)")
    remainder = expr("bigint(round(target)) % greatest(total, 1)")
    return restore_columns(
        prefix_sums,
        docs,
        size=amount,
        source_size=col("total"),
        target=col("target"),
        taken=epochs * amount
        + least(amount, greatest(remainder - col("before"), lit(0))),
    )


def repeat_epochs(mixed_docs: DataFrame) -> DataFrame:
    """Expand a mix sized in words into one row per document and sampled `epoch` (zero-based).

    The document that crosses its source's budget is truncated after the last sampled word in its
    final epoch. Unsampled documents are dropped.
    """
    rows = select_with_passthrough(
        mixed_docs, text=col("text"), size=col("size"), taken=col("taken")
    )
    epoch_rows = rows.filter("taken > 0").withColumn(
        "epoch", explode(expr("sequence(0, int((taken - 1) DIV size))"))
    )
    words_left = col("taken") - col("epoch") * col("size")
    prefix = F.slice(find_all(col("text"), r"\G\s*+\S++"), 1, words_left.cast("int"))
    text = when(words_left < col("size"), array_join(prefix, "")).otherwise(col("text"))
    return restore_columns(epoch_rows, mixed_docs, text=text, epoch=col("epoch"))


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each group's `target`, iteratively capping sources and redistributing the excess."""
    group_weights = weights.groupBy(struct("source").alias("group")).agg(
        F.sum("weight").alias("weight")
    )
    sources = stage(
        sizes.join(group_weights, "group", "left").withColumn(
            "weight", greatest(col("weight").cast("double"), lit(0.0))
        )
    )
    weight = col("weight")
    cap = col("total") * max_epochs
    allocation, n_capped = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        state = sources.agg(
            count_if(is_capped).alias("n_full"),
            (F.sum("total") * share - F.sum(when(is_capped, cap).otherwise(0))).alias(
                "rest"
            ),
            F.sum(when(~is_capped, weight)).alias("weight"),
        ).first()
        if state.n_full <= n_capped or not state.weight:
            return sources.select("group", least(allocation, cap).alias("target"))
        allocation = weight * state.rest / state.weight
        n_capped = state.n_full
