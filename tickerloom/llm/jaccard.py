"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

When all sets use the same rarest-first token order, similar sets share a token in their prefixes,
so only the prefixes are joined. Length, positional and suffix filters then prune the pairs (Xiao,
Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).

Texts with shared passages would otherwise join once per shingle of each passage. To avoid this,
tokens that occur in exactly the same sets are grouped and only the first is joined. Each posting
also carries a small signature that prunes most dissimilar pairs in the join, before any pairs are
shuffled.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from tickerloom.llm.rows import (
    DOCUMENT_KEY,
    select_with_passthrough,
    select_with_key,
    eager_shuffle_cleanup,
    restore_columns,
)
from tickerloom.llm.shingles import PIECE_BYTES, ordered_sets
from tickerloom.llm.signatures import difference_lower_bound
from tickerloom.llm.words import text_or_empty
from tickerloom.operators.components import connected_components
from tickerloom.operators.joins import salted_join
from tickerloom.operators.ranking import first_per_key
from tickerloom.scratch import stage
from tickerloom.session import session_setting

SUFFIX_FILTER_DEPTH = 3

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Posting fields used by the candidate filters, ordered so that smaller sets sort first.
_POSTING = ("n_shingles", "digest", "rest", "n_tokens", "signature")


def near_duplicate_groups(
    docs: DataFrame, size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each document.

    Each document is split on ASCII whitespace, ASCII-lowercased and converted to a set of
    `size`-word shingles; a shorter text becomes a single shingle. Shingles are compared by hash.
    Two documents are linked if their Jaccard similarity is at least `threshold`, and each connected
    component is identified by its smallest document ID.

    Null or blank text has an empty set and is never linked. Duplicate rows are linked like any
    other copies. `component_id` is null if every ID in the component is null.
    """
    members = _assign_components(docs, size, threshold)
    return members.select(
        "doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest ID in each `near_duplicate_groups` component.

    Rows with the same ID and text are deduplicated even if the text is blank.
    """
    members = _assign_components(docs, size, threshold)
    canonical = members.filter(
        "first.id_hash = id_hash AND first.text_hash = text_hash"
    )
    canonical_docs = select_with_passthrough(docs).join(
        canonical.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left_semi"
    )
    return restore_columns(
        first_per_key(canonical_docs, DOCUMENT_KEY, DOCUMENT_KEY), docs
    )


class SimilarPairs(NamedTuple):
    """`links` (`low_set`, `high_set`, `similarity`) and their `members` (`doc_id`, `set_id`)."""

    links: DataFrame
    members: DataFrame


def similar_pairs(
    docs: DataFrame, size: int = 5, threshold: float = 0.75
) -> SimilarPairs:
    """Return each distinct link underlying `near_duplicate_groups` with its Jaccard similarity.

    Documents with identical sets, including duplicate rows, share a `set_id` and are not paired.
    Null or blank text has a null `set_id`. Since n near duplicates can produce n²/2 links, prefer
    `near_duplicate_groups` unless you need the individual pairs.
    """
    exact_threshold = _validate_parameters(size, threshold)
    with _limit_job_resources(docs.sparkSession):
        rows, sets = _build_shingle_sets(docs, size, exact_threshold)
        postings = _build_postings(sets, exact_threshold).withColumn(
            "component", col("digest")
        )
        candidates = stage(
            _candidates(
                _pair_across_components(postings, sets, exact_threshold),
                exact_threshold,
            )
        )
        links = stage(_verify(candidates, sets, exact_threshold))
    return SimilarPairs(
        links.selectExpr("hex(low) AS low_set", "hex(high) AS high_set", "similarity"),
        rows.selectExpr("doc_id", "hex(digest) AS set_id"),
    )


def _validate_parameters(size: int, threshold: float) -> Fraction:
    if size < 1 or not 0 < threshold <= 1:
        raise ValueError("size must be at least 1, and threshold above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


@contextmanager
def _limit_job_resources(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files eagerly and cap Arrow batches at the size a task processes at once."""
    with eager_shuffle_cleanup(spark), session_setting(
        spark, _BATCH_BYTES_SETTING, str(PIECE_BYTES)
    ):
        yield


def _build_shingle_sets(
    docs: DataFrame, size: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their set `digest`, and the distinct sets that could have a link."""
    rows = ordered_sets(
        select_with_key(docs, doc_id=col("doc_id"), text=text_or_empty()),
        size,
        threshold,
    )
    linkable = rows.filter("tokens IS NOT NULL").drop("doc_id", *DOCUMENT_KEY)
    sets = stage(first_per_key(linkable, ["digest"], ["n_shingles"]))
    return rows.drop("tokens", "signature"), sets


def _assign_components(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """Label each row with its component's canonical row (`first`) and size."""
    exact_threshold = _validate_parameters(size, threshold)
    sort_key = struct(
        col("doc_id").isNull().alias("is_unnamed"), "doc_id", *DOCUMENT_KEY
    )
    with _limit_job_resources(docs.sparkSession):
        rows, sets = _build_shingle_sets(docs, size, exact_threshold)
        members = stage(
            _with_component(
                rows, _build_component_edges(sets, exact_threshold), spread_by="id_hash"
            )
        )
        components = stage(
            members.groupBy("component").agg(
                F.min(sort_key).alias("first"), count("*").alias("component_size")
            )
        )
    blank_docs = members.filter("digest IS NULL").withColumns(
        {"first": sort_key, "component_size": lit(1)}
    )
    return salted_join(
        members, components, ["component"], spread_by="id_hash"
    ).unionByName(blank_docs)


def _build_component_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return an edge from each distinct set to the root of its component.

    A plain prefix join is quadratic for large groups of near duplicates. Each set is therefore
    first compared only with the hubs of its prefix tokens, which connects most of such a group. The
    full join then skips pairs that are already connected and is exact for all others.
    """
    postings = _build_postings(sets, threshold)
    hub_pairs = stage(_candidates(_pair_with_hubs(postings), threshold))
    root_edges = stage(connected_components(_verify(hub_pairs, sets, threshold)))

    labelled = stage(_with_component(postings, root_edges, spread_by="token"))
    remaining = _candidates(
        _pair_across_components(labelled, sets, threshold), threshold
    )
    remaining = stage(remaining.join(hub_pairs, ["low", "high"], "left_anti"))
    if remaining.isEmpty():
        return root_edges
    links = _verify(remaining, sets, threshold).drop("similarity")
    return stage(connected_components(root_edges.unionByName(links)))


def _with_component(
    rows: DataFrame, root_edges: DataFrame, spread_by: str
) -> DataFrame:
    roots = root_edges.selectExpr("high AS digest", "low AS component")
    joined = salted_join(rows, roots, ["digest"], spread_by, how="left")
    return joined.withColumn("component", coalesce("component", "digest"))


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the prefix postings that could be a pair's first common token, with signatures."""
    prefixes = _prefix_postings(sets, threshold)
    leading_postings = _filter_by_tokens(prefixes, _leading_tokens(prefixes))
    signatures = sets.select("digest", "signature")
    return stage(
        salted_join(leading_postings, signatures, ["digest"], spread_by="token")
    )


def _leading_tokens(postings: DataFrame) -> DataFrame:
    """Return the first `token` of each group of tokens that occur in the same two or more sets.

    Sets that share any token in a group also share the first one, so no pair is lost.
    """
    hash_parts = (bit_xor(xxhash64(lit(seed), "digest")) for seed in range(2))
    tokens = postings.groupBy("token").agg(
        struct(*hash_parts).alias("holders"), count("*").alias("n")
    )
    groups = tokens.filter("n > 1").groupBy("holders")
    return stage(groups.agg(F.min("token").alias("token")).select("token"))


def _filter_by_tokens(postings: DataFrame, tokens: DataFrame) -> DataFrame:
    return stage(salted_join(postings, tokens, ["token"], spread_by="digest"))


def _prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and prefix `token`; `rest` counts that token and all later ones."""
    num, denom = threshold.as_integer_ratio()
    prefix_len = expr(
        f"size(tokens) + 1 - int((n_shingles * {num} + {denom - 1}) DIV {denom})"
    )
    return (
        sets.withColumns(
            {"n_tokens": F.size("tokens"), "tokens": F.slice("tokens", 1, prefix_len)}
        )
        .selectExpr(
            "digest",
            "n_shingles",
            "n_tokens",
            "posexplode(tokens) AS (position, token)",
        )
        .withColumn("rest", expr("bigint(n_tokens - position)"))
        .drop("position")
    )


def _pair_with_hubs(postings: DataFrame) -> DataFrame:
    """Pair each posting with its token's hub: the set with the lowest share of rarer shingles."""
    posting = struct(*_POSTING).alias("posting")
    hub = F.max(struct(col("rest") / col("n_shingles"), posting))
    hubs = stage(postings.groupBy("token").agg(hub["posting"].alias("other")))
    return salted_join(postings, hubs, ["token"], spread_by="digest")


def _pair_across_components(
    postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each posting with the sets from other components that are indexed under its token.

    The smaller set of a similar pair also passes the positional filter against its own size, so
    only those postings are indexed. Each posting is first joined to a per-component summary, then
    to the component's members only if some could be similar. Pairs within a component are never
    generated. Components with a single member for a token are paired directly, so those
    intermediate rows are never materialized.
    """
    postings, size = _cross_component_postings(postings, sets), col("n_shingles")
    indexed = postings.filter(
        _meets_threshold(col("rest"), 2 * size, threshold)
    ).select("token", col("component").alias("host"), struct(*_POSTING).alias("other"))
    summaries = stage(
        indexed.groupBy("token", "host").agg(
            F.min("other").alias("other"),
            F.max("other.rest").alias("longest_rest"),
            count("*").alias("members"),
        )
    )
    token_stats = summaries.groupBy("token").agg(
        count("*").alias("hosts"), F.max("members").alias("n")
    )
    max_components, max_members = (
        n or 1 for n in token_stats.agg(F.max("hosts"), F.max("n")).first()
    )

    def probe_components(components: DataFrame) -> DataFrame:
        min_total_size = size + col("other.n_shingles")
        return (
            salted_join(
                postings,
                components,
                ["token"],
                spread_by="digest",
                fan_out=max_components,
            )
            .filter(
                "component != host AND (other.n_shingles, other.digest) < (n_shingles, digest)"
            )
            .filter(
                _meets_threshold(
                    least("rest", "longest_rest"), min_total_size, threshold
                )
            )
        )

    direct_pairs = probe_components(summaries.filter("members = 1")).select(
        *_POSTING, "other"
    )
    if max_members == 1:
        return direct_pairs
    probes = stage(
        probe_components(summaries.filter("members > 1")).select(
            *postings.columns, "host"
        )
    )
    member_pairs = salted_join(
        probes, indexed, ["token", "host"], "digest", fan_out=max_members
    )
    return direct_pairs.unionByName(member_pairs.select(*direct_pairs.columns))


def _cross_component_postings(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the postings of leading tokens that occur in more than one component.

    Prefixes end at different positions within a passage, splitting its tokens into separate groups.
    Tokens are therefore regrouped here by their occurrence in the full remaining candidate sets.
    """
    token_flags = postings.groupBy("token").agg(
        expr("min(component) != max(component) AS is_shared")
    )
    tokens = stage(token_flags.filter("is_shared").select("token"))
    shared_postings = _filter_by_tokens(postings, tokens)
    candidate_sets = stage(
        sets.join(shared_postings.select("digest").distinct(), "digest").drop(
            "signature"
        )
    )
    full_postings = candidate_sets.select("digest", explode("tokens").alias("token"))
    leading = _leading_tokens(
        salted_join(full_postings, tokens, ["token"], spread_by="digest")
    )
    return _filter_by_tokens(shared_postings, leading)


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with `overlap` common tokens meet the Jaccard threshold."""
    num, denom = threshold.as_integer_ratio()
    return overlap * (num + denom) >= total_size * num


def _candidates(met: DataFrame, threshold: Fraction) -> DataFrame:
    """Return distinct candidate pairs, assuming each was joined on its first common token."""
    num, denom = threshold.as_integer_ratio()
    size = col("n_shingles")
    other_size = col("other.n_shingles")
    length_filter = least(size, other_size) * denom >= greatest(size, other_size) * num
    positional_filter = _meets_threshold(
        least("rest", "other.rest"), size + other_size, threshold
    )
    min_difference = difference_lower_bound(col("signature"), col("other.signature"))
    max_overlap = shiftright(
        col("n_tokens") + col("other.n_tokens") - min_difference, 1
    )
    return (
        met.filter(
            length_filter & positional_filter & (col("digest") != col("other.digest"))
        )
        .filter(
            _meets_threshold(max_overlap.cast("bigint"), size + other_size, threshold)
        )
        .selectExpr(
            "least(digest, other.digest) AS low",
            "greatest(digest, other.digest) AS high",
        )
        .distinct()
    )


def _verify(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, with their exact `similarity`."""

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio = threshold / (1 + threshold)
        for batch in batches:
            sizes = batch["low_size"].to_numpy() + batch["high_size"].to_numpy()
            overlaps = [
                count_overlap(
                    low.values.to_numpy(), high.values.to_numpy(), math.ceil(ratio * n)
                )
                for low, high, n in zip(
                    batch["low_tokens"], batch["high_tokens"], sizes.tolist()
                )
            ]
            similarity = np.divide(overlaps, sizes - overlaps)
            scored = batch.select(["low", "high"]).append_column(
                "similarity", pa.array(similarity)
            )
            yield scored.filter(pa.array(similarity > 0))

    token_arrays = sets.select("digest", "n_shingles", "tokens")
    for side, other_side in (("low", "high"), ("high", "low")):
        side_tokens = token_arrays.toDF(side, f"{side}_size", f"{side}_tokens")
        pairs = salted_join(pairs, side_tokens, [side], spread_by=other_side)
    return pairs.mapInArrow(
        filter_similar, "low binary, high binary, similarity double"
    )


def count_overlap(left: np.ndarray, right: np.ndarray, min_overlap: int) -> int:
    """Count tokens shared by two sorted sets, prefixes first. Return 0 if below `min_overlap`."""
    if min(len(left), len(right)) < min_overlap:
        return 0
    pivot = min(left[-min_overlap], right[-min_overlap])
    left_split, right_split = (
        tokens.searchsorted(pivot, "right") for tokens in (left, right)
    )
    overlap = len(
        np.intersect1d(left[:left_split], right[:right_split], assume_unique=True)
    )
    left, right = left[left_split:], right[right_split:]
    if overlap + _overlap_bound(left, right, SUFFIX_FILTER_DEPTH) < min_overlap:
        return 0
    overlap += len(np.intersect1d(left, right, assume_unique=True))
    return overlap if overlap >= min_overlap else 0


def _overlap_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return the suffix filter's overlap bound by splitting both sets at the median of `right`."""
    if depth == 0 or len(left) == 0 or len(right) == 0:
        return min(len(left), len(right))
    mid = len(right) // 2
    split = int(left.searchsorted(right[mid]))
    found = int(split < len(left) and left[split] == right[mid])
    head_bound = _overlap_bound(left[:split], right[:mid], depth - 1)
    return (
        head_bound
        + found
        + _overlap_bound(left[split + found :], right[mid + 1 :], depth - 1)
    )
