import numpy as np
from pyspark.sql.functions import col

from tickerloom.llm.signatures import MAX_BITS, difference_lower_bound, signature


def compute_difference_bounds(spark, sizes):
    """Return symmetric difference lower bounds for random sets sized (shared, left-only, right-only)."""
    rng, rows = np.random.default_rng(0), []
    for counts in sizes:
        shared, *exclusive_sets = (rng.integers(2**63, size=count) for count in counts)
        rows.append(
            [
                signature(np.append(shared, exclusive)).tolist()
                for exclusive in exclusive_sets
            ]
        )
    pairs_df = spark.createDataFrame(rows, "ours array<bigint>, theirs array<bigint>")
    bounds_df = pairs_df.select(difference_lower_bound(col("ours"), col("theirs")))
    return [lower_bound for (lower_bound,) in bounds_df.collect()]


def test_lower_bound_holds_across_signature_widths(spark):
    counts = (0, 1, 63, 64, 200, 2 * MAX_BITS)
    sizes = [
        (shared, left_only, right_only)
        for shared in counts
        for left_only in counts
        for right_only in counts
    ]
    for (_, left_only, right_only), lower_bound in zip(
        sizes, compute_difference_bounds(spark, sizes), strict=True
    ):
        assert lower_bound <= left_only + right_only
        assert lower_bound % 2 == (left_only + right_only) % 2


def test_lower_bound_distinguishes_half_overlapping_sets_from_near_duplicates(spark):
    half_sizes = (50, 127, 128, 500, 1000)
    for half_size, lower_bound in zip(
        half_sizes,
        compute_difference_bounds(
            spark, [(half_size,) * 3 for half_size in half_sizes]
        ),
    ):
        # At a Jaccard similarity of 0.75, the symmetric difference is 1/7 of the summed set sizes.
        assert 7 * lower_bound > 4 * half_size
