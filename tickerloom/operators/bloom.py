"""A split-block Bloom filter (Putze et al., 2007), stored as a table so it scales to any size.

A key's hash selects a `block` and one bit in each of that block's eight words. A block may have
several rows: keys are added by appending rows, and a key may be present if a single row has all of
its bits set. Appending therefore neither rewrites the filter nor saturates it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from tickerloom.operators.joins import MAX_BROADCAST_KEYS

# Two bytes per key, for a false positive rate of about 1 in 700.
KEYS_PER_BLOCK = 32

WORDS = [f"word_{i}" for i in range(8)]


def block_index(keys: DataFrame, blocks: int) -> Column:
    """Return the block index for each row of `keys`, hashing all columns as the key."""
    return pmod(xxhash64(lit(1), *keys.columns), lit(blocks)).alias("block")


def _bit_masks(keys: DataFrame) -> dict[str, Column]:
    key_hash = f"xxhash64(2, {', '.join(keys.columns)})"
    return {
        word: expr(f"1L << int({key_hash} >> {6 * i} & 63)")
        for i, word in enumerate(WORDS)
    }


def build_bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """Build a Bloom filter table for `keys` with the given number of blocks."""
    words = (bit_or(mask).alias(word) for word, mask in _bit_masks(keys).items())
    return keys.groupBy(block_index(keys, blocks)).agg(*words)


def probe_bloom_filter(
    keys: DataFrame, count: int, rows: DataFrame, blocks: int
) -> DataFrame:
    """Return which of the `count` keys may be in the filter, with no false negatives."""
    probes = keys.select("*", block_index(keys, blocks))
    joined = rows.join(
        broadcast(probes) if count <= MAX_BROADCAST_KEYS else probes, "block"
    )
    bit_checks = (
        mask.bitwiseAND(col(word)) != 0 for word, mask in _bit_masks(keys).items()
    )
    return (
        joined.filter(reduce(lambda a, b: a & b, bit_checks))
        .select(*keys.columns)
        .distinct()
    )
