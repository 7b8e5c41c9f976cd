"""Compact parity bitmaps that give a lower bound on the symmetric difference of two sets.

Each element flips one bit, so shared elements cancel out, and every bit that differs between two
bitmaps implies an element in only one set (Sandes, Teodoro and Melo, "Bitmap Filter", 2017).
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, bit_count, expr, least, lit, sequence, size

# Signatures use one to two bits per element, up to this width. Larger sets get a looser bound.
MAX_BITS = 2048
_WORD_BITS = 64


def signature(hashes: np.ndarray) -> np.ndarray:
    """Build the parity bitmap for a set of hashes, using a power-of-two number of 64-bit words."""
    n_bits = min(max(1 << len(hashes).bit_length(), _WORD_BITS), MAX_BITS)
    return np.packbits(np.bincount(hashes % n_bits, minlength=n_bits) & 1).view(
        np.int64
    )


def difference_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the size of the symmetric difference of two sets.

    The wider signature is first XOR-folded to the width of the narrower one.
    """
    width = least(size(left), size(right))

    def xor_fold(words: Column, index: Column) -> Column:
        indices = sequence(index, size(words) - 1, width)
        return aggregate(indices, expr("0L"), lambda acc, i: acc.bitwiseXOR(words[i]))

    def add_hamming_distance(acc: Column, index: Column) -> Column:
        return acc + bit_count(xor_fold(left, index).bitwiseXOR(xor_fold(right, index)))

    return aggregate(sequence(lit(0), width - 1), lit(0), add_hamming_distance)
