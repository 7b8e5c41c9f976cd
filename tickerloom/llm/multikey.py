"""Multikey quicksort (Bentley and Sedgewick, 1997) for one bucket of byte strings."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tickerloom.llm.batches import expand_runs, lengths_to_offsets


@dataclass(frozen=True)
class SortedStrings:
    """Sort ranks and longest common prefix (LCP) array of strings zero-padded to equal width."""

    ranks: np.ndarray
    # LCP length in bytes with the previous string in sorted order; 0 for the first string.
    common: np.ndarray

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return each string's equivalence class ID, based on its first `prefix_length` bytes."""
        return np.cumsum(self.common < prefix_length)[self.ranks]

    def common_with_ends(self) -> np.ndarray:
        """Return each string's maximum LCP length with the first or last sorted string."""
        adjacent_lcp = self.common[1:]
        sentinel = np.iinfo(self.common.dtype).max
        lcp_with_first = np.minimum.accumulate(np.append(sentinel, adjacent_lcp))
        lcp_with_last = np.minimum.accumulate(np.append(sentinel, adjacent_lcp[::-1]))[
            ::-1
        ]
        return np.maximum(lcp_with_first, lcp_with_last)[self.ranks]


def sort_strings(strings: Sequence[bytes]) -> SortedStrings:
    """Sort a non-empty sequence of strings and compute its LCP array."""
    width = (max(map(len, strings)) // 8 + 1) * 8
    rows = np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)
    order = _quicksort(rows.view(">u8").astype(np.uint64))
    sorted_rows = rows[order]
    mismatches = sorted_rows[1:] != sorted_rows[:-1]
    mismatches[:, -1] = True
    return SortedStrings(np.argsort(order), np.append(0, mismatches.argmax(axis=1)))


def _quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows, using vectorized three-way partitioning.

    Each iteration splits all unsorted partitions on their current key. Rows equal to the pivot
    advance to the next key; smaller and larger rows stay on the current one.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while len(starts):
        positions = expand_runs(starts, sizes)
        partition_ids = np.repeat(np.arange(len(starts)), sizes)
        values = keys[order[positions], depths[partition_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][partition_ids]
        subpartition_ids = 3 * partition_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions][np.argsort(subpartition_ids, kind="stable")]

        sizes = np.bincount(subpartition_ids, minlength=3 * len(starts))
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        needs_sort = (sizes > 1) & (depths < keys.shape[1])
        starts = positions[lengths_to_offsets(sizes)[:-1][needs_sort]]
        sizes = sizes[needs_sort]
        depths = depths[needs_sort]
    return order
