"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of token ids, with blocks and escapes.

The top four bits of a 64-bit word select the count and bit width of the values in the other 60. A
single large id would widen every slot in its word, so ids >= `ESCAPE_FROM` are replaced by the
sentinel 0 and written to a separate escape stream; all others are stored as id + 1. Each block
starts on a word boundary in both streams, so it can be decoded independently from its offsets.
"""

from dataclasses import dataclass

import numpy as np

from tickerloom.llm.batches import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 2048
ESCAPE_FROM = 2**15 - 1


@dataclass(frozen=True)
class PackedIds:
    """The main and escape streams. Each offset array lists block starts, then the stream length."""

    words: np.ndarray
    offsets: np.ndarray
    escape_words: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> PackedIds:
    """Pack unsigned 32-bit ids."""
    bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    escape_indices = np.flatnonzero(ids >= ESCAPE_FROM)
    slots = ids + np.uint32(1)
    slots[escape_indices] = 0
    escape_values = ids[escape_indices] - np.uint32(ESCAPE_FROM)
    return PackedIds(
        *pack(slots, bounds), *pack(escape_values, escape_indices.searchsorted(bounds))
    )


def decode(packed: PackedIds, first_block: int = 0, end_block: int = -1) -> np.ndarray:
    """Decode the ids from `first_block` to `end_block` (exclusive). Defaults to all blocks."""
    slots = unpack(
        packed.words[packed.offsets[first_block] : packed.offsets[end_block]]
    )
    start, end = packed.escape_offsets[[first_block, end_block]]
    ids = slots - np.uint32(1)
    ids[slots == 0] = unpack(packed.escape_words[start:end]) + np.uint32(ESCAPE_FROM)
    return ids


def pack(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack the blocks delimited by `bounds`, returning the words and block offsets."""
    best_selectors = _choose_selectors(values, bounds)
    is_word_start = np.zeros(len(values), bool)
    positions, ends = bounds[:-1], bounds[1:]
    while (has_remaining := positions < ends).any():
        positions = positions[has_remaining]
        ends = ends[has_remaining]
        is_word_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]

    word_starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        indices = np.flatnonzero(selectors == selector)
        slots, shifts = _layout(selector)
        words[indices] |= np.bitwise_or.reduce(
            values[word_starts[indices] + slots] << shifts
        )
    return words, word_starts.searchsorted(bounds)


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack words into values, decoding all words with the same selector in one batch."""
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    word_starts = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(word_starts[-1], np.uint32)
    for selector in np.unique(selectors):
        indices = np.flatnonzero(selectors == selector)
        slots, shifts = _layout(selector)
        mask = np.uint64(2 ** WIDTHS[selector] - 1)
        values[word_starts[indices] + slots] = words[indices] >> shifts & mask
    return values


def _layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a selector's slot indices and bit offsets as column vectors."""
    slots = np.arange(COUNTS[selector])[:, None]
    return slots, (slots * WIDTHS[selector]).astype(np.uint64)


def _choose_selectors(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values within the block."""
    # Track the maximum bit width of the `window_size` values after each position. Block starts get
    # an oversized sentinel width so that no word crosses a block boundary.
    widths = np.frexp(values)[1].astype(np.uint8)
    window_max = np.append(widths, np.zeros(2 * COUNTS[0], np.uint8))
    window_max[bounds] = 255
    window_max, window_size = window_max[1:], 1
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        while step := min(window_size, count - 1 - window_size):
            window_max = np.maximum(window_max[:-step], window_max[step:])
            window_size += step
        selectors -= np.maximum(widths, window_max[: len(values)]) <= width
    return selectors
