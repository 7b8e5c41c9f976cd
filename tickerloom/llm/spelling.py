"""Spelling normalization: map rare words to a more frequent word at edit distance 1.

Each word is represented by its letter-count vector. A deletion changes the vector by 1 in L1
distance and a substitution by 2, so k-d tree range searches find all candidates. Anagrams share a
vector but are never compared pairwise: the difference between two vectors identifies the edited
letters, and applying that edit verifies that the letter order matches too.

Each pair of lengths n and n + 1 has its own tree, whose upper levels partition it into *tiles*. Two
words at edit distance 1 share a *stem* of n letters: the shorter word, or either word with the
substituted letter removed. Each word is replicated to the tiles of its stems, and a pair is matched
only in its stem's tile. This limits each search to one tile, however skewed the word lengths are.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, pmod, when, xxhash64

from tickerloom.functions.matrices import positions_by_value
from tickerloom.functions.workers import broadcast_per_worker
from tickerloom.llm.batches import expand_runs, lengths_to_offsets, run_starts
from tickerloom.llm.kd_trees import KdTree
from tickerloom.llm.rows import eager_shuffle_cleanup
from tickerloom.llm.words import ascii_lower, find_all
from tickerloom.operators.joins import salted_join
from tickerloom.scratch import stage

# ASCII letters and the upper quarter of Latin-1.
LETTER_RUN = r"[A-Za-zÀ-ÿ]+"

# Target number of stems per tile. A word has one stem per letter, plus the word itself.
STEMS_PER_TILE = 100_000

# Approximate number of letters sampled to choose tile boundaries. Only affects tile balance.
SAMPLED_LETTERS = 400_000
MIN_SAMPLED_PER_LEAF = 200

POINTS_PER_LEAF = 8
EDITS_PER_BLOCK = 500_000

_TILE = ["stem_length", "tile"]
_NEIGHBOURS = "word string, n bigint, n_near bigint, best string, best_n bigint"


def letter_runs(docs: DataFrame, pattern: str = LETTER_RUN) -> DataFrame:
    """Return `doc_id` and `word` for each run of letters, lowercasing A-Z. Skips null texts."""
    runs = docs.select("doc_id", explode(find_all(col("text"), pattern)).alias("word"))
    return runs.withColumn("word", ascii_lower(col("word")))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Count words and map those meeting `min_length` and `min_count` to a canonical spelling.

    Returns `word`, its count `n`, and `n_near`: the number of words that differ from it by one
    inserted, deleted or substituted code point. The most frequent neighbour (ties broken by code
    point order) is its `form` if that neighbour's count `form_n` is at least `dominance` times `n`.
    Otherwise both are null. `root` is the result of following `form` transitively.

    Duplicate rows are counted. Null words, empty words and all other columns are ignored, and empty
    input gives empty output. The time per word is linear in its length.
    """
    if dominance <= 1:
        raise ValueError(
            f"dominance must exceed 1, or forms could run in a circle: {dominance}"
        )
    words = occurrences.filter(F.length("word") >= max(min_length, 1))
    with eager_shuffle_cleanup(occurrences.sparkSession):
        counts = words.groupBy("word").agg(count("*").alias("n"))
        neighbour_stats = _with_neighbour_stats(
            stage(counts.filter(col("n") >= min_count))
        )
        is_dominant = col("best_n") >= col("n") * dominance
        forms = stage(
            neighbour_stats.select(
                "word",
                when(is_dominant, col("best")).alias("form"),
                "n",
                "n_near",
                when(is_dominant, col("best_n")).alias("form_n"),
            )
        )
        roots = _resolve_roots(
            forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
        )
    return forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each word's `root` by pointer jumping, which halves every chain per iteration."""
    while True:
        parents = links.selectExpr("word AS root", "root AS further")
        joined = stage(
            salted_join(links, parents, ["root"], spread_by="word", how="left")
        )
        links = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return links


def _with_neighbour_stats(vocabulary: DataFrame) -> DataFrame:
    """Add each word's neighbour count `n_near` and most frequent neighbour (`best`, `best_n`)."""
    get_tiling = broadcast_per_worker(vocabulary.sparkSession, _fit_tiling(vocabulary))

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in _group_by_length(batch["word"]).values():
                for stems in (_Stems.whole(letters), _Stems.shortened(letters)):
                    assignments = np.unique(
                        stems.words << 32 | get_tiling().tiles(stems)
                    )
                    columns = batch.take(rows[assignments >> 32]).columns
                    tile_keys = (
                        np.full(len(assignments), stems.length),
                        assignments % 2**32,
                    )
                    yield pa.record_batch(
                        [*columns, *tile_keys], [*batch.column_names, *_TILE]
                    )

    def search_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _summarize_tile_pairs(tile, key[0].as_py(), key[1].as_py(), get_tiling())

    tile_stats = (
        vocabulary.mapInArrow(
            assign_tiles, "word string, n bigint, stem_length bigint, tile bigint"
        )
        # An explicit partition count stops AQE from coalescing tiles, which are small but costly.
        .repartition(
            int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *_TILE,
        )
        .groupBy(*_TILE)
        .applyInArrow(search_tile, _NEIGHBOURS)
    )
    sort_key = expr("IF(n_near > 0, struct(-best_n AS rarity, best), NULL)")
    return (
        tile_stats.groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), F.min(sort_key).alias("first"))
        .selectExpr("word", "n", "n_near", "first.best", "-first.rarity AS best_n")
    )


@dataclass(frozen=True)
class _Stems:
    """Stems of `letters`, each with its word index, deleted letter (`lost`, or -1) and hash."""

    letters: np.ndarray
    length: int
    words: np.ndarray
    lost: np.ndarray
    hashes: np.ndarray

    @classmethod
    def whole(cls, letters: np.ndarray) -> "_Stems":
        n_words, length = letters.shape
        return cls(
            letters,
            length,
            np.arange(n_words),
            np.full(n_words, -1),
            _hash_words(letters),
        )

    @classmethod
    def shortened(cls, letters: np.ndarray) -> "_Stems":
        """Build every single-letter deletion of each word, in position order."""
        n_words, length = letters.shape
        deltas = np.zeros(letters.shape, np.int64)
        deltas[:, 0] = _hash_words(letters[:, 1:])
        deltas[:, 1:] = (letters[:, :-1] - letters[:, 1:]) * _hash_weights(length - 1)
        word_idx = np.arange(n_words).repeat(length)
        return cls(
            letters,
            length - 1,
            word_idx,
            letters.ravel(),
            deltas.cumsum(axis=1).ravel(),
        )

    def points(self, alphabet: np.ndarray) -> np.ndarray:
        return _letter_counts(self.letters, alphabet)[self.words] - (
            self.lost[:, None] == alphabet
        )


@dataclass(frozen=True)
class _Tiling:
    """Stem partitioner: for each stem length, the upper tree levels and the tile count per leaf.

    An oversized leaf, such as a large set of anagrams, is hash-partitioned by stem.
    A length that is too rare to have a tree uses a single tile.
    """

    alphabet: np.ndarray
    trees: dict[int, tuple[KdTree, np.ndarray]]

    def tiles(self, stems: _Stems) -> np.ndarray:
        if stems.length not in self.trees:
            return np.zeros_like(stems.words)
        tree, n_tiles = self.trees[stems.length]
        counts = _letter_counts(stems.letters, self.alphabet)

        def get_coordinates(indices: np.ndarray, axes: np.ndarray) -> np.ndarray:
            return counts[stems.words[indices], axes] - (
                stems.lost[indices] == self.alphabet[axes]
            )

        leaves = tree.leaves(len(stems.words), get_coordinates)
        return (
            lengths_to_offsets(n_tiles)[leaves] + (stems.hashes >> 32) % n_tiles[leaves]
        )


def _fit_tiling(vocabulary: DataFrame) -> _Tiling:
    total_letters = vocabulary.agg(F.sum(F.length("word"))).first()[0] or 0
    sample_factor = total_letters // SAMPLED_LETTERS + 1
    is_sampled = (pmod(xxhash64("word"), sample_factor) == 0) & (
        F.length("word") < STEMS_PER_TILE
    )
    stems_by_length, alphabet = {}, np.empty(0, int)
    for _, letters in _group_by_length(
        vocabulary.filter(is_sampled).toArrow()["word"]
    ).values():
        alphabet = np.union1d(alphabet, letters)
        for stems in (_Stems.whole(letters), _Stems.shortened(letters)):
            stems_by_length.setdefault(stems.length, []).append(stems)
    trees = {}
    for length, stem_groups in stems_by_length.items():
        points = np.vstack([stems.points(alphabet) for stems in stem_groups])
        tree = KdTree(
            points, max(STEMS_PER_TILE // sample_factor, MIN_SAMPLED_PER_LEAF)
        )
        trees[length] = tree, (tree.lower == 0) * -(
            -tree.sizes * sample_factor // STEMS_PER_TILE
        )
    return _Tiling(alphabet, trees)


def _summarize_tile_pairs(
    tile: pa.Table, length: int, tile_id: int, tiling: _Tiling
) -> pa.Table:
    """Aggregate by word the pairs whose stem is in this tile. Stem-length words always get a row."""
    tile = tile.sort_by([("n", "descending"), ("word", "ascending")])
    is_short = pc.utf8_length(tile["word"]).to_numpy() == length
    short_rows = np.flatnonzero(is_short)
    long_rows = np.flatnonzero(~is_short)
    short_words = _to_code_points(tile["word"].take(short_rows), length)
    long_words = _to_code_points(tile["word"].take(long_rows), length + 1)
    n_near = np.zeros(len(tile), np.int64)
    best = np.full(len(tile), len(tile) - 1)
    stems = _Stems.shortened(long_words)
    stem_idx = np.flatnonzero(tiling.tiles(stems) == tile_id)
    for targets, rows in ((short_words, short_rows), (long_words, long_rows)):
        for left, right in _find_single_edit_pairs(stems, stem_idx, targets):
            for word, neighbour in (
                (long_rows[left], rows[right]),
                (rows[right], long_rows[left]),
            ):
                np.add.at(n_near, word, 1)
                np.minimum.at(best, word, neighbour)
    stats = {
        "n_near": n_near,
        "best": tile["word"].take(best),
        "best_n": tile["n"].take(best),
    }
    return pa.table({"word": tile["word"], "n": tile["n"], **stats}).filter(
        is_short | (n_near > 0)
    )


def _find_single_edit_pairs(
    stems: _Stems, stem_idx: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield unique index pairs of words in `stems` and `targets` sharing a stem in `stem_idx`."""
    words = stems.letters
    if not len(stem_idx) or not len(targets):
        return
    is_deletion = targets.shape[1] < words.shape[1]
    if is_deletion:
        # Deduplicate stems: deleting any letter in a run of identical letters gives the same word.
        stem_idx = stem_idx[
            (stem_idx % words.shape[1] == 0)
            | (stems.lost[stem_idx] != stems.lost[stem_idx - 1])
        ]
    hash_index = _PositionIndex(_hash_words(targets))
    columns = np.arange(stems.length)
    for candidates, added in _find_candidate_edits(stems, stem_idx, targets):
        edit_positions = candidates % words.shape[1]
        if is_deletion:
            edited_hashes = stems.hashes[candidates]
        else:
            delta = (added - stems.lost[candidates]) * _hash_weights(words.shape[1])[
                edit_positions
            ]
            edited_hashes = hash_index.keys[stems.words[candidates]] + delta
        for hits, right in hash_index.matches(edited_hashes):
            left = stems.words[candidates[hits]]
            stem_columns = columns + (columns >= edit_positions[hits, None])
            target_stems = (
                targets[right] if is_deletion else targets[right[:, None], stem_columns]
            )
            is_match = (words[left[:, None], stem_columns] == target_stems).all(axis=1)
            yield left[is_match], right[is_match]


def _find_candidate_edits(
    stems: _Stems, stem_idx: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edits that match a target's letter counts, as stems in `stem_idx` and added letters.

    The range search runs on distinct count vectors. For equal-length words it finds each pair in
    both directions, so only the direction that adds the higher code point is kept.
    """
    alphabet = np.union1d(stems.letters, targets)
    queries, word_to_query = _distinct_rows(_letter_counts(stems.letters, alphabet))
    points, _ = _distinct_rows(_letter_counts(targets, alphabet))
    deletion_index = _PositionIndex(
        word_to_query[stems.words[stem_idx]] << 32 | stems.lost[stem_idx]
    )
    n_added = targets.shape[1] - stems.length
    for query_idx, point_idx in KdTree(points, POINTS_PER_LEAF).search(
        points, queries, 1, n_added
    ):
        delta = points[point_idx] - queries[query_idx]
        removed = alphabet[delta.argmin(axis=1)]
        added = alphabet[delta.argmax(axis=1)]
        mask = (removed < added) | (n_added == 0)
        for pair_idx, hits in deletion_index.matches(
            query_idx[mask] << 32 | removed[mask]
        ):
            yield stem_idx[hits], added[mask][pair_idx]


class _PositionIndex:
    """A sorted index for looking up all positions of an integer in `keys`."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self._order = keys, np.argsort(keys)
        self._sorted = keys[self._order]

    def matches(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions of matching values in `queries` and the keys, in bounded blocks."""
        starts = self._sorted.searchsorted(queries)
        hits = np.flatnonzero(np.append(self._sorted, 0)[starts] == queries)
        n_matches = self._sorted.searchsorted(queries[hits], "right") - starts[hits]
        splits = run_starts(lengths_to_offsets(n_matches)[:-1] // EDITS_PER_BLOCK)[1:]
        for query_idx, counts in zip(
            np.split(hits, splits), np.split(n_matches, splits)
        ):
            yield query_idx.repeat(counts), self._order[
                expand_runs(starts[query_idx], counts)
            ]


def _group_by_length(
    words: pa.Array | pa.ChunkedArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each word length to the row indices and code points of its words."""
    groups = positions_by_value(pc.utf8_length(words).to_numpy())
    return {
        length: (rows, _to_code_points(words.take(rows), length))
        for length, rows in groups.items()
    }


def _to_code_points(words: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert equal-length words to a matrix of code points."""
    encoded = "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    return np.frombuffer(encoded, "<i4").reshape(len(words), length)


def _letter_counts(letters: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Count the occurrences of each letter of the sorted alphabet in each word."""
    width = len(alphabet) + 1
    axes = np.where(
        np.isin(letters, alphabet), alphabet.searchsorted(letters), width - 1
    )
    flat_idx = np.arange(len(letters))[:, None] * width + axes
    counts = np.bincount(flat_idx.ravel(), minlength=len(letters) * width).reshape(
        -1, width
    )
    return counts[:, :-1].astype(np.min_scalar_type(-letters.shape[1] - 1))


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and the inverse indices that map each input row to them."""
    _, first_idx, inverse, _ = np.unique_all(
        matrix.view(f"V{matrix[0].nbytes}").ravel()
    )
    return matrix[first_idx], inverse


def _hash_weights(length: int) -> np.ndarray:
    """Return a fixed pseudorandom odd weight per position. Products with them wrap on overflow."""
    return np.random.PCG64(0).random_raw(length).view(np.int64) | 1


def _hash_words(letters: np.ndarray) -> np.ndarray:
    return letters @ _hash_weights(letters.shape[1])
