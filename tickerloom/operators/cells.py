"""Spherical k-means clustering of all passage embeddings into IVF cells.

For n vectors there are ⌈√n⌉ cells, grouped into about ⁴√n coarse cells. Each vector is compared
only with the centroids in its nearest coarse cells. Only centroids are collected to the driver:
1.5 kB each, or 380 MB for 60 billion vectors (100 TB).
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, pmod, xxhash64

from tickerloom.functions.matrices import (
    best_columns,
    from_binary,
    positions_by_value,
    row_blocks,
    row_dots,
    to_binary,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from tickerloom.functions.pieces import pieces, sliced_arrow_udf
from tickerloom.functions.vectors import has_direction
from tickerloom.functions.workers import broadcast_per_worker
from tickerloom.operators.ranking import first_per_key

# An assignment is unstable if another centroid improves cosine similarity by more than this.
RESTLESS_GAIN = 0.01

# Approximate number of vectors compared with every centroid to estimate the unstable fraction.
AUDITED_VECTORS = 20_000

# Oversampling factor: candidate cells scored per requested nearest cell.
CELLS_RANKED_PER_PROBE = 8

# Tolerance added to angular bounds. Covers cosine errors of a few millionths, even near 1.
_ANGLE_SLACK = 0.01

_FIRST_BREADTH = 8
_COARSE_PASSES = 5
_CROWDING = 8

# After rounding to the grid below, a vector's self-similarity can be more than 2e-6 below 1.
_SAME_DIRECTION = 1 - 4e-6

# Unit vectors are rounded to multiples of this before comparison. Their dot products are then exact
# in double precision, so cell assignment is deterministic across batches and machines.
_GRID = 2.0**-23

# Seeds are deduplicated on this coarser grid, so rescaled copies of a vector count as one.
_SEED_GRID = 2.0**-11

# `tally` holds four counts per cell (members, sampled, sampled and unstable, sampled and
# misrouted), followed by the sum of the member vectors.
_TALLY_SCHEMA = "cell int, tally array<double>"
_TALLY_COUNTS = 4


@dataclass(frozen=True)
class Cells:
    """Each cell's centroid (the mean of its members' unit vectors) and member count."""

    centres: np.ndarray
    sizes: np.ndarray

    @property
    def used(self) -> int:
        return int(np.count_nonzero(self.sizes))

    @property
    def directions(self) -> np.ndarray:
        """Centroids, zeroed for empty cells. If members sum to zero, the direction is arbitrary."""
        is_zero = ~self.centres.any(axis=1, keepdims=True)
        return (self.centres + is_zero) * (self.sizes > 0)[:, None]

    @property
    def mean_size(self) -> float:
        return float(self.sizes.sum()) / max(self.used, 1)

    @property
    def crowded(self) -> list[int]:
        """IDs of cells far above the target size. Clustering cannot split identical vectors."""
        return np.flatnonzero(
            self.sizes > _CROWDING * math.sqrt(self.sizes.sum())
        ).tolist()

    def regions(self, max_size: int) -> np.ndarray:
        """Map each cell to a region: nearby cells with up to `max_size` members in total.

        An oversized cell gets its own region. Groups are bisected along their principal axis, at
        the point of greatest separation, until all fit.
        """
        regions = np.arange(len(self.sizes))
        pending = [np.flatnonzero(self.sizes)]
        while pending:
            group = pending.pop()
            if len(group) < 2 or self.sizes[group].sum() <= max_size:
                regions[group] = group[:1]
                continue
            centred = normalize_rows(self.centres[group])
            centred -= centred.mean(axis=0)
            order = np.argsort(np.linalg.svd(centred, full_matrices=False).U[:, 0])
            sums = centred[order[:-1]].cumsum(axis=0)
            counts = np.arange(1, len(group))
            split_index = counts[
                np.argmax(row_dots(sums, sums) / (counts * counts[::-1]))
            ]
            pending += np.split(group[order], [split_index])
        return regions


class Router:
    """Assigns a vector to a cell by searching within its `breadth` nearest coarse cells."""

    def __init__(self, centres: np.ndarray, breadth: int = _FIRST_BREADTH) -> None:
        cell_ids = np.flatnonzero(centres.any(axis=1)).astype(np.int32)
        fine = _snap_to_grid(normalize_rows(centres[cell_ids]))
        coarse = fine[:: max(math.isqrt(len(cell_ids)), 1)]
        groups = []
        for _ in range(_COARSE_PASSES if len(cell_ids) else 0):
            groups = list(
                positions_by_value(_nearest_centres(fine, coarse)[0]).values()
            )
            coarse = _snap_to_grid(
                normalize_rows(np.stack([fine[rows].sum(axis=0) for rows in groups]))
            )
        self.breadth = breadth
        self._coarse = coarse
        self._fine = [
            (cell_ids[rows], fine[rows].astype(np.float32)) for rows in groups
        ]

    def route(
        self, unit_vectors: np.ndarray, exact: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's cell and its cosine similarity to that cell's centroid."""
        points = _snap_to_grid(unit_vectors.astype(np.float32))
        cell = np.zeros(len(points), np.int32)
        cosine = np.full(len(points), -np.inf)
        breadth = len(self._fine) if exact else self.breadth
        point_rows, groups = best_columns(points @ self._coarse.T, breadth)
        for group, indices in positions_by_value(groups).items():
            rows, (cell_ids, centroids) = point_rows[indices], self._fine[group]
            closest, score = _nearest_centres(points[rows], centroids)
            is_better = score > cosine[rows]
            cell[rows[is_better]] = cell_ids[closest[is_better]]
            cosine[rows[is_better]] = score[is_better]
        return cell, cosine

    def rank(
        self, unit_vectors: np.ndarray, count: int, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return each unit vector's `count` nearest eligible cells, or all if there are fewer.

        The `breadth` nearest coarse cells are searched, and more are added until they contain
        several times `count` eligible cells. Centroids in other coarse cells are not scored.
        """
        eligible = [np.flatnonzero(is_eligible[cell_ids]) for cell_ids, _ in self._fine]
        sizes = np.array(list(map(len, eligible)), np.int64)
        groups = np.flatnonzero(sizes)
        count = min(count, sizes.sum())
        ranked = np.empty((len(unit_vectors), count), np.int32)
        min_candidates = CELLS_RANKED_PER_PROBE * count
        for block in (
            row_blocks(len(unit_vectors), min_candidates + self.breadth * sizes.max())
            if count
            else []
        ):
            points = _snap_to_grid(unit_vectors[block].astype(np.float32))
            order = groups[
                np.argsort(-points @ self._coarse[groups].T, axis=1, kind="stable")
            ]
            offsets = sizes[order].cumsum(axis=1) - sizes[order]
            is_probed = (offsets < min_candidates) | (
                np.arange(len(groups)) < self.breadth
            )
            point_rows = is_probed.nonzero()[0]
            starts = offsets[is_probed]
            scores = np.full((len(points), starts.max() + sizes.max()), -np.inf)
            cells = np.zeros(scores.shape, np.int32)
            for group, indices in positions_by_value(order[is_probed]).items():
                cell_ids, centroids = (
                    values[eligible[group]] for values in self._fine[group]
                )
                slots = point_rows[indices, None], starts[indices, None] + np.arange(
                    len(cell_ids)
                )
                scores[slots], cells[slots] = (
                    points[point_rows[indices]] @ centroids.T,
                    cell_ids,
                )
            ranked[block] = cells[best_columns(scores, count)].reshape(-1, count)
        return ranked

    def bounded(
        self, min_cosines: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Build a pruning search from each cell's minimum member-to-centroid cosine similarity.

        The returned function takes unit vectors and a similarity threshold for each. It pairs each
        vector's row index with every cell that may have a member at or above that threshold.
        """
        radii = np.where(min_cosines > 0, _angles(min_cosines), np.pi)
        coarse_radii = [
            (_angles(centroids @ centre) + radii[cell_ids]).max()
            for centre, (cell_ids, centroids) in zip(self._coarse, self._fine)
        ]

        def find_candidates(
            unit_vectors: np.ndarray, thresholds: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            pairs = [np.empty((2, 0), np.int64)]
            max_angles = _angles(thresholds) + _ANGLE_SLACK
            for centre, radius, (cell_ids, centroids) in zip(
                self._coarse, coarse_radii, self._fine
            ):
                rows = np.flatnonzero(
                    _angles(unit_vectors @ centre) - radius <= max_angles
                )
                lower_bounds = (
                    _angles(unit_vectors[rows] @ centroids.T) - radii[cell_ids]
                )
                row_indices, cell_indices = np.nonzero(
                    lower_bounds <= max_angles[rows, None]
                )
                pairs.append(np.stack([rows[row_indices], cell_ids[cell_indices]]))
            return tuple(np.hstack(pairs))

        return find_candidates

    def cosines(self, unit_vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return each unit vector's cosine similarity to its given cell (0 for a zero centroid)."""
        scores = np.zeros(len(unit_vectors))
        for cell_ids, centroids in self._fine:
            rows = np.flatnonzero(np.isin(cells, cell_ids))
            scores[rows] = row_dots(
                unit_vectors[rows], centroids[cell_ids.searchsorted(cells[rows])]
            )
        return scores


@dataclass(frozen=True)
class Clustering:
    """Trained cells and the `router` that assigned their members."""

    cells: Cells
    router: Router


class ConvergenceError(RuntimeError):
    """Raised when clustering does not converge within the maximum number of passes."""


def train_cells(
    chunks: DataFrame, max_restless: float = 0.08, max_passes: int = 100
) -> Clustering:
    """Cluster non-zero embeddings until the unstable fraction is at most `max_restless`.

    More coarse cells are searched while too many vectors miss their nearest centroid. While fewer
    than half the cells are used, empty cells are reseeded from the largest splittable ones.
    """
    # Store vectors as binary so they move from the cache to NumPy in a single copy.
    packed = sliced_arrow_udf(_pack, "unit binary, rough binary")("embedding").alias(
        "packed"
    )
    unit_vectors = (
        chunks.filter(has_direction("embedding"))
        .select(packed, xxhash64("id").alias("draw"))
        .select("packed.unit", xxhash64("packed.rough").alias("direction"), "draw")
    )
    unit_vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        count = unit_vectors.count()
        if count == 0:
            empty = np.empty((0, 0))
            return Clustering(Cells(empty, np.empty(0, np.int64)), Router(empty, 1))
        is_sampled = pmod("draw", max(count // AUDITED_VECTORS, 1)) == 0
        training_df = unit_vectors.select("unit", is_sampled.alias("is_audited"))
        return _train_until_converged(
            training_df,
            _initial_centres(unit_vectors, math.isqrt(count - 1) + 1),
            max_restless,
            max_passes,
        )
    finally:
        unit_vectors.unpersist()


def _train_until_converged(
    unit_vectors: DataFrame, centroids: np.ndarray, max_restless: float, max_passes: int
) -> Clustering:
    """Run k-means. Each pass updates the cells and checks whether the previous pass converged."""
    previous, breadth = None, _FIRST_BREADTH
    for _ in range(max_passes):
        router = Router(centroids, breadth)
        cells, unstable_rate, misrouted_rate = _update_cells(
            unit_vectors, centroids.shape, router, previous
        )
        if previous and unstable_rate <= max_restless:
            return previous
        if misrouted_rate > max_restless / 4:
            breadth *= 2
        previous = Clustering(cells, router)
        centroids = cells.centres
        if (
            2 * cells.used < len(centroids)
            and (outliers := _find_cell_outliers(unit_vectors, router)).num_rows
        ):
            largest_first = np.argsort(
                -cells.sizes[outliers["cell"].to_numpy()], kind="stable"
            )
            empty_cells = np.flatnonzero(cells.sizes == 0)[: outliers.num_rows]
            previous, centroids = None, centroids.copy()
            centroids[empty_cells] = _unpack(outliers["unit"])[largest_first]
    raise ConvergenceError(f"the cells have not settled after {max_passes} passes")


def assign_cells(chunks: DataFrame, clustering: Clustering) -> DataFrame:
    """Return chunks with non-zero embeddings, adding their `cell` and centroid `similarity`."""
    centroids = normalize_rows(clustering.cells.centres).astype(np.float32)
    get_model = broadcast_per_worker(
        chunks.sparkSession, (clustering.router, centroids)
    )

    def assign_batch(vectors: pa.Array) -> pa.Array:
        router, unit_centroids = get_model()
        unit_vectors = normalize_rows(to_matrix(vectors))
        cell, _ = router.route(unit_vectors)
        similarity = row_dots(unit_vectors, normalize_rows(unit_centroids[cell])).clip(
            -1.0, 1.0
        )
        return pa.StructArray.from_arrays([cell, similarity], ["cell", "similarity"])

    assignment = sliced_arrow_udf(assign_batch, "cell int, similarity double")(
        "embedding"
    )
    members = chunks.filter(has_direction("embedding")).withColumn(
        "_placed", assignment
    )
    return members.select(*chunks.columns, "_placed.*")


def make_cell_ranker(spark: SparkSession, cells: Cells) -> Callable[..., np.ndarray]:
    """Build an executor-side function that ranks each vector's `count` nearest non-empty cells."""
    get_router = broadcast_per_worker(spark, Router(cells.directions))
    is_used = cells.sizes > 0

    def rank_cells(
        vectors: pa.Array, count: int, is_eligible: np.ndarray = is_used
    ) -> np.ndarray:
        return get_router().rank(normalize_rows(to_matrix(vectors)), count, is_eligible)

    return rank_cells


def with_nearest_cells(
    rows: DataFrame, vector: str, cells: Cells, count: int
) -> DataFrame:
    """Add `cells`: the `count` non-empty cells nearest to each row's vector, nearest first."""
    rank_cells = make_cell_ranker(rows.sparkSession, cells)

    def route(vectors: pa.Array) -> pa.Array:
        return to_vectors(rank_cells(vectors, count))

    return rows.withColumn("cells", sliced_arrow_udf(route, "array<int>")(vector))


def cell_lookup_array(values: np.ndarray) -> Column:
    """Return a literal array with one integer per cell, indexed by cell ID."""
    return expr(f"array({', '.join(map(str, values))})").cast("array<int>")


def _pack(vectors: pa.Array) -> pa.Array:
    unit_vectors = normalize_rows(to_matrix(vectors)).astype(np.float32)
    quantized = np.rint(unit_vectors / _SEED_GRID).astype(np.int16)
    return pa.StructArray.from_arrays(
        [to_binary(unit_vectors), to_binary(quantized)], ["unit", "rough"]
    )


def _unpack(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_binary(packed, np.float32)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1.0, 1.0))


def _snap_to_grid(unit_vectors: np.ndarray) -> np.ndarray:
    return np.rint(unit_vectors.astype(np.float64) / _GRID) * _GRID


def _nearest_centres(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    blocks = row_blocks(len(points), len(centroids))
    closest = np.concatenate(
        [(points[block] @ centroids.T).argmax(axis=1) for block in blocks]
    )
    return closest, row_dots(points, centroids[closest])


def _initial_centres(unit_vectors: DataFrame, count: int) -> np.ndarray:
    """Seed centroids from the distinct directions with the smallest hashes, padded with zeros."""
    seed_hashes = (
        unit_vectors.select("direction").distinct().orderBy("direction").limit(count)
    )
    candidates = unit_vectors.join(broadcast(seed_hashes), "direction", "left_semi")
    seeds = (
        first_per_key(candidates, ["direction"], ["draw"])
        .toArrow()
        .sort_by("direction")
    )
    return np.pad(_unpack(seeds["unit"]), [(0, count - seeds.num_rows), (0, 0)])


def _find_cell_outliers(unit_vectors: DataFrame, router: Router) -> pa.Table:
    """Return the `unit` vector farthest from the centroid in each `cell` that can be split."""
    get_router = broadcast_per_worker(unit_vectors.sparkSession, router)

    def assign_batch(packed: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            get_router().route(_unpack(packed)), ["cell", "cosine"]
        )

    assigned = unit_vectors.select(
        "unit",
        sliced_arrow_udf(assign_batch, "cell int, cosine double")("unit").alias("at"),
    )
    farthest = first_per_key(
        assigned.select("unit", "at.*"), ["cell"], ["cosine", "unit"]
    )
    return farthest.filter(col("cosine") < _SAME_DIRECTION).toArrow().sort_by("cell")


def _update_cells(
    unit_vectors: DataFrame,
    shape: tuple[int, int],
    router: Router,
    last: Clustering | None,
) -> tuple[Cells, float, float]:
    """Run one k-means pass, returning the new cells and the unstable and misrouted fractions."""
    get_routers = broadcast_per_worker(
        unit_vectors.sparkSession, (router, last.router if last else router)
    )

    def compute_stats(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        new_router, old_router = get_routers()
        vectors = _unpack(batch["unit"])
        cell, cosine = new_router.route(vectors)
        is_sampled = batch["is_audited"].to_numpy(zero_copy_only=False)
        sample = vectors[is_sampled]
        threshold = new_router.route(sample, exact=True)[1] - RESTLESS_GAIN
        counts = np.zeros((len(vectors), _TALLY_COUNTS), np.float32)
        counts[:, 0], counts[:, 1] = 1, is_sampled
        counts[is_sampled, 2] = (
            new_router.cosines(sample, old_router.route(sample)[0]) < threshold
        )
        counts[is_sampled, 3] = cosine[is_sampled] < threshold
        return cell, np.column_stack([counts, vectors])

    def read_stats(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return batch["cell"].to_numpy(), to_matrix(batch["tally"])

    totals = (
        unit_vectors.mapInArrow(
            lambda rows: _sum_by_cell(map(compute_stats, pieces(rows))), _TALLY_SCHEMA
        )
        .repartition("cell")
        .mapInArrow(
            lambda batches: _sum_by_cell(map(read_stats, batches)), _TALLY_SCHEMA
        )
        .toArrow()
    )
    cell_ids, stats = read_stats(totals)
    cells = Cells(np.zeros(shape), np.zeros(shape[0], np.int64))
    cells.centres[cell_ids] = stats[:, _TALLY_COUNTS:] / stats[:, :1]
    cells.sizes[cell_ids] = stats[:, 0]
    _, n_sampled, n_unstable, n_misrouted = stats[:, :_TALLY_COUNTS].sum(axis=0)
    return cells, n_unstable / n_sampled, n_misrouted / n_sampled


def _sum_by_cell(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's statistics by cell, one batch at a time."""
    totals: dict[int, np.ndarray] = {}
    for cells, stats in batches:
        for cell, rows in positions_by_value(cells).items():
            totals[cell] = totals.get(cell, 0) + stats[rows].sum(
                axis=0, dtype=np.float64
            )
    if totals:
        sums = to_vectors(np.stack(list(totals.values())))
        yield pa.record_batch(
            {"cell": pa.array(list(totals), pa.int32()), "tally": sums}
        )
