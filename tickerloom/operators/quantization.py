"""Product quantisation (Jégou et al., 2011): compress vectors to one byte per four components.

Each unit vector is split into subvectors, and each subvector is replaced by the index of the
nearest of the 256 centroids in its subspace. For 384 dimensions, a code takes 96 bytes and the
codebook 393 kB.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from tickerloom.functions.matrices import (
    from_binary,
    row_blocks,
    to_binary,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from tickerloom.functions.pieces import pieces, sliced_arrow_udf
from tickerloom.functions.vectors import has_direction
from tickerloom.schemas import EMBEDDING_DIMENSION

PART_WIDTH = 4
CENTROIDS = 256

# Approximate training sample size, independent of the number of vectors to encode.
TRAINING_VECTORS = 100 * CENTROIDS
_KMEANS_ITERATIONS = 12

# Components are rounded to multiples of this step. Distances are then exact in single precision,
# so codes are deterministic across batches and machines.
_GRID_STEP = 2.0**-10


@dataclass(frozen=True)
class Quantizer:
    """A product quantiser whose codebook, `centroids`, has axes (subspace, centroid, component)."""

    centroids: np.ndarray

    def encode(self, vector: Column | str) -> Column:
        """Encode each vector as a binary code. Vectors must be non-zero; magnitude is ignored."""

        def encode(vectors: pa.Array) -> pa.Array:
            centroid_ids = list(
                map(_nearest_centroids, _parts(vectors), self.centroids)
            )
            return to_binary(np.column_stack(centroid_ids).astype(np.uint8))

        return sliced_arrow_udf(encode, "binary")(vector)

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from each code. It has roughly unit length and is never all zero."""

        def decode(codes: pa.Array) -> pa.Array:
            decoded = self.centroids[
                np.arange(len(self.centroids)), from_binary(codes, np.uint8)
            ]
            return to_vectors(decoded.reshape(len(codes), -1))

        return sliced_arrow_udf(decode, "array<float>")(code)

    def as_table(self) -> pa.Table:
        """Serialise the codebook as one row per subspace (`part`) with flattened `centroids`."""
        flat = self.centroids.reshape(len(self.centroids), -1)
        return pa.table({"part": np.arange(len(flat)), "centroids": to_vectors(flat)})

    @classmethod
    def from_table(cls, table: pa.Table) -> "Quantizer":
        flat = to_matrix(table.sort_by("part")["centroids"])
        return cls(flat.reshape(len(flat), CENTROIDS, PART_WIDTH))


def train_quantizer(
    chunks: DataFrame, sample_size: int = TRAINING_VECTORS
) -> Quantizer:
    """Fit the centroids with k-means on a sample of the chunks, using one task per subspace."""
    modulus = chunks.count() // sample_size + 1
    sample = chunks.filter(pmod(xxhash64("id"), modulus) == 0).filter(
        has_direction("embedding")
    )

    def split_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subvectors in (_parts(batch["embedding"]) for batch in pieces(batches)):
            points = to_vectors(subvectors.reshape(len(subvectors), -1))
            yield pa.record_batch(
                {"part": np.arange(len(subvectors)), "points": points}
            )

    def fit_subspace(group: pa.Table) -> pa.Table:
        points = (
            group["points"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, PART_WIDTH)
        )
        centroids = to_vectors(_k_means(points).reshape(1, -1))
        return pa.table({"part": group["part"][:1], "centroids": centroids})

    codebook = (
        sample.select("embedding")
        .mapInArrow(split_vectors, "part bigint, points array<float>")
        .repartition(chunks.sparkSession.sparkContext.defaultParallelism, "part")
        .groupBy("part")
        .applyInArrow(fit_subspace, "part bigint, centroids array<float>")
        .toArrow()
    )
    if codebook.num_rows:
        return Quantizer.from_table(codebook)
    shape = EMBEDDING_DIMENSION // PART_WIDTH, CENTROIDS, PART_WIDTH
    return Quantizer(np.full(shape, _GRID_STEP, np.float32))


def _snap_to_grid(values: np.ndarray) -> np.ndarray:
    return (np.rint(values / _GRID_STEP) * _GRID_STEP + 0.0).astype(np.float32)


def _parts(vectors: pa.Array) -> np.ndarray:
    """Normalise vectors and split them into subvectors, with axes (subspace, vector, component)."""
    normalized = _snap_to_grid(normalize_rows(to_matrix(vectors)))
    return np.ascontiguousarray(
        normalized.reshape(len(normalized), -1, PART_WIDTH).swapaxes(0, 1)
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    bias = (centroids**2).sum(axis=1) / 2
    blocks = row_blocks(len(points), 16 * CENTROIDS)
    return np.concatenate(
        [(points[rows] @ centroids.T - bias).argmax(axis=1) for rows in blocks]
    )


def _k_means(points: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on weighted distinct points, so input order has no effect."""
    points, weights = np.unique(points, axis=0, return_counts=True)
    centroids = points[
        np.resize(np.random.default_rng(0).permutation(len(points)), CENTROIDS)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, weights, CENTROIDS)
        sums = np.column_stack(
            [np.bincount(labels, weights * x, CENTROIDS) for x in points.T]
        )
        centroids[sizes > 0] = _snap_to_grid(sums[sizes > 0] / sizes[sizes > 0, None])
    centroids[~centroids.any(axis=1), 0] = _GRID_STEP
    return centroids
