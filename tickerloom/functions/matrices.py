"""NumPy helpers for processing batches of vectors in Spark tasks."""

import numpy as np
import pyarrow as pa

# Maximum number of scores per matrix product, to bound memory usage.
_SCORES_PER_BLOCK = 1 << 21


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix, one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        # combine_chunks copies the data even when there is only one chunk.
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    lengths = np.diff(vectors.offsets.to_numpy())
    if lengths.min() != lengths.max():
        raise ValueError(
            f"vectors of {lengths.min()} and of {lengths.max()} components are mixed"
        )
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), lengths[0])
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    num_rows, dimension = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dimension, matrix.ravel()
    )


def to_lists(rows: np.ndarray, values: np.ndarray, num_lists: int) -> pa.ListArray:
    """Group `values` into `num_lists` lists by the indices in `rows`, preserving their order."""
    offsets = np.append(0, np.bincount(rows, minlength=num_lists).cumsum()).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values[np.argsort(rows, kind="stable")])


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to bytes, so the JVM handles it as a single value."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), buffers
    ).cast("binary")


def from_binary(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a matrix serialized by `to_binary`."""
    raw = b"".join(packed.to_numpy(zero_copy_only=False))
    return np.frombuffer(raw, dtype).reshape(len(packed), -1)


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise dot products of two matrices."""
    return np.einsum("ij,ij->i", left, right)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. All-zero rows are unchanged."""
    matrix = matrix.astype(np.float64)
    norms = np.sqrt(row_dots(matrix, matrix))
    matrix /= np.where(norms > 0, norms, 1.0)[:, None]
    return matrix


def round_half_away(values: np.ndarray, places: int) -> np.ndarray:
    """Round half away from zero to match SQL; NumPy rounds half to even."""
    scale = 10.0**places
    return np.trunc(values * scale + np.copysign(0.5, values)) / scale + 0.0


def row_blocks(rows: int, num_columns: int) -> list[slice]:
    """Split `rows` rows into slices whose scores against `num_columns` vectors fit in memory."""
    block_size = max(1, _SCORES_PER_BLOCK // max(num_columns, 1))
    return [
        slice(start, min(start + block_size, rows))
        for start in range(0, rows, block_size)
    ]


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the top `k` scores in each row.

    Ties go to the lowest column index. Scores of negative infinity are never selected.
    """
    k = min(k, scores.shape[1])
    cutoff = np.maximum(
        np.partition(scores, -k, axis=1)[:, -k], np.finfo(scores.dtype).min
    )
    rows, columns = np.nonzero(scores >= cutoff[:, None])
    order = np.lexsort((-scores[rows, columns], rows))
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_k = order[rank < k]
    return rows[top_k], columns[top_k]


def positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct integer in an array to the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))
