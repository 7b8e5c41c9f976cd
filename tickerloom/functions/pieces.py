"""Working through Spark's batches a piece at a time.

Spark hands Python up to 10,000 rows at once, and their working copies take many times their size. A
worker holds on to that memory, and a task may have several workers. Small pieces keep it low
whatever the session's batch size is.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MAX_SLICE_ROWS = 512
PIECE_BYTES = 1 << 20

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch, np.ndarray)


def pieces(batches: Iterable[Rows]) -> Iterator[Rows]:
    """All rows in order, as slices within both bounds. A row that is larger comes alone."""
    for batch in batches:
        count = len(batch)
        if count <= 1 or (count <= MAX_SLICE_ROWS and batch.nbytes <= PIECE_BYTES):
            yield batch
        else:
            step = MAX_SLICE_ROWS if count > MAX_SLICE_ROWS else (count + 1) // 2
            yield from pieces(
                batch[start : start + step] for start in range(0, count, step)
            )


def sliced_arrow_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Like `arrow_udf`, but the function gets pieces, and each result is passed on at once."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            rows = pa.record_batch(
                {str(place): column for place, column in enumerate(columns)}
            )
            yield from (function(*piece.columns) for piece in pieces([rows]))

    apply.__name__ = function.__name__
    return arrow_udf(apply, return_type)
