"""Column expressions for vectors stored as float arrays."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall, rint, transform

from tickerloom.functions.matrices import row_dots, to_matrix, normalize_rows
from tickerloom.functions.pieces import sliced_arrow_udf

STORED_DECIMALS = 6


def round_vector(vector: Column | str, places: int = STORED_DECIMALS) -> Column:
    """Round each component, returning doubles. Null, NaN and infinite components are unchanged."""
    scale = 10.0**places
    return transform(
        vector, lambda component: rint(component.cast("double") * scale) / scale
    )


def has_direction(vector: Column | str) -> Column:
    """Check whether the vector has a nonzero component, which cosine similarity requires."""
    return exists(vector, lambda component: component != 0)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute the cosine similarity of two nonzero vectors in double precision."""

    def cosines(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        normalized = (
            normalize_rows(to_matrix(vectors))
            for vectors in (left_vectors, right_vectors)
        )
        return pa.array(row_dots(*normalized).clip(-1.0, 1.0))

    return sliced_arrow_udf(cosines, "double")(left, right)


def is_finite(vector: Column | str) -> Column:
    """Check whether every component is a finite number."""
    return forall(
        vector,
        lambda component: component.isNotNull() & (F.abs(component) < float("inf")),
    )
