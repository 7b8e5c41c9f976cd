"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if a lambda reuses it."""
    return transform(array(value), lambda x: body(x))[0]
