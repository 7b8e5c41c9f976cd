"""Share broadcast objects across the tasks of a Python worker."""

from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


def broadcast_per_worker(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object and its class; the returned getter unpickles it once per worker."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> T:
        if "loaded" not in broadcast.value:
            broadcast.value["loaded"] = cloudpickle.loads(
                broadcast.value.pop("pickled")
            )
        return broadcast.value["loaded"]

    return get_value
