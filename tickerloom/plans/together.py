"""Submit independent job steps to Spark concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run the steps concurrently so that straggler tasks do not leave the cluster idle.

    Steps inherit the caller's job group. All steps finish before the first failure is raised.
    """
    wrapped_steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max(len(wrapped_steps), 1)) as pool:
        futures = [pool.submit(step) for step in wrapped_steps]
    return [future.result() for future in futures]
