"""Run the independent branches of a job concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, branches: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run branches in a thread pool so that small jobs use the cores that large ones leave idle.

    Waits for all branches to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(branch)) for branch in branches
        ]
    return [future.result() for future in futures]
