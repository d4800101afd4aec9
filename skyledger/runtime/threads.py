"""Run independent Spark actions concurrently so the cluster does not idle between them."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> Iterator[Result]:
    """Run ``actions`` concurrently and yield their results in submission order.

    An exception propagates when iteration reaches the failed action, after the other actions have finished.
    The actions inherit the caller's job group, so cancelling the group cancels them.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        for future in futures:
            yield future.result()


def run_all(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run ``actions`` concurrently and wait for all results."""
    return list(run_concurrently(spark, *actions))
