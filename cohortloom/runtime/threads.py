"""Submit independent Spark jobs concurrently, so that small jobs use the cores that large ones leave idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 10


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to every item under the caller's job group and context, and raise the first failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Wrap per item: each wrapper has one copy of the local properties, where a query stores its id and settings.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Run independent callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)
