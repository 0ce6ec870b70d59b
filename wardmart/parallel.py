"""Concurrent submission of independent Spark jobs to improve cluster utilization."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs concurrently and return their results in order.

    On failure, the first exception is raised after all jobs finish, so no write is left running.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def run_for_each(
    spark: SparkSession, func: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item with :func:`run_concurrently` and return the results by item."""
    results = run_concurrently(spark, *(partial(func, item) for item in items))
    return dict(zip(items, results, strict=True))
