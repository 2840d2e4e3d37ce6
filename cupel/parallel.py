"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item concurrently and return the results in input order.

    Tables are independent, so one table's straggler tasks need not leave the cluster idle. All items finish
    before the first exception is raised, so no writes continue in the background.
    """
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
