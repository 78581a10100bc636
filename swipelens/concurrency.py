"""Run independent Spark jobs concurrently so straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run jobs in threads that inherit the caller's local properties and temporary table scope."""
    # Each thread needs its own copy of the properties, as Spark tracks the running query in them.
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def zip_concurrently(spark: SparkSession, *iterators: Iterator) -> Iterator[list]:
    """Zip iterators, advancing them concurrently until any is exhausted or yields None."""
    while True:
        items = run_concurrently(
            spark, *(partial(next, iterator, None) for iterator in iterators)
        )
        if any(item is None for item in items):
            return
        yield items
