"""Run independent Spark actions concurrently to improve executor utilisation."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 8


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    An exception is re-raised only after all actions have finished.
    """
    # Propagate the caller's job group and tags so that cancellation applies to every action.
    with_job_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [pool.submit(with_job_context(action), item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run zero-argument actions concurrently, with the same semantics as ``map_concurrently``."""
    return map_concurrently(spark, lambda action: action(), actions)
