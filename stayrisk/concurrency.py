"""Submit independent Spark jobs concurrently so that short jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from stayrisk import limits


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> list:
    """Run the steps in threads that inherit the caller's job group, and return their results in order."""
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(
        min(at_once or limits.CONCURRENT_STEPS, limits.CONCURRENT_STEPS)
    ) as pool:
        return list(pool.map(lambda step: step(), thread_targets))


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Any], Any],
    items: Iterable,
    at_once: int | None = None,
) -> list:
    """Apply ``func`` to each item using ``run_concurrently``, and return the results in order."""
    return run_concurrently(
        spark, *(partial(func, item) for item in items), at_once=at_once
    )
