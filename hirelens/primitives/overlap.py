"""Run independent Spark actions concurrently so that short stages do not leave cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_STEPS = 6


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps in threads that share the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
