"""Concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions in a thread pool to make use of idle cores, and return their results.

    All actions finish before the first error is raised. The threads inherit the caller's job group, so stopping a
    streaming query also cancels the actions started by its micro-batch.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
