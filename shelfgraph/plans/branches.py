"""Concurrent execution of independent branches of a job."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *branches: Callable[[], object], max_workers: int | None = None
) -> list:
    """Run the branches in a thread pool and return their results in input order.

    Concurrent branches use the cores that low-parallelism stages leave idle. Each branch inherits
    the caller's workspace and job group, so cancelling the job group stops all of them.
    """
    thread_targets = [inheritable_thread_target(spark)(branch) for branch in branches]
    with ThreadPoolExecutor(max_workers or max(len(branches), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
