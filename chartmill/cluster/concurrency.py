"""Run independent Spark jobs concurrently, so that one job's stragglers don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs in threads and return their results. Waits for all jobs to finish before raising a failure.

    The threads inherit the caller's scratch scope and job group, so cancelling the caller also cancels them.
    """
    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
