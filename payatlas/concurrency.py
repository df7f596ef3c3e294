"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Jobs = Mapping[str, Callable[[], DataFrame]]

MAX_CONCURRENT_JOBS = 16


def run_concurrently(spark: SparkSession, jobs: Jobs) -> dict[str, DataFrame]:
    """Run independent jobs in a thread pool so their small final stages don't leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
