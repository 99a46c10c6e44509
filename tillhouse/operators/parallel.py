"""Parallelism helpers: shuffle partition counts and concurrent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# A scan produces one partial aggregate per task. These are first merged into this many groups, so the
# final task doesn't have to read all of them.
MERGE_GROUPS = 256


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run the action on the items concurrently, so that small jobs don't leave the cluster idle.

    Results are returned in input order. All calls finish before any error is raised.
    """
    with ThreadPoolExecutor() as pool:
        # Each thread gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
