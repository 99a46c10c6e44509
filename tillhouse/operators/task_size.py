"""Limit task size for jobs that sort or hash entire order tables.

An order is over ten times larger in memory than on disk. Spark splits scans by on-disk size and starts every
shuffle with a fixed number of partitions, so by default a task's memory usage grows with the table.
"""

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Target on-disk bytes per task. Parquet splits only at row group boundaries, so row groups are smaller.
TASK_BYTES = 8 << 20
ROW_GROUP_BYTES = TASK_BYTES // 2

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

_lock = threading.Lock()
# Per session: the task count requested by each running job, and the settings before the first job started.
_requested_sizes: dict[SparkSession, list[int]] = defaultdict(list)
_original_settings: dict[SparkSession, dict[str, str]] = {}


@contextmanager
def bounded_tasks(stored: DataFrame) -> Iterator[None]:
    """Temporarily configure scans and shuffles to use at least one task per ``TASK_BYTES`` of the stored table.

    Parallelism is only ever increased. The session's settings are restored when the last active context exits.
    """
    spark = stored.sparkSession
    tasks = _stored_bytes(stored) // TASK_BYTES
    if tasks < 2:
        yield
        return
    with _lock:
        if not _requested_sizes[spark]:
            partition_counts = {
                name: spark.conf.get(name)
                for name in _PARTITION_SETTINGS
                if spark.conf.get(name)
            }
            _original_settings[spark] = {
                _SPLIT_SETTING: spark.conf.get(_SPLIT_SETTING),
                **partition_counts,
            }
        _requested_sizes[spark].append(tasks)
        _increase_shuffle_partitions(spark, tasks)
    try:
        yield
    finally:
        with _lock:
            _requested_sizes[spark].remove(tasks)
            if not _requested_sizes[spark]:
                del _requested_sizes[spark]
                for name, value in _original_settings.pop(spark).items():
                    spark.conf.set(name, value)


def _increase_shuffle_partitions(spark: SparkSession, tasks: int) -> None:
    # PySpark exposes this setting only as a string with a unit suffix.
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    spark.conf.set(_SPLIT_SETTING, min(max_partition_bytes, TASK_BYTES))
    for name in _PARTITION_SETTINGS:
        if num_partitions := spark.conf.get(name):
            spark.conf.set(name, max(int(num_partitions), tasks))


def _stored_bytes(stored: DataFrame) -> int:
    """Return the total size of the DataFrame's source files, regardless of which columns are selected."""
    leaves = stored._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        int(str(scan.stats().sizeInBytes()))
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )
