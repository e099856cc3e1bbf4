"""Create and configure a Spark session, and run independent Spark jobs concurrently."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

K = TypeVar("K")
T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

_SCAN_PARTITIONS = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Parquet data expands about 10x when shuffled. Past the partition cap, tasks spill to disk.
_STORED_BYTES_PER_PARTITION = 32 * 1024 * 1024
_MAX_PARTITIONS = 100_000

# A survey row takes about 320 bytes in a shuffle, so this gives 64 MB per task.
_TASK_ROWS = 200_000

# SQL settings that affect performance only, never results.
_PERFORMANCE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, making 40-column queries several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_SETTINGS = {
    **_PERFORMANCE_SETTINGS,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression is slow on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, which ``settings`` may override."""
    config = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tapstand").config(map=config).getOrCreate()


def tune_session(spark: SparkSession) -> None:
    """Apply the performance settings to an existing session, keeping explicitly set values."""
    _set_defaults(spark, _PERFORMANCE_SETTINGS)


def tuned_session(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the ``tune_session`` settings for the duration of a ``with`` block."""
    return temporary_settings(spark, get_unset_settings(spark, _PERFORMANCE_SETTINGS))


def size_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    size_based_partitions = min(
        input_bytes // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    n_partitions = max(size_based_partitions, spark.sparkContext.defaultParallelism)
    _set_defaults(spark, {_SHUFFLE_PARTITIONS: str(n_partitions)})


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def min_parallelism(spark: SparkSession, n_tasks: int) -> AbstractContextManager[None]:
    """Use at least ``n_tasks`` partitions for large scans and shuffles within a ``with`` block."""
    current = {
        _SCAN_PARTITIONS: spark.conf.get(_SCAN_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism,
        _SHUFFLE_PARTITIONS: shuffle_partitions(spark),
    }
    below_minimum = [
        name for name, n_partitions in current.items() if int(n_partitions) < n_tasks
    ]
    return temporary_settings(spark, dict.fromkeys(below_minimum, str(n_tasks)))


def parallelism_for(*tables: DataFrame) -> AbstractContextManager[None]:
    """Scale ``min_parallelism`` with the largest table's row count to keep task size bounded."""
    n_rows = max(table.count() for table in tables)
    return min_parallelism(tables[0].sparkSession, math.ceil(n_rows / _TASK_ROWS))


def run_concurrently(
    spark: SparkSession, tasks: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent actions concurrently so that short stages don't leave the cluster idle.

    Waits for all tasks to finish before returning or raising.
    """

    def run_task(task: Callable[[], T]) -> T:
        return task()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_task), task)
            for name, task in tasks.items()
        }
        return {name: future.result() for name, future in futures.items()}


def _set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for name, value in get_unset_settings(spark, settings).items():
        spark.conf.set(name, value)
