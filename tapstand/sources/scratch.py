"""Materialize intermediate results so they survive executor loss, and estimate their size.

Each result is written to its own new directory, which is deleted when the application exits.
"""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import NumericType, StructType

from tapstand.functions import quote
from tapstand.session import min_parallelism, tuned_session
from tapstand.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_KEY = "spark.tapstand.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 8


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, set by ``spark.checkpoint.dir``.

    If none is configured, local sessions fall back to a temporary directory and others raise.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tapstand-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tapstand/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, preserving its partitions.

    A single-partition result is marked with ``coalesce(1)`` so Spark groups it without a shuffle.
    """
    return make_rolling_checkpointer()(df)


def make_rolling_checkpointer() -> Callable[[DataFrame], DataFrame]:
    """Return a ``checkpoint`` function for loops that keeps only the latest checkpoint's files."""
    previous_locations: list[Location] = []

    def checkpoint_next(df: DataFrame) -> DataFrame:
        checkpointed_df, location = _write_checkpoint(df)
        location.remove_at_exit()
        if previous_locations:
            previous_locations.pop().remove()
        previous_locations.append(location)
        return (
            checkpointed_df.coalesce(1)
            if is_single_partition(checkpointed_df)
            else checkpointed_df
        )

    return checkpoint_next


def scratch_table(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but use Parquet, which is faster to reread for long, narrow tables."""
    scratch_df, location = _write_table(df)
    location.remove_at_exit()
    return scratch_df


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a large DataFrame for the duration of a ``with`` block.

    The checkpoint files are deleted when the block exits.
    """
    staged_df, location = _write_checkpoint(df)
    try:
        yield staged_df
    finally:
        location.remove()


@contextmanager
def staged_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``staged``, but use Parquet so that reads of a wide table can prune columns."""
    staged_df, location = _write_table(df)
    try:
        yield staged_df
    finally:
        location.remove()


@contextmanager
def staged_in_pieces(
    df: DataFrame, task_rows: int, source_rows: int = 0
) -> Iterator[DataFrame]:
    """Like ``staged_table``, but cap tasks at about ``task_rows``, for rows that expand once read.

    Spark sizes tasks by bytes on disk and cannot split a Parquet row group, so files are capped at
    ``task_rows`` rows and parallelism is raised within the block to read one file per task.
    The joins that produce ``df`` get the same task size, based on ``source_rows`` input rows.
    """
    spark = df.sparkSession
    with tuned_session(spark), min_parallelism(
        spark, math.ceil(source_rows / task_rows)
    ):
        staged_df, location = _write_table(df, maxRecordsPerFile=task_rows)
    try:
        with tuned_session(spark), min_parallelism(
            spark, math.ceil(staged_df.count() / task_rows)
        ):
            yield staged_df
    finally:
        location.remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()


def is_single_partition(checkpointed_df: DataFrame) -> bool:
    """Return whether a checkpointed DataFrame has at most one partition."""
    return checkpointed_df._jdf.queryExecution().toRdd().getNumPartitions() <= 1


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the size limit, in bytes, for broadcasting a table that grows with the input."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression that estimates a row's uncompressed size in bytes."""
    terms = [f"{_BYTES_PER_FIELD * len(schema)}L"]
    for field in schema:
        path = prefix + quote(field.name)
        if isinstance(field.dataType, StructType):
            terms.append(row_size_sql(field.dataType, f"{path}."))
        elif not isinstance(field.dataType, NumericType):
            terms.append(f"coalesce(octet_length(string({path})), 0)")
    return " + ".join(terms)


def can_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame fits within the broadcast threshold."""
    (size_bytes,) = materialized_df.selectExpr(
        f"coalesce(sum({row_size_sql(materialized_df.schema)}), 0)"
    ).first()
    return size_bytes <= get_broadcast_threshold(materialized_df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if it fits within the threshold.

    Above the threshold the join reshuffles both sides, which is the plan shape that adaptive
    query execution needs to split a skewed key across tasks.
    """
    checkpointed_df = checkpoint(df)
    return (
        broadcast(checkpointed_df)
        if can_broadcast(checkpointed_df)
        else checkpointed_df
    )


def _write_checkpoint(df: DataFrame) -> tuple[DataFrame, Location]:
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    # Spark generates the checkpoint path and exposes it only through the JVM DataFrame.
    path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    return checkpointed_df, Location(df.sparkSession, path)


def _write_table(df: DataFrame, **options: int) -> tuple[DataFrame, Location]:
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path), Location(spark, path)
