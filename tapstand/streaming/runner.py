"""Read input tables as streams and write them to an output with exactly-once semantics.

Queries stop once all available files are processed, so a scheduler can run them as often as
results are needed. Checkpoints are stored under the output directory, so a query restarted on the
same directory resumes where it left off.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapstand.schema import TABLE_SCHEMAS
from tapstand.session import get_unset_settings, parallelism_for, temporary_settings
from tapstand.sources.files import Location
from tapstand.sources.outputs import STREAM_PROGRESS_DIR, StagedVersion, Output
from tapstand.sources.tables import input_path, repartition_for_parallelism

BatchWriter = Callable[[DataFrame, StagedVersion], object]

BATCH_BYTES_KEY = "spark.tapstand.streamBatchBytes"

_DEFAULT_BATCH_BYTES = 64 * 1024**3

# By default Spark ignores incoming files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"

# Without a watermark, state grows with the number of keys, so keep it on disk in RocksDB.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Like ``read_input``, but stream the table's files in size-limited micro-batches."""
    path = input_path(data_dir, name)
    # The file source requires a directory or glob, so match a single file with a glob.
    source_path = (
        input_path(data_dir, f"{{{name}}}") if Location(spark, path).is_file() else path
    )
    batch_bytes = spark.conf.get(BATCH_BYTES_KEY, str(_DEFAULT_BATCH_BYTES))
    stream = _read_file_stream(
        spark, source_path, TABLE_SCHEMAS[name], maxBytesPerTrigger=batch_bytes
    )
    return repartition_for_parallelism(stream, path) if spread else stream


def read_output_stream(output: Output, name: str, schema: StructType) -> DataFrame:
    """Stream the rows that earlier batches wrote to the output table ``name``.

    Spark lists files between finishing one batch and planning the next, and this source has no
    rate limit, so each batch sees everything written by earlier ones. That includes an interrupted
    batch, which Spark completes before processing new data.
    """
    return _read_file_stream(output.spark, f"{output.folder}/*/{name}", schema)


def publish_batches(
    stream: DataFrame, output: Output, write_batch: BatchWriter
) -> None:
    """Process all available input, publishing each batch's new or updated rows via ``write_batch``.

    Each batch is published as version ``batch_id + 1``, which makes replays after a restart
    idempotent: the batch is either rewritten or skipped as already published. If there is no input
    yet, an empty version 0 is published so that the tables exist for readers.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_version = output.current()
        if current_version and current_version.number > batch_id:
            # Already published, but the batch must still run for a stateful query to commit state.
            batch_df.write.format("noop").mode("append").save()
            return
        with output.publish(batch_id + 1) as staged_version:
            write_batch(batch_df, staged_version)

    _process_available_batches(stream, process_batch, output)
    if output.current() is None:
        process_batch(output.spark.createDataFrame([], stream.schema), -1)


def append_batches(
    stream: DataFrame,
    output: Output,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform each micro-batch, append it to the table ``name``, and return the full table.

    Unlike a stream, a batch can be measured and sampled, so ``transform`` may be any operator.
    Shuffle parallelism is scaled to the batch size.
    """

    def append_batch(batch_df: DataFrame, staged_version: StagedVersion) -> None:
        with parallelism_for(batch_df):
            staged_version.write(name, transform(batch_df))

    publish_batches(stream, output, append_batch)
    return output.read_appended(name)


def _read_file_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    reader = spark.readStream.options(maxFileAge=_UNLIMITED_FILE_AGE, **options)
    return reader.schema(schema).parquet(path)


def _process_available_batches(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], output: Output
) -> None:
    spark = output.spark
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    # A streaming query copies the session config at start, so the overrides are only needed here.
    with temporary_settings(spark, get_unset_settings(spark, _ROCKSDB_STATE_CONF)):
        query = writer.start(
            checkpointLocation=f"{output.folder}/{STREAM_PROGRESS_DIR}"
        )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
