"""Read input tables, and write tables in formats that round-trip losslessly."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tapstand.functions import quoted
from tapstand.schema import TABLE_SCHEMAS
from tapstand.sources.buckets import is_bucketed, read_bucketed
from tapstand.sources.files import Location

_MEBIBYTE = 1024 * 1024
_SMALL_INPUT_BYTES = 8 * _MEBIBYTE
_TYPICAL_ROW_GROUP_BYTES = 64 * _MEBIBYTE

# RFC 4180 quoting, with whitespace preserved and line breaks allowed inside quotes.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FORMATS = {
    "parquet": {"format": "parquet"},
    "csv": {"format": "csv", **_LOSSLESS_CSV_OPTIONS},
    "tsv": {"format": "csv", **_LOSSLESS_CSV_OPTIONS, "sep": "\t"},
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    as_stored: bool = False,
    spread: bool = False,
) -> DataFrame:
    """Read an input table with its declared schema, or with the file schema if ``as_stored``.

    Set ``spread`` to repartition for parallelism when per-row work costs far more than a shuffle.
    """
    path = input_path(data_dir, name)
    if is_bucketed(spark, path):
        return read_bucketed(spark, path)
    df = read_table(spark, path, None if as_stored else TABLE_SCHEMAS[name])
    return repartition_for_parallelism(df, path) if spread else df


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition a DataFrame if scanning its files leaves at least half of the cores idle.

    Parquet splits only at row group boundaries, and smaller files often have a single row group.
    """
    spark = df.sparkSession
    size_bytes = Location(spark, path).size()
    n_cores = spark.sparkContext.defaultParallelism
    if not _MEBIBYTE < size_bytes < n_cores * _TYPICAL_ROW_GROUP_BYTES:
        return df
    n_partitions = (
        1
        if size_bytes < _SMALL_INPUT_BYTES
        else _count_nonempty_partitions(spark, path)
    )
    return df.repartition(n_cores) if n_partitions <= n_cores // 2 else df


def read_table(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by ``write_table``. Text formats need ``schema`` to restore types."""
    df = spark.read.load(path, schema=schema, **_FORMATS[file_format])
    if schema is None or df.columns == schema.names:
        return df
    return df.select(quoted(schema.names))


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a new table as ``parquet``, ``csv`` or ``tsv``, failing if the path exists.

    The output is partitioned into directories by the ``partition_by`` columns.
    """
    df.write.save(path, partitionBy=list(partition_by) or None, **_FORMATS[file_format])


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as column names or model scores.

    The rows are converted through Arrow, so Spark knows their size and needs no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    arrow_table = pa.table([pa.array(values) for values in columns], struct_type.names)
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def _count_nonempty_partitions(spark: SparkSession, path: str) -> int:
    """Count the non-empty partitions of a Parquet scan without reading any columns."""
    return spark.read.parquet(path).select(spark_partition_id()).distinct().count()
