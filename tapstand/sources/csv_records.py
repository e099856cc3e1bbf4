"""Validate a directory of uploaded CSV files and read them as numbered records.

Quoted line breaks do not end a record, so Spark's CSV reader processes each multiline file in a
single task. This module reads file blocks in parallel instead. A line ends a record when the
cumulative quote count is even, which each block can derive from one count per preceding block.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    substr,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tapstand.functions import literal_array
from tapstand.operators.joins import join_lookup
from tapstand.sources.csv_lines import reorder_fields, split_fields
from tapstand.sources.files import Location
from tapstand.sources.scratch import scratch_table
from tapstand.sources.tables import create_small_df

MAX_RECORD_BYTES = 64 * 1024 * 1024

_URI_PREFIX_PATTERN = r"^[^/]*:(//[^/]*)?"
_RECORD_KEY = ["file_name", "record_no"]


def list_uploads(
    spark: SparkSession, upload_dir: str, datasets: Sequence[str]
) -> DataFrame:
    """List files recursively, each with its ``dataset`` or a rejection ``reason``.

    A file name must end in ``.csv`` and contain all words of exactly one dataset name, in any case
    and order. ``training`` is treated as ``train``.
    """

    def classify_file(name: str, size: int) -> tuple[str | None, str | None]:
        basename = name.rpartition("/")[2].lower()
        words = {
            "train" if word == "training" else word
            for word in re.findall("[a-z]+", basename)
        }
        matches = [dataset for dataset in datasets if words >= set(dataset.split("_"))]
        violations = {
            "not_csv": not basename.endswith(".csv"),
            "unknown_dataset": not matches,
            "ambiguous_name": len(matches) > 1,
            # Spark's readers treat these as hidden or metadata files and skip them.
            "hidden_name": basename.startswith((".", "_")),
            "empty": size == 0,
        }
        reason = next(filter(violations.get, violations), None)
        return None if reason else matches[0], reason

    rows = [
        (f.name, *classify_file(f.name, f.size))
        for f in Location(spark, upload_dir).files()
    ]
    return create_small_df(
        spark, rows, "file_name string, dataset string, reason string"
    )


def read_records(
    spark: SparkSession,
    upload_dir: str,
    names: Sequence[str],
    max_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read files as records with ``file_name``, one-based ``record_no``, ``text`` and ``n_lines``.

    The trailing line terminator is stripped and quoted line breaks are preserved. An unclosed quote
    could pull the rest of a file into one row, so multiline records over ``max_bytes`` are
    truncated to their first line, which is malformed. ``n_lines`` still counts all of their lines.
    """
    lines = _number_records(scratch_table(_read_lines(spark, upload_dir, names)))
    complete_df = lines.filter("is_whole").select(
        *_RECORD_KEY, "text", lit(1).alias("n_lines")
    )
    fragments = scratch_table(lines.filter("NOT is_whole"))
    oversized_df = (
        fragments.groupBy(_RECORD_KEY)
        .agg(
            when(F.sum(octet_length("text") + 1) > max_bytes, count("*")).alias(
                "n_runaway"
            )
        )
        .dropna()
    )
    sorted_lines = sort_array(collect_list(struct("block", "row", "text")))
    reassembled_df = (
        join_lookup(fragments, oversized_df, _RECORD_KEY, "left")
        .filter("is_first OR n_runaway IS NULL")
        .groupBy(_RECORD_KEY)
        .agg(
            array_join(sorted_lines["text"], "\n").alias("text"),
            coalesce(F.max("n_runaway"), count("*")).alias("n_lines"),
        )
    )
    text = col("text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return complete_df.unionByName(reassembled_df).withColumn("text", stripped_text)


def validate_headers(
    uploads: DataFrame, records: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Flag files from ``list_uploads`` as ``wrong_header`` if their columns don't match the schema.

    Also adds ``places`` (each schema column's position in the file), ``n_records``, and ``before``
    (the total record count of all preceding files, ordered by name).
    """
    header = F.max(when(col("record_no") == 1, col("text"))).alias("line")
    files = split_fields(
        records.groupBy("file_name").agg(header, count("*").alias("n_records"))
    )
    expected = coalesce(
        *[
            when(col("dataset") == name, literal_array(s.names))
            for name, s in schemas.items()
        ]
    )
    header_matches = sort_array("fields").eqNullSafe(sort_array(expected))
    # The unpartitioned window is safe: it has one row per file, like Spark's own file listing.
    record_offset = F.sum("n_records").over(Window.orderBy("file_name")) - col(
        "n_records"
    )
    return uploads.join(files, "file_name", "left").select(
        "file_name",
        "dataset",
        coalesce("reason", when(~header_matches, "wrong_header")).alias("reason"),
        transform(expected, lambda name: array_position("fields", name) - 1).alias(
            "places"
        ),
        "n_records",
        record_offset.alias("before"),
    )


def records_to_lines(records: DataFrame, files: DataFrame) -> DataFrame:
    """Convert records from files that passed ``validate_headers`` to the ``csv_lines`` schema.

    Each row holds a complete record, with its fields reordered to match the dataset schema.
    """
    lines = join_lookup(records, files.filter("reason IS NULL"), ["file_name"]).select(
        (col("before") + col("record_no")).alias("line_id"),
        "file_name",
        "dataset",
        col("record_no").alias("line_no"),
        col("text").alias("line"),
        "places",
    )
    return lines.withColumn("line", reorder_fields(col("line"), col("places"))).drop(
        "places"
    )


def _read_lines(
    spark: SparkSession, upload_dir: str, names: Sequence[str]
) -> DataFrame:
    root = Location(spark, upload_dir).full_path()
    escaped_paths = [
        re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", f"{root}/{name}") for name in names
    ]
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    start_pos = len(re.sub(_URI_PREFIX_PATTERN, "", root)) + 2
    relative_path = substr(
        regexp_replace(path, _URI_PREFIX_PATTERN, ""), lit(start_pos)
    )
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    return spark.read.text(
        escaped_paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        relative_path.alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("text"),
        (n_quotes % 2).alias("flips"),
    )


def _number_records(lines: DataFrame) -> DataFrame:
    """Add ``record_no``, ``is_first`` (starts a record) and ``is_whole`` (single-line record)."""
    block_window = Window.partitionBy("file_name", "block").orderBy("row")
    file_window = Window.partitionBy("file_name").orderBy("block")

    def sum_preceding(value: Column, window: Window) -> Column:
        return F.sum(value).over(window) - value

    def count_record_starts(n_lines_col: str, n_odd_col: str) -> Column:
        """Count record starts: lines whose in-block quote parity matches ``opens_odd``."""
        n_even = col(n_lines_col) - col(n_odd_col)
        return when(col("opens_odd") == 1, col(n_odd_col)).otherwise(n_even)

    parity_df = lines.withColumn("odd", sum_preceding(col("flips"), block_window) % 2)
    blocks = (
        parity_df.groupBy("file_name", "block")
        .agg(
            F.sum("flips").alias("flips"),
            count("*").alias("n"),
            F.sum("odd").alias("n_odd"),
        )
        .withColumn("opens_odd", sum_preceding(col("flips"), file_window) % 2)
        .withColumn(
            "records_before",
            sum_preceding(count_record_starts("n", "n_odd"), file_window),
        )
        .select("file_name", "block", "opens_odd", "records_before")
    )
    cum_counts = {
        "n": row_number().over(block_window),
        "n_odd": F.sum("odd").over(block_window),
    }
    is_first = col("odd") == col("opens_odd")
    return join_lookup(
        parity_df.withColumns(cum_counts), blocks, ["file_name", "block"]
    ).select(
        *lines.drop("flips").columns,
        (col("records_before") + count_record_starts("n", "n_odd")).alias("record_no"),
        is_first.alias("is_first"),
        (is_first & (col("flips") == 0)).alias("is_whole"),
    )
