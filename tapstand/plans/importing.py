"""Build the directory of input tables that the jobs read.

Most jobs start by joining forms to labels on ``id``, and on large tables that shuffle is their main
cost. Bucketing both tables by the join key incurs the shuffle only once, at write time.
"""

from pyspark.sql import DataFrame, SparkSession

from tapstand.errors import DataCheckError
from tapstand.operators.joins import union_tagged
from tapstand.operators.merging import latest_per_key
from tapstand.plans.inputs import JOINED_TABLES, WaterPoints
from tapstand.schema import DATASET_SCHEMAS, KEY, TABLE_SCHEMAS
from tapstand.sources.buckets import write_bucketed
from tapstand.sources.csv_records import (
    records_to_lines,
    validate_headers,
    list_uploads,
    read_records,
)
from tapstand.sources.deliveries import load_deliveries, read_accepted
from tapstand.sources.files import Location
from tapstand.sources.outputs import Output
from tapstand.sources.tables import input_path, read_input, write_table


def import_csv(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a directory of uploaded CSV files and return the accepted rows of all datasets.

    A file is loaded if its name identifies one dataset and its header has exactly that dataset's
    columns, in any order. Publishes the raw ``records``, a typed table per dataset, rejected
    records in ``quarantine``, ``unread_files`` with their reasons, and a ``ledger`` of outcome
    counts per file, which must reconcile with the file's record count.
    """
    uploads = list_uploads(spark, csv_dir, list(DATASET_SCHEMAS))
    matched_files = [row.file_name for row in uploads.collect() if row.dataset]
    with Output.of_job(spark, "import_csv", output_dir).publish() as draft:
        records = draft.write("records", read_records(spark, csv_dir, matched_files))
        files = draft.write(
            "files", validate_headers(uploads, records, DATASET_SCHEMAS)
        )
        unread_files = draft.write(
            "unread_files", files.select("file_name", "reason").dropna()
        )
        draft.report(
            unread_files=dict(unread_files.groupBy("reason").count().collect())
        )

        ledger = load_deliveries(
            records_to_lines(records, files), DATASET_SCHEMAS, draft, "record_no"
        )
        file_counts = files.filter("reason IS NULL").join(ledger, "file_name", "left")
        if mismatch := file_counts.filter(
            "NOT n_records <=> n_accepted + n_rejected + n_skipped"
        ).first():
            raise DataCheckError(f"the records of {mismatch.file_name} do not add up")

    lineage_schema = "file_name string, record_no long"
    tables = {
        name: read_accepted(draft, name, schema, lineage_schema)
        for name, schema in DATASET_SCHEMAS.items()
    }
    accepted = union_tagged(tables, "dataset")
    return accepted.select(
        "file_name", "record_no", *accepted.drop("file_name", "record_no").columns
    )


def make_input_tables(
    spark: SparkSession, csv_dir: str, data_dir: str, n_buckets: int | None = None
) -> dict[str, int]:
    """Write ``csv_lines`` and the three typed tables to a new directory and return row counts.

    The typed tables keep the last valid record for each water point, with files ordered by name.
    The ``import`` subdirectory holds the full output of ``import_csv``.
    """
    output = Output(spark, data_dir).part("import")
    import_csv(spark, csv_dir, output.folder)
    imported = output.current()
    tables = {
        "csv_lines": records_to_lines(imported.read("records"), imported.read("files"))
    }
    for name, schema in DATASET_SCHEMAS.items():
        tables[name] = get_latest_records(read_accepted(imported, name, schema))
    return {
        name: _write_input_table(df, data_dir, name, n_buckets)
        for name, df in tables.items()
    }


def bucket_inputs(
    spark: SparkSession, source_dir: str, data_dir: str, n_buckets: int
) -> dict[str, int]:
    """Copy the input tables to a new directory, bucketing forms and labels, and return row counts.

    Tables with hot keys are rejected, because a skewed bucket would overload one task in every
    downstream job. Without bucketing, the jobs distribute a hot key across all tasks.
    """
    hot_ids = WaterPoints(spark, source_dir).hot_ids
    if hot_ids.left or hot_ids.right:
        raise DataCheckError(
            f"ids with too many copies for a bucket: {[*hot_ids.left, *hot_ids.right]}"
        )
    return {
        name: _write_input_table(
            read_input(spark, source_dir, name), data_dir, name, n_buckets
        )
        for name in TABLE_SCHEMAS
        if Location(spark, input_path(source_dir, name)).exists()
    }


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record for each water point, treating later lines as corrections."""
    return latest_per_key(df, KEY, ["line_id"]).drop("line_id")


def _write_input_table(
    df: DataFrame, data_dir: str, name: str, n_buckets: int | None
) -> int:
    path = input_path(data_dir, name)
    if n_buckets and name in JOINED_TABLES:
        write_bucketed(df, path, KEY, n_buckets)
    else:
        write_table(df, path)
    return read_input(df.sparkSession, data_dir, name).count()
