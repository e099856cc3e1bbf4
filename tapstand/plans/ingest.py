"""Jobs that ingest and profile raw CSV deliveries and export the loaded tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, get, lit, substring_index

from tapstand import functions
from tapstand.operators.joins import join_labels, union_tagged
from tapstand.operators.selection import nan_to_null
from tapstand.operators.skew import HotKeys, find_hot_keys
from tapstand.plans.inputs import is_large
from tapstand.schema import DATASET_SCHEMAS, KEY, LABEL, MEASURES, VALUES_SCHEMA
from tapstand.session import run_concurrently
from tapstand.sources.csv_lines import count_field_kinds, infer_types, records
from tapstand.sources.deliveries import (
    get_accepted_rows,
    check_dataset,
    load_deliveries,
    read_accepted,
    get_rejected_lines,
)
from tapstand.sources.outputs import Output
from tapstand.sources.tables import input_path, read_input, repartition_for_parallelism

FORM_DATASETS = {
    name: schema for name, schema in DATASET_SCHEMAS.items() if schema == VALUES_SCHEMA
}


def ingest_survey_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw survey forms into one typed table per dataset and quarantine invalid lines.

    Returns every accepted line's values with its ``line_id`` and ``dataset``. Nothing is published
    unless the accepted, rejected and skipped line counts reconcile with the input.
    """
    with Output.of_job(spark, "ingest_survey_csv", output_dir).publish() as draft:
        load_deliveries(_read_csv_lines(spark, data_dir), FORM_DATASETS, draft)
    tables = {name: read_accepted(draft, name, VALUES_SCHEMA) for name in FORM_DATASETS}
    return union_tagged(tables, "dataset").select(
        "line_id", "dataset", *VALUES_SCHEMA.names
    )


def load_and_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the parsed forms to their labels and publish ``merged`` and ``test_values``.

    A form can match a label from any file. Each row keeps both source line ids for lineage.
    """
    lines = _read_csv_lines(spark, data_dir)
    loaded = {
        name: get_accepted_rows(check_dataset(lines, name, schema), schema)
        for name, schema in DATASET_SCHEMAS.items()
    }
    merged = join_labels(
        loaded["train_values"].withColumnRenamed("line_id", "value_line_id"),
        loaded["train_labels"].withColumnRenamed("line_id", "label_line_id"),
        KEY,
        _find_hot_ids(spark, data_dir),
    ).select("value_line_id", "label_line_id", *VALUES_SCHEMA.names, LABEL)
    with Output.of_job(spark, "load_and_merge", output_dir).publish() as draft:
        written = draft.write_all(
            {"merged": merged, "test_values": loaded["test_values"]}
        )
        for name, df in written.items():
            draft.report(**{name: {"n_rows": df.count(), "n_columns": len(df.columns)}})
    return written["merged"]


def csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return rejected lines with reasons. The published ``quarantine`` also has their raw text."""
    lines = _read_csv_lines(spark, data_dir)
    rejected = [
        get_rejected_lines(check_dataset(lines, *dataset))
        for dataset in DATASET_SCHEMAS.items()
    ]
    with Output.of_job(spark, "csv_rejects", output_dir).publish() as draft:
        return draft.write("quarantine", reduce(DataFrame.unionByName, rejected)).drop(
            "line"
        )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column and count its missing values."""
    return infer_types(_read_csv_lines(spark, data_dir), DATASET_SCHEMAS)


def value_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each CSV column's values by inferred type to reveal mixed-type columns."""
    type_counts = count_field_kinds(_read_csv_lines(spark, data_dir), DATASET_SCHEMAS)
    return type_counts.select("dataset", "column_name", "kind", "n")


def to_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the measures of every well-formed survey line, with null for non-numeric values."""
    measures = [
        functions.to_numeric(get("fields", VALUES_SCHEMA.names.index(name))).alias(name)
        for name in MEASURES
    ]
    return records(_read_csv_lines(spark, data_dir), FORM_DATASETS).select(
        "line_id", *measures
    )


def write_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the forms as Parquet partitioned by region code and as CSV, then read both back.

    NaN and empty strings are stored as null, so that the two formats agree for any reader.
    """
    forms = nan_to_null(read_input(spark, data_dir, "train_values")).replace("", None)
    # Rebalance so that a small region is written as one file and a large one is split across tasks.
    rebalanced = forms.hint("rebalance", "region_code")
    repartitioned = repartition_for_parallelism(
        forms, input_path(data_dir, "train_values")
    )
    with Output.of_job(spark, "write_table", output_dir).publish() as draft:
        exports = {
            "parquet": partial(
                draft.write, "parquet", rebalanced, partition_by=["region_code"]
            ),
            "csv": partial(draft.write, "csv", repartitioned, "csv"),
        }
        return union_tagged(run_concurrently(spark, exports), "file_format")


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "csv_lines", spread=True)


def _find_hot_ids(spark: SparkSession, data_dir: str) -> HotKeys:
    """Find hot join keys using only the first field, to avoid parsing each line twice."""
    if not is_large(spark, data_dir, "csv_lines"):
        return HotKeys()
    lines = read_input(spark, data_dir, "csv_lines")
    first_field = btrim(substring_index("line", ",", 1), lit('"'))
    join_sides = (
        lines.filter(col("dataset") == name)
        for name in ("train_values", "train_labels")
    )
    return HotKeys(
        *(find_hot_keys(df, functions.parse_integer(first_field)) for df in join_sides)
    )
