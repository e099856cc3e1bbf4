"""Load delivered CSV lines into typed tables, a quarantine and a ledger, parsing each line once."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct, when
from pyspark.sql.types import StructType

from tapstand.errors import DataCheckError
from tapstand.functions import quoted
from tapstand.session import run_concurrently
from tapstand.sources.csv_lines import ACCEPTED, REJECTED, SKIPPED, validate_lines
from tapstand.sources.outputs import StagedVersion, Version

_ORIGIN = ["line_id", "file_name", "line_no"]
_COMPLAINT = ["reason", "column_name", "line"]


def check_dataset(lines: DataFrame, dataset: str, schema: StructType) -> DataFrame:
    """Run ``validate_lines`` on one dataset, using its first column as the key."""
    return validate_lines(
        lines.filter(col("dataset") == dataset), schema, key=schema.names[0]
    )


def get_accepted_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``line_id`` and the typed columns of the lines that passed validation."""
    return df.filter(col("outcome") == ACCEPTED).select(
        "line_id", *quoted(schema.names)
    )


def get_rejected_lines(df: DataFrame) -> DataFrame:
    """Return the source location, error details and raw text of lines that failed validation."""
    return df.filter(col("outcome") == REJECTED).select(*_ORIGIN, *_COMPLAINT)


def load_deliveries(
    lines: DataFrame,
    schemas: Mapping[str, StructType],
    staged: StagedVersion,
    number: str = "line_no",
) -> DataFrame:
    """Write each dataset's typed table, ``quarantine`` and ``ledger``, and return the ledger.

    Dataset tables are partitioned by outcome so that all lines can be written in a single pass;
    use ``read_accepted`` to read the valid rows. The ledger counts outcomes per file from the
    written data and must reconcile with the input line count. ``number`` is the output column name
    for ``line_no``.
    """
    outcome = col("outcome")

    def load_dataset(dataset: str) -> DataFrame:
        schema = schemas[dataset]
        rejection = when(outcome == REJECTED, struct(*_COMPLAINT)).alias("rejection")
        validated_df = check_dataset(lines, dataset, schema)
        typed_df = validated_df.select(
            *_ORIGIN, *quoted(schema.names), rejection, outcome
        )
        typed_df = typed_df.withColumnRenamed("line_no", number)
        return staged.write(dataset, typed_df, partition_by=["outcome"]).drop(
            *schema.names
        )

    tables = run_concurrently(
        staged.spark, {name: partial(load_dataset, name) for name in schemas}
    )
    written_df = reduce(DataFrame.unionByName, tables.values())
    rejected_df = written_df.filter(outcome == REJECTED)
    quarantine_df = rejected_df.select("line_id", "file_name", number, "rejection.*")
    counts = [
        count_if(outcome == o).alias(f"n_{o}") for o in (SKIPPED, ACCEPTED, REJECTED)
    ]
    results = run_concurrently(
        staged.spark,
        {
            "quarantine": partial(staged.write, "quarantine", quarantine_df),
            "ledger": partial(
                staged.write, "ledger", written_df.groupBy("file_name").agg(*counts)
            ),
            "totals": written_df.agg(*counts).first,
            "n_lines": lines.filter(col("dataset").isin(*schemas)).count,
        },
    )
    staged.report(n_lines=results["n_lines"], **results["totals"].asDict())
    if sum(results["totals"]) != results["n_lines"]:
        raise DataCheckError(
            f"{results['totals']} does not add up to {results['n_lines']} input lines"
        )
    return results["ledger"]


def read_accepted(
    version: Version,
    dataset: str,
    schema: StructType,
    lineage_ddl: str = "line_id long",
) -> DataFrame:
    """Read a dataset's accepted rows and lineage columns, as written by ``load_deliveries``."""
    read_schema = StructType(
        [*StructType.fromDDL(f"{lineage_ddl}, outcome string"), *schema]
    )
    return (
        version.read(dataset, read_schema)
        .filter(col("outcome") == ACCEPTED)
        .drop("outcome")
    )
