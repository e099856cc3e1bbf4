"""Upsert follow-up visits into the stored water points table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapstand.operators.joins import join_labels_left
from tapstand.operators.merging import upsert
from tapstand.operators.selection import nan_to_null
from tapstand.plans.inputs import WaterPoints
from tapstand.schema import KEY
from tapstand.sources.outputs import Output
from tapstand.sources.tables import read_input

# Sort keys that determine the latest visit. A null timestamp sorts as the oldest.
VISIT_ORDER = ["saved_at", "visit_id"]

_TABLE = "water_points"


def upsert_resurveys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert resurveys into the stored table, initializing it from labelled forms on the first run.

    Returns the stored rows, each marked as ``kept``, ``updated`` or ``inserted``.
    """
    output = Output.of_job(spark, "upsert_resurveys", output_dir)
    if output.current() is None:
        with output.publish() as draft:
            draft.write(_TABLE, build_initial_snapshot(WaterPoints(spark, data_dir)))
    return upsert_visits(output, read_input(spark, data_dir, "resurveys")).drop(
        "saved_at"
    )


def build_initial_snapshot(points: WaterPoints) -> DataFrame:
    """Build the pre-resurvey snapshot: one row per known water point, with its label if any."""
    labelled = join_labels_left(points.distinct_forms(), points.distinct_labels(), KEY)
    return nan_to_null(labelled).withColumns(
        {
            "saved_at": lit(None).cast("timestamp"),
            "visit_id": lit(None).cast("long"),
            "change_kind": lit("kept"),
        }
    )


def upsert_visits(output: Output, visits: DataFrame) -> DataFrame:
    """Publish a new version of the stored table with the latest visit for each water point.

    Stored rows retain their visit timestamp and id, so duplicate or late-arriving visits never
    overwrite a newer one. The previous version stays current until the new one is complete.
    """
    merged = upsert(output.read(_TABLE), nan_to_null(visits), KEY, VISIT_ORDER)
    with output.publish() as draft:
        return draft.write(_TABLE, merged)
