"""Maintenance planning jobs: repair priority and status transitions by management type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, expr, isnotnull, when

from tapstand.functions import earth_axes, is_located, lowercase, surface_km
from tapstand.operators.cleaning import fill_categorical
from tapstand.operators.consistency import with_distance_to_centre
from tapstand.operators.joins import share_of_group
from tapstand.operators.neighbours import nearest_neighbours
from tapstand.operators.ordering import one_per_key, rank_rows, with_previous
from tapstand.operators.segments import combination_counts
from tapstand.plans.inputs import STATUS, WaterPoints, normalize_labels
from tapstand.plans.revisits import VISIT_ORDER
from tapstand.schema import FAILED, KEY, LABEL, GEO_LEVELS, COORDINATE_COLUMNS, STATUSES
from tapstand.sources.scratch import checkpoint
from tapstand.sources.tables import read_input


def repair_priority(
    spark: SparkSession, data_dir: str, max_km: float = 50.0
) -> DataFrame:
    """Rank failed water points by the total walking distance a repair would save.

    ``person_km`` is the population served times the distance to the nearest working point, meaning
    one that is neither failed nor dry. Only failed points with valid coordinates and a known
    population are returned.

    A point more than ``max_km`` from its ward's centre is treated as having mistyped coordinates.
    It is excluded as a water source and, if failed, is flagged ``is_misplaced`` with a null
    distance and rank. The same applies to a failed point that far from every working point, if its
    ward is unknown or too small to estimate a centre.
    """
    columns = [KEY, STATUS, "quantity", "population", *GEO_LEVELS, *COORDINATE_COLUMNS]
    examples = WaterPoints(spark, data_dir).examples()
    geolocated = checkpoint(
        examples.filter(is_located(COORDINATE_COLUMNS)).select(columns)
    )
    centre_distances = with_distance_to_centre(
        geolocated, COORDINATE_COLUMNS, GEO_LEVELS
    )
    outlier_flags = centre_distances.select(
        KEY, (col("distance_km") > max_km).alias("is_stray")
    )
    axes = earth_axes(COORDINATE_COLUMNS)
    points = checkpoint(geolocated.join(outlier_flags, KEY, "left").withColumns(axes))

    is_inlier = expr("is_stray IS NOT TRUE")
    is_failed = col(STATUS) == FAILED
    failed = points.filter(is_failed & (col("population") > 0))
    working = points.filter(is_inlier & ~is_failed & ~col("quantity").eqNullSafe("dry"))
    nearest = nearest_neighbours(
        failed.filter(is_inlier), working.select(KEY, *axes), [*axes], 1
    )
    nearest_km = surface_km("distance")
    is_misplaced = coalesce("is_stray", isnotnull("distance") & (nearest_km > max_km))
    scored = (
        failed.join(nearest.select(KEY, "distance"), KEY, "left")
        .select(
            KEY, "region", "population", is_misplaced.alias("is_misplaced"), "distance"
        )
        .withColumn(
            "distance_km",
            when(expr("NOT is_misplaced AND isnotnull(distance)"), nearest_km),
        )
        .withColumn("person_km", F.round(col("population") * col("distance_km"), 3))
        .drop("distance")
    )
    ranked = rank_rows(scored, [desc_nulls_last("person_km"), KEY])
    return ranked.withColumn("place", when(col("person_km").isNotNull(), col("place")))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status transition counts and rates for each management type.

    A water point's history is its initial label followed by its revisits in order, excluding
    statuses outside the three classes. Each transition is attributed to the management type at the
    later visit, and ``share`` is its fraction of that type's transitions from the same status.
    """
    initial_labels = normalize_labels(WaterPoints(spark, data_dir).distinct_labels())
    revisits = (
        one_per_key(read_input(spark, data_dir, "resurveys"), "visit_id")
        .select(KEY, *VISIT_ORDER, "management", lowercase(LABEL).alias(STATUS))
        .transform(fill_categorical, ["management"])
    )
    # Initial labels have a null timestamp and visit id, so they sort first.
    transitions = (
        revisits.unionByName(initial_labels, allowMissingColumns=True)
        .filter(col(STATUS).isin(STATUSES))
        .transform(with_previous, STATUS, VISIT_ORDER, by=[KEY], name="from_status")
        .withColumnRenamed(STATUS, "to_status")
    )
    counts = combination_counts(transitions, ["management", "from_status", "to_status"])
    return share_of_group(counts, ["management", "from_status"], "n", scale=1)
