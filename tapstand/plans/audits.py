"""Data quality jobs: missing values, sentinel zeros, duplicates, invalid values and redundancy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tapstand.functions import age_at_event
from tapstand.functions.dates import MAX_PLAUSIBLE_AGE
from tapstand.operators import association, consistency, quality, segments
from tapstand.operators.cleaning import fill_categorical
from tapstand.operators.joins import join_labels_left, union_tagged
from tapstand.operators.selection import nan_to_null
from tapstand.operators.weights import aggregate_weights_by_key_sets
from tapstand.plans.inputs import STATUS, WaterPoints, normalize_labels, recorded_on
from tapstand.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    KEY,
    LABEL,
    GEO_LEVELS,
    COORDINATE_COLUMNS,
    STATUSES,
)
from tapstand.sources.outputs import StagedVersion, Output
from tapstand.sources.scratch import checkpoint

# Numeric columns where 0 is often a sentinel for "not recorded".
OFTEN_ZERO = [
    "longitude",
    "latitude",
    "gps_height",
    "population",
    "construction_year",
    "amount_tsh",
]

# Expected functional dependencies, mapping each dependent column to its determinant.
FOLLOWS_FROM = {
    "region": "lga",
    "extraction_type_group": "extraction_type",
    "extraction_type_class": "extraction_type",
    "management_group": "management",
    "payment_type": "payment",
    "quality_group": "water_quality",
    "quantity_group": "quantity",
    "source_type": "source",
    "source_class": "source",
    "waterpoint_type_group": "waterpoint_type",
}

ID_BUCKET_SIZE = 1000


def validate_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per water point and violated rule, and report violation counts per rule."""
    points = WaterPoints(spark, data_dir)
    labelled_df = join_labels_left(
        points.distinct_forms(), normalize_labels(points.distinct_labels()), KEY
    )
    with Output.of_job(spark, "validate_survey", output_dir).publish() as version:
        return record_violations(labelled_df, version)


def record_violations(labelled_df: DataFrame, version: StagedVersion) -> DataFrame:
    """Validate survey records and their ``status``; write ``violations`` and report the counts."""
    recorded_date = recorded_on()
    rules = {
        "bad_date": recorded_date.isNull(),
        "bad_age": ~age_at_event(recorded_date, "construction_year").between(
            0, MAX_PLAUSIBLE_AGE
        ),
        "no_position": expr("longitude = 0 OR longitude IS NULL OR latitude IS NULL"),
        "bad_position": expr("abs(longitude) > 180 OR abs(latitude) > 90"),
        "negative_measure": expr("amount_tsh < 0 OR population < 0"),
        "no_label": F.col(STATUS).isNull(),
        "bad_label": ~F.col(STATUS).isin(STATUSES),
    }
    violations = version.write(
        "violations", quality.rule_violations(nan_to_null(labelled_df), KEY, rules)
    )
    counts = dict(violations.groupBy("rule_name").count().collect())
    version.report(violations={name: counts.get(name, 0) for name in rules})
    return violations


def category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that violate a ``FOLLOWS_FROM`` dependency, along with the expected value."""
    survey_df = WaterPoints(spark, data_dir).distinct_forms()
    category_cols = sorted({*FOLLOWS_FROM, *FOLLOWS_FROM.values()})
    categories = checkpoint(survey_df.select(KEY, *category_cols))
    return consistency.find_dependency_violations(categories, KEY, FOLLOWS_FROM)


def misplaced_points(
    spark: SparkSession, data_dir: str, max_km: float = 50.0
) -> DataFrame:
    """Find water points over ``max_km`` from their ward's centre, e.g. due to a dropped minus sign.

    Their coordinates are within the valid range, so ``validate_survey`` does not flag them.
    """
    survey_df = WaterPoints(spark, data_dir).distinct_forms()
    locations = checkpoint(survey_df.select(KEY, *GEO_LEVELS, *COORDINATE_COLUMNS))
    return consistency.find_spatial_outliers(
        locations, COORDINATE_COLUMNS, GEO_LEVELS, max_km
    )


def label_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the label join for unmatched ids and fan-out, and check for train/test id overlap."""
    points = WaterPoints(spark, data_dir)
    return quality.join_audit(points.values, points.labels, points.test_values, KEY)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank incomplete columns by missing count. A record with no label row has a missing status."""
    return quality.missing_report(WaterPoints(spark, data_dir).gaps("left"))


def missing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's missing rate per 1,000-id bucket, to expose bad data entry batches."""
    return quality.missing_matrix(
        WaterPoints(spark, data_dir).gaps("left"), KEY, ID_BUCKET_SIZE
    )


def sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zeros in each column where 0 often means "not recorded", highest count first."""
    return quality.sentinel_counts(
        WaterPoints(spark, data_dir).counted("left"), OFTEN_ZERO
    )


def sentinel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows where sentinel zeros co-occur, e.g. because a survey team had no instruments."""
    column_sets = [
        ["construction_year", "population", "gps_height"],
        ["longitude"],
        ["construction_year", "longitude"],
    ]
    return quality.sentinel_overlap(WaterPoints(spark, data_dir).counted(), column_sets)


def sentinel_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five regions with the most unknown (zero) construction years."""
    joined_df = WaterPoints(spark, data_dir).counted()
    return quality.sentinel_hotspots(joined_df, "construction_year", by="region")


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in the joined table on all columns, all but the id, and features only."""
    points = WaterPoints(spark, data_dir)
    digests = points.values.select(
        KEY, quality.row_digest(points.values, FEATURES).alias("form")
    )
    column_sets = {
        "all_columns": [KEY, "form", LABEL],
        "without_id": ["form", LABEL],
        "features": ["form"],
    }
    return quality.nested_duplicate_counts(points.counted(forms=digests), column_sets)


def combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count value combinations in the payment and extraction column sets to check consistency."""
    column_sets = {
        "payment": ["payment", "payment_type"],
        "extraction": [
            "extraction_type",
            "extraction_type_group",
            "extraction_type_class",
        ],
    }
    joined_df = WaterPoints(spark, data_dir).counted()
    filled_df = fill_categorical(joined_df, ["payment", "extraction_type"])
    counts = {}
    for (name, cols), weighted_df in zip(
        column_sets.items(),
        aggregate_weights_by_key_sets(filled_df, [*column_sets.values()]),
    ):
        renames = {col: f"value_{i}" for i, col in enumerate(cols, start=1)}
        counts[name] = segments.combination_counts(
            weighted_df, cols
        ).withColumnsRenamed(renames)
    combined_df = union_tagged(counts, "column_set").fillna("")
    return combined_df.select("column_set", "value_1", "value_2", "value_3", "n")


def redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pump, management and water columns for functional dependencies to find redundancy."""
    hierarchy_cols = FEATURES[FEATURES.index("extraction_type") :]
    return association.redundant_columns(
        WaterPoints(spark, data_dir).values, hierarchy_cols
    )


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure unseen values and distribution drift in the test set for each categorical column."""
    points = WaterPoints(spark, data_dir)
    return association.train_test_shift(
        points.values, points.test_values, CATEGORICAL_FEATURES
    )
