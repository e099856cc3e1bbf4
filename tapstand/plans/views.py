"""Single preprocessing steps applied to the water point tables, as starting points for analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapstand.operators import cleaning, encoding, ordering, segments, selection
from tapstand.operators.selection import nan_to_null
from tapstand.plans.features import fit_vocabulary
from tapstand.plans.inputs import WaterPoints
from tapstand.plans.outcomes import CHARTED_CATEGORIES
from tapstand.schema import (
    CATEGORICAL_FEATURES,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
    ZERO_SENTINEL_COLUMNS,
)
from tapstand.sources.scratch import scratch_table

# Categorical columns in which "unknown" is already a valid value.
MAY_BE_UNKNOWN = ["management", "payment", "water_quality", "source", "extraction_type"]


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join forms to labels, returning one row per matching pair."""
    return nan_to_null(WaterPoints(spark, data_dir).merged())


def join_labels_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join forms to labels, returning one row per matching pair plus unmatched forms."""
    return nan_to_null(WaterPoints(spark, data_dir).merged("left"))


def drop_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged rows with a non-null status."""
    return selection.drop_unlabelled(join_labels(spark, data_dir), LABEL)


def select_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id and any charted categorical columns present in the stored forms."""
    forms = WaterPoints(spark, data_dir, as_stored=True).values
    return selection.select_existing(forms, [KEY, *CHARTED_CATEGORIES])


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the stored forms."""
    forms = WaterPoints(spark, data_dir, as_stored=True).values
    return nan_to_null(selection.select_by_type(forms, "numeric"))


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep forms with a known construction year, which pump age analyses require."""
    forms = WaterPoints(spark, data_dir).values
    return selection.filter_rows(forms, col("construction_year") > 0)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop forms whose year, population, height or longitude is missing or the sentinel 0."""
    forms = WaterPoints(spark, data_dir).values
    return nan_to_null(selection.drop_missing(forms, ZERO_SENTINEL_COLUMNS))


def min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep forms whose installer has at least 50 rows, a large enough sample for comparison."""
    return nan_to_null(
        segments.min_support(WaterPoints(spark, data_dir).values, ["installer"])
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort water points by population served, descending with nulls last."""
    populations = WaterPoints(spark, data_dir).values.select(
        KEY, "region", "wpt_name", "population"
    )
    cleaned = cleaning.sentinel_to_null(populations, ["population"])
    return ordering.sort_rows(cleaned, ["population", KEY], ascending=[False, True])


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select year, population, height and longitude, replacing the sentinel 0 with null."""
    measures = nan_to_null(
        WaterPoints(spark, data_dir).values.select(KEY, *ZERO_SENTINEL_COLUMNS)
    )
    return cleaning.sentinel_to_null(measures, ZERO_SENTINEL_COLUMNS)


def fill_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the categorical columns that allow "unknown" and use it to fill missing values."""
    categorical_df = WaterPoints(spark, data_dir).values.select(KEY, *MAY_BE_UNKNOWN)
    return cleaning.fill_categorical(categorical_df, MAY_BE_UNKNOWN)


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric features and fill missing values with 0."""
    numeric_df = WaterPoints(spark, data_dir).values.select(KEY, *NUMERIC_FEATURES)
    return cleaning.fill_numeric(numeric_df, NUMERIC_FEATURES)


def stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the test forms' categorical features to the encoder's exact string lookup keys."""
    categorical_df = WaterPoints(spark, data_dir).test_values.select(
        KEY, *CATEGORICAL_FEATURES
    )
    return cleaning.stringify(categorical_df, CATEGORICAL_FEATURES)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test forms' categories with the training vocabulary, mapping unseen ones to -1."""
    vocabulary = scratch_table(fit_vocabulary(WaterPoints(spark, data_dir)))
    return encoding.ordinal_encode(
        stringify(spark, data_dir), vocabulary, CATEGORICAL_FEATURES
    )
