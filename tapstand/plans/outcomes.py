"""Jobs that analyse water point status by management, location, technology and installer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, log, when

from tapstand.functions import cut, flag, lowercase
from tapstand.models.odds import odds_ratios
from tapstand.operators import association, joins, reshape, segments
from tapstand.operators.cleaning import fill_categorical, sentinel_to_null
from tapstand.operators.isotonic import fit_isotonic_rates
from tapstand.operators.selection import nan_to_null
from tapstand.operators.weights import aggregate_weights
from tapstand.plans.inputs import (
    POPULATION_BANDS,
    POPULATION_EDGES,
    STATUS,
    WaterPoints,
    pump_age,
)
from tapstand.schema import (
    CATEGORICAL_FEATURES,
    CLASSES,
    FAILED,
    KEY,
    LABEL,
    GEO_LEVELS,
    STATUSES,
)
from tapstand.sources.outputs import Output
from tapstand.sources.scratch import checkpoint

# Categorical columns with low enough cardinality to chart against status.
CHARTED_CATEGORIES = [
    "basin",
    "region",
    "extraction_type_class",
    "management_group",
    "payment_type",
    "quality_group",
    "quantity_group",
    "source_type",
    "waterpoint_type_group",
]

_SEGMENT = ["management", "payment_type"]
_AS_FAILURES = {
    "n_positive": "n_failed",
    "rate": "failure_rate",
    "expected": "expected_failed",
    "ratio": "failure_ratio",
}


def status_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a ranking of management types with 50 or more water points by functional rate."""
    merged = _fill_missing_management(WaterPoints(spark, data_dir))
    scorecard = segments.status_scorecard(
        merged, "management", STATUS, CLASSES, "functional"
    )
    with Output.of_job(spark, "status_scorecard", output_dir).publish() as draft:
        return draft.write("scorecard", scorecard)


def age_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish mean pump age by extraction group and status, plus the overall ``age_by_status``."""
    merged = WaterPoints(spark, data_dir).by_status()
    ages = checkpoint(
        aggregate_weights(
            merged, "extraction_type_group", STATUS, pump_age().alias("age")
        )
    )
    pivoted = segments.pivot_mean(
        ages, "extraction_type_group", STATUS, "age", headings=STATUSES
    )
    tables = {
        "age_profile": _rename_class_columns(pivoted, "age"),
        "age_by_status": segments.group_mean(ages, [STATUS], "age"),
    }
    with Output.of_job(spark, "age_profile", output_dir).publish() as draft:
        return draft.write_all(tables)["age_profile"]


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution, using raw labels to reveal spelling variants."""
    return segments.value_counts(WaterPoints(spark, data_dir).counted(), LABEL)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent installers and the five most frequent regions and pump types."""
    limits = {"installer": 10, "region": 5, "extraction_type": 5}
    merged = fill_categorical(
        WaterPoints(spark, data_dir).counted(), list(limits), "missing"
    )
    max_rank = coalesce(
        *[when(col("column_name") == name, n) for name, n in limits.items()]
    )
    ranked = segments.top_values(merged, list(limits), max(limits.values()))
    return ranked.filter(col("place") <= max_rank)


def filter_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the forms to the five most frequent installers."""
    return nan_to_null(
        segments.filter_top(WaterPoints(spark, data_dir).values, "installer")
    )


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten combinations of management and payment type with the highest failure rate."""
    worst_segments = segments.top_segments(
        _fill_missing_management(WaterPoints(spark, data_dir)), _SEGMENT, STATUS, FAILED
    )
    return worst_segments.withColumnsRenamed(_AS_FAILURES)


def filter_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled water points in the ``top_segments`` for follow-up."""
    points = WaterPoints(spark, data_dir)
    worst_segments = broadcast(
        segments.top_segments(
            _fill_missing_management(points), _SEGMENT, STATUS, FAILED
        )
    )
    forms = joins.filter_by_keys(
        fill_categorical(points.values, ["management"]), worst_segments, _SEGMENT
    )
    labels = points.labels.withColumn(LABEL, lowercase(LABEL))
    return nan_to_null(joins.join_labels(forms, labels, KEY, points.hot_ids))


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count water points by status in the five regions with the most water points."""
    counts = checkpoint(
        aggregate_weights(WaterPoints(spark, data_dir).by_status(), "region", STATUS)
    )
    return segments.count_by(segments.filter_top(counts, "region"), "region", STATUS)


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pump age by status, ignoring unknown ages."""
    with_age = (
        WaterPoints(spark, data_dir).by_status().withColumn("pump_age", pump_age())
    )
    return segments.group_mean(with_age, [STATUS], "pump_age")


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean pump age by installer and class, to one decimal, ignoring unknown ages."""
    with_age = WaterPoints(spark, data_dir).by_status().withColumn("age", pump_age())
    pivoted = segments.pivot_mean(
        with_age, "installer", STATUS, "age", decimals=1, headings=STATUSES
    )
    return _rename_class_columns(pivoted, "age")


def share_of_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each status as a percentage of the labelled water points per management type."""
    counts = segments.count_by(
        _fill_missing_management(WaterPoints(spark, data_dir)), "management", STATUS
    )
    return joins.share_of_group(counts, ["management"], "n", name="pct")


def pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count water points by source, pivoted to one column per class."""
    counts = segments.count_by(
        WaterPoints(spark, data_dir).by_status(), "source", STATUS
    )
    pivoted = reshape.pivot_table(counts, ["source"], STATUS, "n", headings=STATUSES)
    return _rename_class_columns(pivoted, "n")


def crosstab_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status percentages per value of nine categorical columns, least functional first."""
    merged = WaterPoints(spark, data_dir).by_status()
    return segments.crosstab_many(
        merged, CHARTED_CATEGORIES, STATUS, CLASSES, "functional"
    )


def crosstab_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full status crosstabs: fractions by region and management, percentages by quantity."""
    features = ["region", "management", "quantity"]
    crosstab = segments.crosstab_share(
        _fill_missing_management(WaterPoints(spark, data_dir)), features, STATUS
    )
    scale = when(col("feature") == "quantity", 100).otherwise(1)
    return crosstab.withColumn("share", col("share") * scale)


def population_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count water points by population band and status."""
    band_columns = {
        "pop_group": cut("population", POPULATION_EDGES, POPULATION_BANDS),
        "band_no": cut("population", POPULATION_EDGES),
    }
    binned = WaterPoints(spark, data_dir).by_status().withColumns(band_columns)
    return segments.combination_counts(binned, [*band_columns, STATUS])


def population_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean population served by pump age and status, ignoring unknown populations."""
    merged = sentinel_to_null(WaterPoints(spark, data_dir).by_status(), ["population"])
    with_age = merged.withColumn("pump_age", pump_age())
    return segments.group_mean(with_age, ["pump_age", STATUS], "population")


def interaction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status percentages for every combination of water quantity and extraction group."""
    merged = WaterPoints(spark, data_dir).by_status()
    return segments.interaction_rates(
        merged, "quantity", "extraction_type_group", STATUS, CLASSES
    )


def outcome_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate by management and payment type, highest first."""
    rates = segments.outcome_rate(
        _fill_missing_management(WaterPoints(spark, data_dir)), _SEGMENT, STATUS, FAILED
    )
    return rates.withColumnsRenamed(_AS_FAILURES)


def outcome_rate_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each extraction group's failure rate and 95% Wilson interval, highest first."""
    merged = WaterPoints(spark, data_dir).by_status()
    rates = segments.outcome_rate_ci(merged, ["extraction_type_group"], STATUS, FAILED)
    return rates.withColumnsRenamed(_AS_FAILURES)


def outcome_rate_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each extraction group's failure rate and 95% bootstrap interval (1,000 resamples)."""
    merged = WaterPoints(spark, data_dir).by_status()
    rates = segments.outcome_rate_bootstrap(
        merged, ["extraction_type_group"], STATUS, FAILED
    )
    return rates.drop("n_positive").withColumnsRenamed(_AS_FAILURES)


def installer_age_adjusted_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each installer's ratio of observed to expected failures, adjusted for pump age."""
    examples = WaterPoints(spark, data_dir).examples().withColumn("age", pump_age())
    ratios = association.standardized_ratio(
        examples, "installer", "age", STATUS, FAILED
    )
    return ratios.withColumnsRenamed(_AS_FAILURES)


def regional_pump_type_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pump type's relative risk of failure in each region versus all other regions."""
    examples = WaterPoints(spark, data_dir).examples()
    risks = association.relative_risk_vs_rest(
        examples, "region", "extraction_type", STATUS, FAILED
    )
    return risks.withColumnsRenamed(_AS_FAILURES)


def geography_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up status counts and failure rate at country, region, district and ward level."""
    examples = fill_categorical(
        WaterPoints(spark, data_dir).examples(), GEO_LEVELS, "missing"
    )
    return (
        segments.class_rollup(examples, GEO_LEVELS, STATUS, CLASSES, top="country")
        .withColumnRenamed("level", "geo_level")
        .fillna("", GEO_LEVELS)
        .withColumn("failure_rate", col("n_non_functional") / col("n"))
    )


def feature_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical feature's association with status by chi-square and Cramer's V."""
    examples = WaterPoints(spark, data_dir).examples()
    return association.feature_association(
        examples, CATEGORICAL_FEATURES, STATUS, STATUSES
    )


def failure_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit adjusted failure odds ratios for age, population, water quantity and extraction class."""
    numeric_features = {
        "age_decades": pump_age() / 10,
        "log_population": log("population"),
    }
    examples = WaterPoints(spark, data_dir).examples()
    examples = examples.withColumns(
        {"failed": flag(STATUS, FAILED), **numeric_features}
    )
    return odds_ratios(
        examples,
        "failed",
        list(numeric_features),
        ["quantity", "extraction_type_class"],
    )


def failure_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate by pump age for each extraction group.

    ``fitted_rate`` is the isotonic (non-decreasing) regression of ``failure_rate`` on age.
    """
    examples = WaterPoints(spark, data_dir).examples()
    group_keys = ["extraction_type_group", "pump_age"]
    counts = (
        examples.withColumn("pump_age", pump_age().cast("int"))
        .dropna(subset=group_keys)
        .groupBy(group_keys)
        .agg(count("*").alias("n"), count_if(col(STATUS) == FAILED).alias("n_failed"))
        .withColumn("failure_rate", col("n_failed") / col("n"))
    )
    return fit_isotonic_rates(counts, group_keys[:1], "pump_age", "n_failed", "n").drop(
        "n_failed"
    )


def _fill_missing_management(points: WaterPoints) -> DataFrame:
    """Return the ``by_status`` view with missing management values filled with ``unknown``."""
    return fill_categorical(points.by_status(), ["management"])


def _rename_class_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {label: f"{prefix}_{name}" for name, label in CLASSES.items()}
    )
