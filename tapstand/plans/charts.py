"""Jobs that compute histogram, box plot and scatter plot data for the numeric measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tapstand.functions import age_at_event, age_at_year, finite, log_scale
from tapstand.operators import association, distributions
from tapstand.operators.cleaning import fill_numeric, sentinel_to_null
from tapstand.operators.reshape import numeric_frequencies
from tapstand.operators.weights import WEIGHT, weighted_count, aggregate_weights
from tapstand.plans.inputs import STATUS, WaterPoints, recorded_on
from tapstand.schema import KEY, MEASURES, NUMERIC_FEATURES, STATUSES
from tapstand.sources.outputs import Output
from tapstand.sources.scratch import checkpoint, scratch_table

CHARTED_MEASURES = [name for name in MEASURES if name != "construction_year"]


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram for each charted measure, excluding sentinel zeros."""
    merged = sentinel_to_null(
        WaterPoints(spark, data_dir).counted("left"), CHARTED_MEASURES
    )
    return distributions.histogram(merged, CHARTED_MEASURES)


def histogram_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of pump age in 2026 per status, using shared bin edges."""
    merged = sentinel_to_null(
        WaterPoints(spark, data_dir).by_status(), ["construction_year"]
    )
    with_age = merged.withColumn("age", age_at_year("construction_year"))
    return distributions.histogram_by(with_age, "age", STATUS)


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin population and water amount on a 50x50 grid per status, filling missing values with 0."""
    axes = ["population", "amount_tsh"]
    merged = (
        WaterPoints(spark, data_dir)
        .by_status()
        .withColumns({c: finite(c) for c in axes})
    )
    return distributions.density_grid(fill_numeric(merged, axes), *axes, STATUS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric feature.

    The variants are ``raw``, ``filled`` (missing values set to 0) and ``log`` (water amount only).
    All are derived from the value frequencies, so the input is scanned only once.
    """
    frequencies = numeric_frequencies(
        WaterPoints(spark, data_dir).counted(), NUMERIC_FEATURES
    )
    filled = coalesce("value", lit(0.0))
    variants = {
        "raw": col("value"),
        "filled": filled,
        "log": when(col("column_name") == "amount_tsh", log_scale(filled)),
    }
    variant_frequencies = (
        scratch_table(frequencies)
        .withColumns(variants)
        .unpivot(["column_name", WEIGHT], list(variants), "variant", "value")
    )
    return distributions.box_stats_of_frequencies(
        variant_frequencies, ["variant", "column_name"]
    )


def box_stats_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per charted measure and known status, ignoring sentinel zeros."""
    merged = WaterPoints(spark, data_dir).by_status().filter(col(STATUS).isin(STATUSES))
    cleaned = sentinel_to_null(merged, CHARTED_MEASURES)
    return distributions.box_stats(cleaned, CHARTED_MEASURES, by=[STATUS])


def age_box_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish box plot statistics of pump age at the survey date, per status.

    Implausible ages are retained so they show as outliers. The report counts unparseable dates.
    """
    recorded_date = recorded_on()
    age = when(
        col("construction_year") > 0, age_at_event(recorded_date, "construction_year")
    )
    is_unparsed = col("date_recorded").isNotNull() & recorded_date.isNull()
    merged = WaterPoints(spark, data_dir).by_status()
    ages = checkpoint(
        aggregate_weights(
            merged, STATUS, age.alias("age"), is_unparsed.alias("unparsed")
        )
    )
    with Output.of_job(spark, "age_box_stats", output_dir).publish() as staging:
        staging.report(
            n_unparsed_dates=ages.agg(weighted_count(ages, col("unparsed"))).first()[0]
        )
        return staging.write(
            "age_box_stats", distributions.box_stats_by(ages, "age", STATUS)
        )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return water points with a measure outside its IQR fences, for manual review."""
    return distributions.outlier_rows(
        WaterPoints(spark, data_dir).values, KEY, MEASURES
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric features."""
    return association.correlation_matrix(
        WaterPoints(spark, data_dir).values, NUMERIC_FEATURES
    )
