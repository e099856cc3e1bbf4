"""Jobs that clean raw survey records into analysis-ready tables."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from tapstand.errors import DataCheckError
from tapstand.functions import (
    age_at_event,
    age_at_year,
    cut,
    flag,
    lowercase,
    percent,
    valid_age,
)
from tapstand.operators import cleaning, names, quality
from tapstand.operators.joins import join_labels, union_tagged
from tapstand.operators.profiling import count_values
from tapstand.operators.selection import drop_columns, drop_unlabelled, nan_to_null
from tapstand.operators.weights import weighted_count
from tapstand.plans.inputs import (
    POPULATION_BANDS,
    POPULATION_EDGES,
    WaterPoints,
    recorded_on,
)
from tapstand.schema import FAILED, KEY, LABEL, ZERO_SENTINEL_COLUMNS
from tapstand.session import run_concurrently
from tapstand.sources.outputs import Output

# Columns excluded from analysis: mostly null, or a retained column at a different granularity.
REDUNDANT = [
    "scheme_name",
    "payment",
    "extraction_type",
    "extraction_type_class",
    "quantity_group",
    "water_quality",
    "waterpoint_type",
    "source",
    "source_class",
    "management_group",
]

# Columns excluded from the published dataset. The date is replaced by year and month columns.
UNPUBLISHED = [KEY, "recorded_by", "scheme_name", "date_recorded"]


def analysis_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the merged table with sentinel zeros set to null and redundant columns dropped.

    Adds ``is_failed``, the population band ``pop_group`` and ``pump_age``. The report includes
    sentinel zero counts, plus each column's distinct count and missing percentage after cleaning.
    """
    points = WaterPoints(spark, data_dir, as_stored=True, spread=True)
    zeros_before = Observation()
    analysis_df = (
        drop_columns(points.merged(), REDUNDANT)
        .observe(zeros_before, *_zero_counts())
        .transform(nan_to_null)
        .transform(cleaning.fill_categorical, ["management"])
        .transform(cleaning.sentinel_to_null, ZERO_SENTINEL_COLUMNS)
        .withColumns({LABEL: lowercase(LABEL), "date_recorded": recorded_on()})
        .withColumns(
            {
                "is_failed": flag(LABEL, FAILED),
                "pop_group": cut("population", POPULATION_EDGES, POPULATION_BANDS),
                "pump_age": valid_age("date_recorded", "construction_year"),
            }
        )
    )
    with Output.of_job(spark, "analysis_table", output_dir).publish() as staging:
        written = staging.write("analysis_table", analysis_df)
        checks = {
            "zeros_after": lambda: written.select(_zero_counts()).first().asDict(),
            "columns": lambda: _collect_column_stats(written),
        }
        check_results = run_concurrently(spark, checks)
        staging.report(zeros_before=zeros_before.get, **check_results)
        if any(check_results["zeros_after"].values()):
            raise DataCheckError(
                f"placeholder zeros remain: {check_results['zeros_after']}"
            )
    return written


def publish_clean_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one null-free row per labelled water point, with the survey date as year and month.

    The report counts the unlabelled and duplicate rows dropped from the merged table.
    """
    points = WaterPoints(spark, data_dir)
    dataset = (
        join_labels(points.distinct_forms(), points.distinct_labels(), KEY)
        .transform(drop_unlabelled, LABEL)
        .transform(cleaning.date_parts, recorded_on())
        .transform(drop_columns, UNPUBLISHED)
        .transform(cleaning.clean_data)
    )
    merged = points.counted()
    row_counts = merged.agg(
        weighted_count(merged), weighted_count(merged, col(LABEL).isNull())
    )
    with Output.of_job(spark, "publish_clean_dataset", output_dir).publish() as staging:
        tasks = {
            "write": lambda: staging.write("clean_dataset", dataset),
            "count": row_counts.first,
        }
        written, (n_merged, n_unlabelled) = run_concurrently(spark, tasks).values()
        quality.require_complete(written)
        n_published = written.count()
        staging.report(
            n_merged=n_merged,
            n_unlabelled=n_unlabelled,
            n_duplicates=n_merged - n_unlabelled - n_published,
            n_published=n_published,
        )
    return written


def clean_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union training and test rows, filling missing strings with ``missing`` and numbers with 0."""
    points = WaterPoints(spark, data_dir)
    splits = {"train": points.merged(), "test": points.test_values}
    return union_tagged(
        {name: cleaning.clean_data(df) for name, df in splits.items()}, "dataset"
    )


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records on all non-key columns, keeping the lowest id and an occurrence count."""
    return cleaning.deduplicate(WaterPoints(spark, data_dir).values, KEY)


def date_parts_and_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's survey date, date parts and pump age under all three definitions."""
    records = WaterPoints(spark, data_dir).values
    with_date = records.select(
        KEY, recorded_on().alias("recorded_on"), "construction_year"
    )
    age_cols = {
        "age_in_2026": age_at_year("construction_year", 2026),
        "age_at_visit": age_at_event("recorded_on", "construction_year"),
        "valid_age": valid_age("recorded_on", "construction_year"),
    }
    return (
        cleaning.date_parts(with_date, "recorded_on")
        .withColumns(age_cols)
        .drop("construction_year")
    )


def merge_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each installer name variant to its canonical spelling."""
    return names.merge_name_variants(WaterPoints(spark, data_dir).values, "installer")


def _zero_counts() -> list[Column]:
    return [count_if(col(name) == 0).alias(name) for name in ZERO_SENTINEL_COLUMNS]


def _collect_column_stats(df: DataFrame) -> dict[str, dict]:
    pct_missing = percent("n_missing", col("n_present") + col("n_missing"), decimals=2)
    rows = (
        count_values(df, df.columns)
        .select("column_name", "n_distinct", pct_missing)
        .collect()
    )
    return {name: {"n_distinct": n, "pct_missing": pct} for name, n, pct in rows}
