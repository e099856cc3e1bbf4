"""Data profiling jobs: table-level and column-level summary statistics."""

from collections import Counter
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from tapstand.functions import lowercase
from tapstand.operators import ordering, profiling, quality, sketches
from tapstand.operators.distributions import box_stats_of_frequencies, histogram_stacked
from tapstand.operators.joins import union_tagged
from tapstand.operators.quantiles import summarize_frequencies
from tapstand.operators.reshape import numeric_frequencies, text_frequencies
from tapstand.operators.segments import crosstab_stacked, value_counts
from tapstand.operators.selection import columns_of_kind, existing_columns, nan_to_null
from tapstand.operators.weights import (
    WEIGHT,
    weighted_count,
    data_columns,
    select_weighted,
    aggregate_weights,
)
from tapstand.plans.audits import ID_BUCKET_SIZE, OFTEN_ZERO
from tapstand.plans.charts import CHARTED_MEASURES
from tapstand.plans.inputs import STATUS, WaterPoints
from tapstand.plans.outcomes import CHARTED_CATEGORIES
from tapstand.schema import (
    CLASSES,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
    STATUSES,
    VALUES_SCHEMA,
)
from tapstand.session import run_concurrently
from tapstand.sources.outputs import Output
from tapstand.sources.scratch import checkpoint, scratch_table

FREE_TEXT = ["funder", "installer", "wpt_name", "subvillage", "scheme_name"]

# Subsets of a numeric column that are summarized in addition to the three status classes.
_WHOLE, _ZEROS = "whole", "zeros"


def dataset_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column of the labelled forms and publish the data for the standard charts.

    Forms and labels are joined once. Charted columns are aggregated into value frequencies per
    status, which are reused for both the ``profile`` and the charts. Columns missing from the input
    are skipped.
    """
    points = WaterPoints(spark, data_dir, as_stored=True)
    output = Output.of_job(spark, "dataset_profile", output_dir)
    with points.joined_once(
        points.counted("left")
    ) as merged, output.publish() as draft:
        joined = merged.drop(KEY)
        numeric_cols = columns_of_kind(joined, "numeric")
        charted_cols = existing_columns(joined, [*CHARTED_CATEGORIES, LABEL])
        other_cols = [
            name
            for name in data_columns(joined)
            if name not in numeric_cols + charted_cols
        ]
        with_status = joined.withColumn(STATUS, lowercase(LABEL))
        missing_matrix = quality.missing_matrix(merged, KEY, ID_BUCKET_SIZE)
        scans = {
            "numbers": partial(
                scratch_table, numeric_frequencies(with_status, numeric_cols, [STATUS])
            ),
            "texts": partial(
                checkpoint, text_frequencies(with_status, charted_cols, [STATUS])
            ),
            "other_counts": partial(
                checkpoint, profiling.count_texts(joined, other_cols)
            ),
            "gaps": partial(draft.write, "missing_matrix", missing_matrix),
            "test_shape": profiling.shape(points.test_values.drop(KEY)).first,
        }
        results = run_concurrently(spark, scans)
        numeric_freqs = results["numbers"]
        text_freqs = results["texts"]
        charted_counts = profiling.count_frequencies(
            aggregate_weights(text_freqs, "column_name", "value"), charted_cols
        )
        text_counts = charted_counts.unionByName(results["other_counts"])
        summary = _summarize_subsets(numeric_freqs)
        overall_summary = summary.filter(col(STATUS) == _WHOLE)
        builders = {
            "profile": partial(
                profiling.describe_counted,
                joined,
                numeric_freqs,
                text_counts,
                overall_summary,
            ),
            **_chart_builders(numeric_freqs, text_freqs, summary),
        }
        profile = draft.build_all(builders)["profile"]

        with_row_count = profile.withColumn(
            "n_rows", col("n_present") + col("n_missing")
        )
        draft.write("missing_counts", quality.rank_missing(with_row_count))
        column_stats = with_row_count.collect()
        draft.report(
            joined={"n_rows": column_stats[0].n_rows, "n_columns": len(column_stats)},
            test=results["test_shape"].asDict(),
            columns_per_type=Counter(row.data_type for row in column_stats),
        )
    return profile


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the shape, column types and missing cells of each input and the merged table."""
    points = WaterPoints(spark, data_dir, as_stored=True)
    inputs = {
        "train_values": points.values,
        "train_labels": points.labels,
        "test_values": points.test_values,
    }
    overviews = {name: _summarize_table(table, table) for name, table in inputs.items()}
    overviews["merged"] = _summarize_table(
        points.counted().drop(WEIGHT), points.gaps("inner")
    )
    return union_tagged(overviews, "table_name")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the merged table, ordered by id."""
    return nan_to_null(ordering.preview(WaterPoints(spark, data_dir).counted(), KEY))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, type and non-missing count of each column in the merged table."""
    points = WaterPoints(spark, data_dir, as_stored=True)
    return profiling.column_info(points.counted(), points.gaps("inner"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, stddev, range and exact quartiles per numeric feature in the merged table."""
    return profiling.describe_numeric(
        WaterPoints(spark, data_dir).counted(), NUMERIC_FEATURES
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct count and mode of each categorical column in the merged table."""
    return profiling.describe_categorical(WaterPoints(spark, data_dir).counted())


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the test forms for comparison with the training forms' ``dataset_profile``."""
    return profiling.describe_all(WaterPoints(spark, data_dir).test_values, KEY)


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact number of distinct values in each column of the merged table, largest first."""
    return profiling.cardinality(WaterPoints(spark, data_dir).counted())


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per column in the training forms, the test forms and both."""
    points = WaterPoints(spark, data_dir)
    tables = {"train": points.values, "test": points.test_values}
    table_sketches = {
        name: sketches.distinct_sketches(table, VALUES_SCHEMA.names)
        for name, table in tables.items()
    }
    dataset_tags = explode(array("dataset", lit("both")))
    tagged_sketches = union_tagged(table_sketches, "dataset").withColumn(
        "dataset", dataset_tags
    )
    return sketches.estimate_distinct(tagged_sketches, by=["dataset"])


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric feature in one scan, within 0.05% rank error."""
    return sketches.approx_quartiles(
        WaterPoints(spark, data_dir).values, NUMERIC_FEATURES
    )


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values, often placeholders, with a frequency of at least 0.5% in a free-text column."""
    return sketches.frequent_values(WaterPoints(spark, data_dir).values, FREE_TEXT)


def _summarize_subsets(numbers: DataFrame) -> DataFrame:
    """Summarize numeric frequencies for both the profile and the charts in shared passes.

    ``status`` identifies the subset that each row describes: all values, zeros or, for a charted
    measure, the non-zero values of one class. The result has at most five rows per column.
    """
    value, status = col("value"), col(STATUS)
    has_box_plot = col("column_name").isin(CHARTED_MEASURES) & status.isin(STATUSES)
    subset_tag = when(value == 0, _ZEROS).when(has_box_plot & value.isNotNull(), status)
    subsets = numbers.withColumn(STATUS, explode(array(lit(_WHOLE), subset_tag)))
    subsets = subsets.filter(status.isNotNull())
    keys = ["column_name", STATUS]
    return checkpoint(summarize_frequencies(subsets, "value", keys, count_gaps=True))


def _chart_builders(
    numbers: DataFrame, texts: DataFrame, summary: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    def filter_by_column_name(frequencies: DataFrame, cols: list[str]) -> DataFrame:
        return frequencies.filter(col("column_name").isin(cols))

    labels = select_weighted(
        filter_by_column_name(texts, [LABEL]), col("value").alias(LABEL)
    )
    subset_counts = filter_by_column_name(summary, OFTEN_ZERO).withColumnRenamed(
        "n", WEIGHT
    )
    zero_count = weighted_count(subset_counts, col(STATUS) == _ZEROS).alias("n_zero")
    measures = filter_by_column_name(numbers, CHARTED_MEASURES).filter("value != 0")
    class_freqs, class_summary = (
        df.filter(col(STATUS).isin(STATUSES)) for df in (measures, summary)
    )
    box_keys = ["column_name", STATUS]
    categories = filter_by_column_name(texts, CHARTED_CATEGORIES)
    return {
        "class_balance": lambda: value_counts(labels, LABEL),
        "zero_counts": lambda: subset_counts.groupBy("column_name").agg(zero_count),
        "histograms": lambda: histogram_stacked(measures),
        "box_stats": lambda: box_stats_of_frequencies(
            class_freqs, box_keys, summary=class_summary
        ),
        "status_by_category": lambda: crosstab_stacked(
            categories, STATUS, CLASSES, "functional"
        ),
    }


def _summarize_table(table: DataFrame, gaps: DataFrame) -> DataFrame:
    type_counts = Counter(dtype for _, dtype in table.dtypes)
    return quality.missing_totals(gaps).selectExpr(
        "n_rows",
        f"{len(table.columns)} AS n_columns",
        *[
            f"{type_counts[dtype]} AS n_{dtype}"
            for dtype in ("bigint", "double", "string", "boolean")
        ],
        "n_columns_with_missing",
        "n_missing_cells",
    )
