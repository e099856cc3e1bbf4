"""Profile a table's columns using a number of scans that is independent of the column count."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    struct,
    when,
)

from tapstand.operators.joins import union_tagged
from tapstand.operators.ordering import number_rows
from tapstand.operators.quality import missing_counts
from tapstand.operators.quantiles import summarize_frequencies
from tapstand.operators.reshape import (
    exact_numeric_frequencies,
    numeric_frequencies,
    text_frequencies,
    pad_with_null_rows,
)
from tapstand.operators.selection import columns_of_kind
from tapstand.operators.weights import WEIGHT, weighted_count, data_columns
from tapstand.session import run_concurrently
from tapstand.sources.scratch import scratch_table
from tapstand.sources.tables import create_small_df

NUMBER_STATISTICS = ["mean", "std", "min_value", "q1", "median", "q3", "max_value"]
TEXT_STATISTICS = ["n_distinct", "top_value", "top_count"]

_COMPARED_STATISTICS = {
    "missing": "n_missing",
    "distinct": "n_distinct",
    "mean": "mean",
    "std": "std",
    "median": "median",
    "max": "max_value",
}


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(
        weighted_count(df).alias("n_rows"),
        lit(len(data_columns(df))).alias("n_columns"),
    )


def column_info(df: DataFrame, missing_flags: DataFrame | None = None) -> DataFrame:
    """Return each column's 1-based position, name, data type and non-missing count.

    If ``missing_flags`` (from ``pack_missing_flags``) is given, it is scanned instead of ``df``.
    """
    return (
        missing_counts(df if missing_flags is None else missing_flags)
        .join(broadcast(column_types(df)), "column_name")
        .selectExpr(
            "column_no", "column_name", "data_type", "n_rows - n_missing AS n_present"
        )
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based position and data type. Reads only the schema."""
    types = dict(df.dtypes)
    rows = [
        (name, position, types[name])
        for position, name in enumerate(data_columns(df), start=1)
    ]
    return create_small_df(
        df.sparkSession, rows, "column_name string, column_no int, data_type string"
    )


def dtype_counts(df: DataFrame) -> DataFrame:
    """Count the columns of each data type."""
    return (
        column_types(df)
        .groupBy("data_type")
        .agg(count("*").cast("int").alias("n_columns"))
    )


def cardinality(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """The exact number of distinct values per column, without null and NaN, largest first."""
    cols = data_columns(df) if cols is None else cols
    counts = count_values(df, cols).select("column_name", "n_distinct")
    return number_rows(counts, [desc("n_distinct"), "column_name"])


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample std, min, max and exact quartiles of finite values per column."""
    cols = columns_of_kind(df, "numeric") if cols is None else cols
    frequencies = scratch_table(numeric_frequencies(df, cols))
    summary = summarize_frequencies(frequencies, "value", ["column_name"])
    return (
        pad_with_null_rows(summary, cols)
        .groupBy("column_name")
        .agg(
            coalesce(F.max("n"), lit(0)).alias("n_present"),
            *[F.max(name).alias(name) for name in NUMBER_STATISTICS],
        )
    )


def describe_categorical(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Compute count, distinct count and mode per column. Ties resolve to the smallest value."""
    cols = columns_of_kind(df, "categorical") if cols is None else cols
    return count_texts(df, cols).select("column_name", "n_present", *TEXT_STATISTICS)


def describe_all(df: DataFrame, key: str | None = None) -> DataFrame:
    """Profile every column except ``key``. Statistics that do not apply to its type are null."""
    profiled_df = df.drop(key) if key else df
    numeric_cols, other_cols = _split_numeric_columns(profiled_df)
    numeric_freqs = scratch_table(numeric_frequencies(profiled_df, numeric_cols))
    return describe_counted(
        profiled_df, numeric_freqs, count_texts(profiled_df, other_cols)
    )


def describe_counted(
    df: DataFrame,
    numbers: DataFrame,
    text_counts: DataFrame,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Compute ``describe_all`` from materialized ``numeric_frequencies`` and ``count_texts``.

    ``text_counts`` covers the non-numeric columns. Only the schema of ``df`` is read. Pass a
    per-column ``summary`` of ``numbers``, including missing counts, to avoid recomputing quantiles.
    """
    if summary is None:
        summary = summarize_frequencies(
            numbers, "value", ["column_name"], count_gaps=True
        )
    numeric_stats = summary.withColumnRenamed("n", "n_present")
    stats = text_counts.unionByName(numeric_stats, allowMissingColumns=True)
    return (
        column_types(df)
        .join(broadcast(stats), "column_name", "left")
        .fillna(0, ["n_present", "n_missing"])
        .select(
            "column_name",
            "column_no",
            "data_type",
            "n_present",
            "n_missing",
            *NUMBER_STATISTICS,
            *TEXT_STATISTICS,
        )
    )


def count_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``n_present``, ``n_missing`` and exact ``n_distinct`` for columns of any type."""
    frequencies = text_frequencies(df, cols)
    distinct_count = count("value").alias("n_distinct")
    return _group_by_column(frequencies, cols).agg(
        *_completeness_aggregates(frequencies), distinct_count
    )


def count_texts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``count_values`` plus each column's mode (``top_value``) and its ``top_count``."""
    return count_frequencies(text_frequencies(df, cols), cols)


def count_frequencies(frequencies: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``count_texts`` from a frequency table with one weighted row per column and value."""
    sort_key = struct((-col(WEIGHT)).alias("rarity"), "value")
    mode = F.min(when(col("value").isNotNull(), sort_key))
    return _group_by_column(frequencies, cols).agg(
        *_completeness_aggregates(frequencies),
        count("value").alias("n_distinct"),
        mode["value"].alias("top_value"),
        (-mode["rarity"]).alias("top_count"),
    )


def compare_profiles(df: DataFrame, after: DataFrame) -> DataFrame:
    """Each column's gaps, distinct values, mean, deviation, median and maximum, side by side."""
    stages = {"before": df, "after": after}
    frequencies = {
        stage: materialize_frequencies(table) for stage, table in stages.items()
    }
    return compare_frequencies(
        numbers=union_tagged(
            {stage: numbers for stage, (numbers, _) in frequencies.items()}, "stage"
        ),
        texts=union_tagged(
            {stage: texts for stage, (_, texts) in frequencies.items()}, "stage"
        ),
        before=data_columns(df),
        after=data_columns(after),
    )


def compare_frequencies(
    numbers: DataFrame, texts: DataFrame, before: Sequence[str], after: Sequence[str]
) -> DataFrame:
    """Compute ``compare_profiles`` from frequencies whose ``stage`` is ``before`` or ``after``.

    ``before`` and ``after`` list each stage's columns. A column absent from a stage has null
    statistics for that stage.
    """
    keys = ["stage", "column_name"]
    stage_columns = [("before", name) for name in before] + [
        ("after", name) for name in after
    ]
    stats = create_small_df(
        numbers.sparkSession, stage_columns, "stage string, column_name string"
    )
    stats = stats.withColumns({"n_missing": lit(0), "n_distinct": lit(0)})
    summary = summarize_frequencies(numbers, "value", keys, count_gaps=True)
    text_counts = texts.groupBy(keys).agg(
        weighted_count(texts, col("value").isNull()).alias("n_missing"),
        count("value").alias("n_distinct"),
    )
    for partial_stats in (
        summary.withColumnRenamed("n_values", "n_distinct"),
        text_counts,
    ):
        stats = stats.unionByName(partial_stats, allowMissingColumns=True)
    pivot_exprs = [
        expr(f"max(if(stage = '{stage}', {source_col}, NULL)) AS {name}_{stage}")
        for name, source_col in _COMPARED_STATISTICS.items()
        for stage in ("before", "after")
    ]
    return stats.groupBy("column_name").agg(*pivot_exprs)


def materialize_frequencies(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the numeric and non-numeric frequency tables, including missing values."""
    numeric_cols, other_cols = _split_numeric_columns(df)
    jobs = {
        "numbers": partial(scratch_table, exact_numeric_frequencies(df, numeric_cols)),
        "texts": partial(scratch_table, text_frequencies(df, other_cols)),
    }
    materialized = run_concurrently(df.sparkSession, jobs)
    return materialized["numbers"], materialized["texts"]


def _split_numeric_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    numeric_cols = columns_of_kind(df, "numeric")
    return numeric_cols, [name for name in data_columns(df) if name not in numeric_cols]


def _group_by_column(frequencies: DataFrame, cols: Sequence[str]) -> GroupedData:
    return pad_with_null_rows(frequencies, cols).groupBy("column_name")


def _completeness_aggregates(frequencies: DataFrame) -> list[Column]:
    is_present = col("value").isNotNull()
    return [
        weighted_count(frequencies, is_present).alias("n_present"),
        weighted_count(frequencies, ~is_present).alias("n_missing"),
    ]
