"""Reshape tables between wide and stacked (long) formats.

A *stacked* table has one weighted row per cell of the wide table: ``column_name``, ``value`` and
any passthrough columns. This allows any number of columns to share one scan and one shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    first,
    inline,
    lit,
    posexplode,
    raise_error,
    struct,
    when,
)

from tapstand.functions import column, finite, literal_array, quoted, text_array
from tapstand.operators.cleaning import cast_to_string
from tapstand.operators.weights import (
    weighted_count,
    select_weighted,
    aggregate_weights,
    weight_column,
)
from tapstand.sources.tables import create_small_df

MAX_PIVOT_COLUMNS = 1000


def stack_numeric_columns(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, replacing NaN and infinities with null."""
    return _resolve_column_names(_unpivot_as_double(df, cols, keep), cols)


def text_frequencies(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of any type as strings, aggregating identical rows map-side into weights."""
    return _resolve_column_names(
        aggregate_weights(_unpivot_as_text(df, cols, by), "_position", "_value", *by),
        cols,
    )


def numeric_frequencies(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like ``stack_numeric_columns``, aggregating identical rows map-side into weights."""
    return _resolve_column_names(
        aggregate_weights(_unpivot_as_double(df, cols, by), "_position", "_value", *by),
        cols,
    )


def exact_numeric_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``numeric_frequencies`` without merging distinct values that round to one double."""
    high_precision_cols = [
        name
        for name, data_type in df.dtypes
        if data_type.startswith(("bigint", "decimal"))
    ]
    value_structs = [
        struct(
            finite(name).alias("number"),
            (column(name) if name in high_precision_cols else lit(None))
            .cast("string")
            .alias("digits"),
        )
        for name in cols
    ]
    data_type = "array<struct<number: double, digits: string>>"
    stacked_df = _cells(df, array(*value_structs).cast(data_type), []).select(
        "*", "_value.*"
    )
    frequencies = aggregate_weights(
        stacked_df, "_position", F.col("number").alias("_value"), "digits"
    )
    return _resolve_column_names(frequencies.drop("digits"), cols)


def conditional_frequencies(
    df: DataFrame, cols: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per column and string value, with a row count for each named condition."""
    weights = {
        name: when(condition, weight_column(df)).otherwise(0)
        for name, condition in conditions.items()
    }
    stacked_df = _unpivot_as_text(df.withColumns(weights), cols, list(conditions))
    frequencies = stacked_df.groupBy("_position", "_value").agg(
        *[F.sum(name).alias(name) for name in conditions]
    )
    return _resolve_column_names(frequencies, cols)


def fill_null_frequencies(frequencies: DataFrame, fill_value: object) -> DataFrame:
    """Replace nulls in a frequency table with ``fill_value`` and merge the resulting duplicates."""
    is_null_or_fill = coalesce(F.col("value") == fill_value, lit(True))
    merged = aggregate_weights(
        frequencies.filter(is_null_or_fill), "column_name"
    ).withColumn("value", lit(fill_value))
    return frequencies.filter(~is_null_or_fill).unionByName(merged)


def pad_with_null_rows(stacked_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add a row of nulls per column, so columns with no rows still appear after grouping."""
    names_df = create_small_df(
        stacked_df.sparkSession, [(name,) for name in cols], "column_name string"
    )
    return stacked_df.unionByName(names_df, allowMissingColumns=True)


def count_matches(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Count the rows matching each named condition in a single aggregation.

    Returns one row per condition: its name in ``label_col``, match count ``n`` and total ``n_rows``.
    """
    counts = [
        struct(lit(name).alias(label_col), weighted_count(df, condition).alias("n"))
        for name, condition in conditions.items()
    ]
    wide_df = df.agg(
        array(*counts).alias("_counts"), weighted_count(df).alias("n_rows")
    )
    return wide_df.select(inline("_counts"), "n_rows")


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    columns: str,
    values: str,
    fill: float | None = 0,
    headings: Sequence | None = None,
) -> DataFrame:
    """Pivot a long table into one column per value of ``columns``, without aggregating.

    Missing cells get ``fill``, and duplicate rows for a cell fail the job. Pass ``headings`` to set
    the output columns; otherwise they are inferred from the data, up to ``MAX_PIVOT_COLUMNS``.
    """
    if headings is None:
        headings = distinct_values(df, columns, MAX_PIVOT_COLUMNS)
    duplicate_error = raise_error(
        lit(f"more than one row for a cell of {list(index)} by {columns}")
    )
    cells = df.groupBy(quoted([*index, columns])).agg(
        when(count("*") > 1, duplicate_error)
        .otherwise(first(column(values)))
        .alias("_cell")
    )
    pivot_exprs = [
        coalesce(F.max(when(column(columns) == heading, F.col("_cell"))), lit(fill))
        for heading in headings
    ]
    wide_df = cells.groupBy(quoted(index)).agg(count("*"), *pivot_exprs)
    return wide_df.toDF(*index, "_cells", *map(str, headings)).drop("_cells")


def distinct_values(df: DataFrame, col: str, max_values: int) -> list:
    """Collect a column's sorted distinct non-null values. Raise if there are over ``max_values``."""
    rows = (
        df.select(column(col).alias("value"))
        .dropna()
        .distinct()
        .limit(max_values + 1)
        .collect()
    )
    if len(rows) > max_values:
        raise ValueError(f"{col} has more than {max_values} distinct values")
    return sorted(row.value for row in rows)


def _unpivot_as_text(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    return _cells(cast_to_string(df, cols), text_array(cols), keep)


def _unpivot_as_double(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    return _cells(df, array(*map(finite, cols)).cast("array<double>"), keep)


def _cells(df: DataFrame, value_array: Column, keep: Sequence[str]) -> DataFrame:
    """Explode values keyed by column position, which is cheaper than a name to hash and group on."""
    return select_weighted(
        df, posexplode(value_array).alias("_position", "_value"), *keep
    )


def _resolve_column_names(stacked_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    named_df = stacked_df.withColumn(
        "_position", literal_array(cols)[F.col("_position")]
    )
    return named_df.withColumnsRenamed({"_position": "column_name", "_value": "value"})
