"""Frequency weights, which let one stored row represent several identical rows.

If a DataFrame has a ``WEIGHT`` column, counting operators count each row that many times and return
exactly the same result as on the expanded rows. This allows duplicates to be collapsed before a
shuffle, and avoids row explosion when both sides of a join contain duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    grouping_id,
    lit,
    nanvl,
    try_divide,
    when,
)

from tapstand.functions import column, quoted
from tapstand.functions.columns import ColumnOrName
from tapstand.sources.scratch import checkpoint

WEIGHT = "_weight"


def data_columns(df: DataFrame) -> list[str]:
    """Return all column names except the weight column."""
    return [name for name in df.columns if name != WEIGHT]


def weight_sql(df: DataFrame) -> str:
    """Return the row weight as a SQL expression, defaulting to 1."""
    return WEIGHT if WEIGHT in df.columns else "1L"


def weight_column(df: DataFrame) -> Column:
    """Return the row weight as a Column, defaulting to 1."""
    return expr(weight_sql(df))


def select_weighted(df: DataFrame, *cols: ColumnOrName) -> DataFrame:
    """Select ``cols`` along with the row weight."""
    return df.select(*map(column, cols), weight_column(df).alias(WEIGHT))


def weighted_count(df: DataFrame, condition: Column | None = None) -> Column:
    """Build a weighted row count aggregate, optionally filtered by ``condition``."""
    weight = (
        weight_column(df) if condition is None else when(condition, weight_column(df))
    )
    return coalesce(F.sum(weight), lit(0))


def weighted_mean(df: DataFrame, value: Column) -> Column:
    """Build a weighted mean aggregate that ignores null and NaN values."""
    number = nanvl(value.cast("double"), lit(None))
    return try_divide(
        F.sum(number * weight_column(df)), weighted_count(df, number.isNotNull())
    )


def aggregate_weights(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Group by ``keys`` and sum the row weights."""
    return df.groupBy(*map(column, keys)).agg(F.sum(weight_column(df)).alias(WEIGHT))


def aggregate_weights_by_key_sets(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Compute ``aggregate_weights`` for several key sets in a single pass, using grouping sets."""
    grouping_sets = sorted({tuple(sorted(keys)) for keys in key_sets})
    key_cols = sorted({name for keys in key_sets for name in keys})
    counts = checkpoint(
        df.groupingSets(
            [quoted(keys) for keys in grouping_sets], *quoted(key_cols)
        ).agg(grouping_id().alias("_set"), F.sum(weight_column(df)).alias(WEIGHT))
    )

    def get_grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(key_cols)) if name not in keys
        )

    return [
        select_weighted(counts.filter(col("_set") == get_grouping_id(keys)), *keys)
        for keys in key_sets
    ]
