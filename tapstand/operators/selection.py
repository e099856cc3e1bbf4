"""Select columns and filter rows."""

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnan, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from tapstand.functions import column, quote, quoted
from tapstand.operators.weights import WEIGHT

Kind = Literal["numeric", "floating", "categorical"]

_SPARK_TYPES_BY_KIND = {
    "numeric": NumericType,
    "floating": (FloatType, DoubleType),
    "categorical": (StringType, BooleanType),
}


def columns_of_kind(
    df: DataFrame, kind: Kind, exclude: Iterable[str] = ()
) -> list[str]:
    """Return the names of columns of the given kind. Strings and booleans are categorical."""
    excluded_cols = {WEIGHT, *exclude}
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _SPARK_TYPES_BY_KIND[kind])
        and field.name not in excluded_cols
    ]


def existing_columns(df: DataFrame, cols: Iterable[str]) -> list[str]:
    """Return the names in ``cols`` that exist in the DataFrame, in the order given."""
    return [name for name in cols if name in df.columns]


def require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of ``cols`` is missing from the DataFrame."""
    missing_cols = [name for name in cols if name not in df.columns]
    if missing_cols:
        raise ValueError(f"the table lacks the columns {missing_cols}")


def select_existing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Select the listed columns and the weight column, skipping any that do not exist."""
    return df.select(quoted(existing_columns(df, [*cols, WEIGHT])))


def select_by_type(df: DataFrame, kind: Kind, exclude: Iterable[str] = ()) -> DataFrame:
    """Select the columns of the given kind."""
    return select_existing(df, columns_of_kind(df, kind, exclude))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns, raising on unknown names so that a typo cannot silently retain a column."""
    require_columns(df, cols)
    return df.drop(*cols)


def split_features(df: DataFrame, target: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Split features from labels. Both keep the join key, since row order is not guaranteed."""
    return drop_columns(df, [target]), df.select(quoted([key, target]))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    float_cols = columns_of_kind(df, "floating")
    return df.withColumns(
        {name: when(~isnan(column(name)), column(name)) for name in float_cols}
    )


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Filter rows after converting NaN to null, since Spark orders NaN above all numbers."""
    return nan_to_null(df).filter(condition)


def drop_missing(
    df: DataFrame, cols: Sequence[str], zero_is_missing: bool = True
) -> DataFrame:
    """Drop rows where any of ``cols`` is null, NaN or, if ``zero_is_missing``, numeric zero."""
    non_null_df = df.dropna(subset=quoted(cols)) if cols else df
    numeric_cols = columns_of_kind(df, "numeric") if zero_is_missing else []
    predicates = [f"{quote(name)} != 0" for name in cols if name in numeric_cols]
    return non_null_df.filter(" AND ".join(predicates)) if predicates else non_null_df


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any of the grouping ``keys`` is null or NaN."""
    return drop_missing(df, keys, zero_is_missing=False)


def drop_unlabelled(df: DataFrame, target: str) -> DataFrame:
    """Drop rows without a label."""
    return drop_null_keys(df, [target])


def compute_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column via a generator so predicate pushdown cannot re-evaluate it."""
    return df.withColumn(name, explode(array(expression)))
