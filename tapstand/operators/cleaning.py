"""Fill missing values, replace sentinels with null, extract date parts and deduplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, month, nullif

from tapstand.functions import column, quote, quoted, year_of
from tapstand.functions.columns import ColumnOrName
from tapstand.operators.selection import columns_of_kind, nan_to_null, require_columns
from tapstand.operators.weights import weighted_count, data_columns

NULL_TOKEN = "nan"


def cast_to_string(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast columns to string. Booleans become ``True`` or ``False``; null and NaN become null."""
    require_columns(df, cols)
    dtypes = dict(df.dtypes)
    cast_exprs = {}
    for name in cols:
        source = quote(name)
        if dtypes[name] == "boolean":
            cast_exprs[name] = (
                f"CASE {source} WHEN true THEN 'True' WHEN false THEN 'False' END"
            )
        elif dtypes[name] in ("float", "double"):
            # 0.0 and -0.0 are equal, so they must cast to the same string.
            unsigned_zero = f"if({source} = 0, abs({source}), {source})"
            cast_exprs[name] = (
                f"if(isnan({source}), NULL, CAST({unsigned_zero} AS STRING))"
            )
        elif dtypes[name] != "string":
            cast_exprs[name] = f"CAST({source} AS STRING)"
    return df.withColumns({name: F.expr(expr) for name, expr in cast_exprs.items()})


def fill_categorical(
    df: DataFrame, cols: Sequence[str], token: str = "unknown"
) -> DataFrame:
    """Fill missing values with ``token``, casting to string first so boolean columns can hold it."""
    return cast_to_string(df, cols).fillna(token, quoted(cols))


def stringify(
    df: DataFrame, cols: Sequence[str], null_token: str = NULL_TOKEN
) -> DataFrame:
    """Convert columns to non-null strings, ready for encoding."""
    return fill_categorical(df, cols, null_token)


def fill_numeric(df: DataFrame, cols: Sequence[str], value: float = 0) -> DataFrame:
    """Replace null and NaN with a number, keeping each column's type."""
    return df.fillna(value, quoted(cols))


def clean_data(df: DataFrame) -> DataFrame:
    """Fill missing values with ``missing`` in categorical columns and 0 in numeric columns."""
    filled_df = fill_categorical(df, columns_of_kind(df, "categorical"), "missing")
    return fill_numeric(filled_df, columns_of_kind(df, "numeric"))


def sentinel_to_null(
    df: DataFrame, cols: Sequence[str], sentinel: object = 0
) -> DataFrame:
    """Replace a sentinel value with null so that it does not distort means and ranges."""
    return df.withColumns({name: nullif(column(name), lit(sentinel)) for name in cols})


def date_parts(df: DataFrame, day: ColumnOrName, suffix: str = "recorded") -> DataFrame:
    """Add the year and month of a date as ``year_<suffix>`` and ``month_<suffix>``."""
    return df.withColumns(
        {f"year_{suffix}": year_of(day), f"month_{suffix}": month(column(day))}
    )


def deduplicate(
    df: DataFrame, key: str, subset: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on ``subset``, keeping the lowest-key row and counting copies in ``n_copies``.

    ``subset`` defaults to all columns except the key. NaN counts as null, and nulls compare equal.
    """
    non_key_cols = [name for name in data_columns(df) if name != key]
    dedup_cols = non_key_cols if subset is None else list(subset)
    key_aggs = [] if key in dedup_cols else [F.min(column(key)).alias(key)]
    value_aggs = [
        min_by(column(name), column(key)).alias(name)
        for name in non_key_cols
        if name not in dedup_cols
    ]
    return (
        nan_to_null(df)
        .groupBy(quoted(dedup_cols))
        .agg(*key_aggs, *value_aggs, weighted_count(df).alias("n_copies"))
        .select(*quoted(data_columns(df)), "n_copies")
    )
