"""Approximate profiling with mergeable sketches: a single scan that shuffles kilobytes per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    posexplode,
)

from tapstand.functions import column, finite, literal_array, quote
from tapstand.operators.quality import missing_predicates
from tapstand.operators.quantiles import QUARTILES
from tapstand.operators.weights import WEIGHT, weight_sql


def distinct_sketches(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), precision: int = 14
) -> DataFrame:
    """Compute a HyperLogLog ``sketch`` and the exact ``n_present`` per group and column.

    The standard error is about ``1.04 / sqrt(2 ** precision)``, which is 0.8% by default.
    """
    # Hash the values, since the sketch rejects doubles and booleans and ignores empty strings.
    agg_exprs = [
        f"struct(coalesce(sum(if({is_missing}, 0L, {weight_sql(df)})), 0) AS n_present, "
        f"hll_sketch_agg(if({is_missing}, NULL, xxhash64({quote(name)})), {precision}) AS sketch)"
        for name, is_missing in missing_predicates(df, cols).items()
    ]
    return _aggregate_columns(df, cols, agg_exprs, by)


def estimate_distinct(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge ``distinct_sketches`` and estimate the union's distinct count per group and column."""
    return sketches.groupBy(*map(column, by), "column_name").agg(
        F.sum("n_present").alias("n_present"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
    )


def approx_quartiles(
    df: DataFrame, cols: Sequence[str], accuracy: int = 2000
) -> DataFrame:
    """Profile finite values: exact count and range, and quartiles within ``n / accuracy`` ranks."""
    _require_unweighted(df)
    probabilities = ", ".join(f"{p}D" for p in QUARTILES.values())
    agg_exprs = [
        f"struct(count({c}) AS n, min({c}) AS min_value, max({c}) AS max_value, "
        f"percentile_approx({c}, array({probabilities}), {accuracy}) AS quartiles)"
        for c in map(quote, cols)
    ]
    finite_df = df.select([finite(name).alias(name) for name in cols])
    quartiles = [get("quartiles", i).alias(name) for i, name in enumerate(QUARTILES)]
    summary = _aggregate_columns(finite_df, cols, agg_exprs)
    return summary.select("column_name", "n", "min_value", *quartiles, "max_value")


def frequent_values(
    df: DataFrame,
    cols: Sequence[str],
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return values that occur in at least ``min_share`` of a column's non-null rows, with counts.

    There are no false negatives, and no false positives below ``min_share - tolerance``. The error
    in ``approx_n`` is less than ``tolerance * n_present``.
    """
    _require_unweighted(df)
    threshold = min_share - tolerance / 2
    # A frequent-items sketch tracking m values has an error of at most 3.5 / m of the row count.
    max_items_tracked = round(3.5 / (tolerance / 2))
    k = int(1 / (min_share - tolerance)) + 1
    agg_exprs = [
        f"struct(count({c}) AS n_present, approx_top_k(CAST({c} AS STRING), {k}, {max_items_tracked}) "
        f"FILTER (WHERE {c} IS NOT NULL) AS top)"
        for c in map(quote, cols)
    ]
    return (
        _aggregate_columns(df, cols, agg_exprs)
        .select("column_name", inline("top").alias("value", "approx_n"), "n_present")
        .filter(col("approx_n") >= col("n_present") * threshold)
    )


def _aggregate_columns(
    df: DataFrame, cols: Sequence[str], agg_exprs: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute one SQL struct of aggregates per column and unpivot to a row per group and column."""
    keys = [column(name) for name in by]
    wide_df = df.groupBy(*keys).agg(
        expr(f"array({', '.join(agg_exprs)})").alias("_columns")
    )
    long_df = wide_df.select(
        *keys, posexplode("_columns").alias("_position", "_result")
    )
    name = literal_array(cols)[col("_position")].alias("column_name")
    return long_df.select(*keys, name, "_result.*")


def _require_unweighted(df: DataFrame) -> None:
    if WEIGHT in df.columns:
        raise ValueError(
            "this sketch cannot honour row weights; use the exact operator"
        )
