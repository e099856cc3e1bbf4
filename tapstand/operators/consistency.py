"""Find rows that are inconsistent with the rest of their group.

Each operator expects one row per key and scans its input more than once, so materialise it first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from tapstand.functions import column, distance_km, is_located, quoted
from tapstand.operators.joins import join_lookup
from tapstand.operators.ordering import top_rows
from tapstand.operators.quantiles import quantiles
from tapstand.operators.reshape import pivot_table, stack_numeric_columns
from tapstand.operators.selection import drop_null_keys
from tapstand.operators.weights import WEIGHT, aggregate_weights


def find_dependency_violations(
    df: DataFrame, key: str, dependencies: Mapping[str, str]
) -> DataFrame:
    """Return the values that violate a functional dependency, one row per key and column.

    ``dependencies`` maps a dependent string column to its determinant column. The ``expected``
    value is the most frequent among rows with the same ``determinant``, with ties broken by the
    smallest value. A null in either column is not a violation.
    """
    pair_structs = [
        struct(
            lit(dependent).alias("column_name"),
            column(determinant).alias("determinant"),
            column(dependent).alias("found"),
        )
        for dependent, determinant in dependencies.items()
    ]
    group_cols = ["column_name", "determinant"]
    observed_df = drop_null_keys(
        df.select(column(key), inline(array(*pair_structs))), [*group_cols, "found"]
    )
    modes = top_rows(
        aggregate_weights(observed_df, *group_cols, "found"),
        [desc(WEIGHT), "found"],
        1,
        by=group_cols,
    )
    return (
        join_lookup(
            observed_df,
            modes.select(*group_cols, col("found").alias("expected")),
            group_cols,
        )
        .filter(col("found") != col("expected"))
        .select(column(key), *group_cols, "found", "expected")
    )


def find_spatial_outliers(
    df: DataFrame,
    coord_cols: tuple[str, str],
    by: Sequence[str],
    max_km: float,
    min_count: int = 5,
) -> DataFrame:
    """Return rows over ``max_km`` from their group's centre, with the centre and ``distance_km``."""
    return with_distance_to_centre(df, coord_cols, by, min_count).filter(
        col("distance_km") > max_km
    )


def with_distance_to_centre(
    df: DataFrame, coord_cols: tuple[str, str], by: Sequence[str], min_count: int = 5
) -> DataFrame:
    """Add each row's group centre and its ``distance_km`` from that centre.

    The centre is the median longitude and latitude, which is robust to outliers. Rows without a
    group key or valid coordinates are dropped, as are groups with fewer than ``min_count`` rows left.
    """
    located_df = drop_null_keys(df, by).filter(is_located(coord_cols))
    coordinates = stack_numeric_columns(located_df, coord_cols, by)
    medians = quantiles(coordinates, "value", [*by, "column_name"], {"median": 0.5})
    supported_medians = medians.filter(col("n") >= min_count)
    centre_cols = ("centre_longitude", "centre_latitude")
    centres = pivot_table(
        supported_medians, by, "column_name", "median", headings=coord_cols
    ).toDF(*by, *centre_cols)
    distance = distance_km(coord_cols, centre_cols).alias("distance_km")
    return join_lookup(located_df, centres, by).select(
        *quoted(df.columns), *centre_cols, distance
    )
