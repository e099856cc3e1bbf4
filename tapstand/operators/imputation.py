"""Impute missing numeric values with the median of the most specific group that has data.

Groups are hierarchical, and ``levels`` lists their columns from coarse to fine. A row with a null
key belongs only to the groups above that level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, struct, when

from tapstand.functions import column, finite, quoted
from tapstand.operators.joins import join_lookup
from tapstand.operators.quantiles import quantiles
from tapstand.operators.reshape import numeric_frequencies, pivot_table


def fit_medians(
    df: DataFrame, cols: Sequence[str], levels: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact median of each column in every group, for ``fill_with_medians``.

    ``depth`` is the number of levels in the grouping key, or 0 for the whole table.
    """
    null_depths = [
        when(column(name).isNull(), depth) for depth, name in enumerate(levels)
    ]
    depths = sequence(lit(0), coalesce(*null_depths, lit(len(levels))))
    rollup_keys = {
        name: when(col("depth") > i, column(name)) for i, name in enumerate(levels)
    }
    values = (
        numeric_frequencies(df, cols, levels)
        .filter(col("value").isNotNull())
        .withColumn("depth", explode(depths))
        .withColumns(rollup_keys)
    )
    group_cols = ["depth", *levels]
    medians = quantiles(values, "value", [*group_cols, "column_name"], {"median": 0.5})
    return pivot_table(
        medians, group_cols, "column_name", "median", fill=None, headings=cols
    )


def fill_with_medians(
    df: DataFrame, medians: DataFrame, cols: Sequence[str], levels: Sequence[str] = ()
) -> DataFrame:
    """Cast ``cols`` to double and impute null, NaN and infinite values.

    ``medians`` is a materialised ``fit_medians`` result.
    """
    filled_df = df.withColumns({name: finite(name) for name in cols})
    fill_exprs = {name: coalesce(column(name), col("_median")[name]) for name in cols}
    median_structs = medians.withColumn("_median", struct(*quoted(cols)))
    for depth in range(len(levels), 0, -1):
        join_keys = levels[:depth]
        group_medians = median_structs.filter(col("depth") == depth).select(
            *quoted(join_keys), "_median"
        )
        filled_df = (
            join_lookup(filled_df, group_medians, join_keys, "left")
            .withColumns(fill_exprs)
            .drop("_median")
        )
    global_medians = median_structs.filter(col("depth") == 0).select("_median").scalar()
    return (
        filled_df.withColumn("_median", global_medians)
        .withColumns(fill_exprs)
        .select(quoted(df.columns))
    )
