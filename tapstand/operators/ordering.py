"""Sorting, top-N, row numbering, lag and running total operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    row_number,
    spark_partition_id,
    struct,
)

from tapstand.functions import column, quoted
from tapstand.functions.columns import ColumnOrName
from tapstand.operators.weights import WEIGHT, weight_column
from tapstand.sources.scratch import broadcast_if_small, checkpoint, is_single_partition

Order = Sequence[ColumnOrName]

# Up to this many rows per group, Spark pushes a ranking window's limit down below the shuffle.
_WINDOW_LIMIT_PUSHDOWN = 1000


def sort_rows(
    df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True
) -> DataFrame:
    """Sort rows, placing null and NaN last in either direction."""
    directions = [ascending] * len(by) if isinstance(ascending, bool) else ascending
    dtypes = dict(df.dtypes)
    order = []
    for name, is_ascending in zip(by, directions, strict=True):
        key = column(name)
        if dtypes[name] in ("float", "double"):
            key = nanvl(key, lit(None))
        order.append(key.asc_nulls_last() if is_ascending else key.desc_nulls_last())
    # Break ties by source partition ID so that rows with equal keys can be split across tasks.
    return df.orderBy(*order, spark_partition_id())


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in key order, repeating weighted rows by their weight.

    The keys are collected first and then pushed down as a filter, so the other columns of a large
    table or join are neither fully scanned nor shuffled.
    """
    order = column(key).asc_nulls_last()
    first_keys = [row[0] for row in df.select(column(key)).orderBy(order).take(n)]
    filtered = df if None in first_keys else df.filter(column(key).isin(first_keys))
    copies = array_repeat(lit(0), least(weight_column(df), lit(n)).cast("int"))
    exploded = filtered.orderBy(order).limit(n).withColumn(WEIGHT, explode(copies))
    return exploded.drop(WEIGHT).orderBy(order).limit(n)


def number_rows(
    df: DataFrame, order: Order, by: Sequence[str] = (), name: str = "place"
) -> DataFrame:
    """Number each group's rows from 1, processing each group in a single task.

    Use only for groups of bounded size, such as one row per column. Use ``rank_rows`` otherwise.
    """
    window = Window.partitionBy(*quoted(by)).orderBy(*map(column, order))
    return df.withColumn(name, row_number().over(window))


def top_rows(
    df: DataFrame, order: Order, n: int, by: Sequence[str] = (), name: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1. No task receives an entire group."""
    if n >= _WINDOW_LIMIT_PUSHDOWN:
        top_n = rank_rows(df, order, by, name).filter(F.col(name) <= n)
        return top_n.withColumn(name, F.col(name).cast("int"))
    if not by:
        return number_rows(df.orderBy(*map(column, order)).limit(n), order, name=name)
    return number_rows(df, order, by, name).filter(F.col(name) <= n)


def one_per_key(df: DataFrame, key: str, order: Order = ()) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``.

    Without ``order``, rows that share a key must be identical. Each partition is deduplicated
    before the shuffle, so a hot key shuffles only one row per partition.
    """
    return top_rows(df, order or [key], 1, [key], "_place").drop("_place")


def rank_rows(
    df: DataFrame, order: Order, by: Sequence[str] = (), name: str = "place"
) -> DataFrame:
    """Number each group's rows from 1, for groups of any size. ``order`` must have no ties.

    The table is sorted into range partitions and checkpointed. A row's number is its position in
    its partition plus its group's row count in earlier partitions, so only counts are gathered in
    a single task.
    """
    ranked = _rank_sorted(_sort_into_partitions(df, order, by), by, name)
    return ranked.select(*quoted(df.columns), F.col(name).cast("long"))


def with_place(df: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add a 32-bit ``place`` like ``rank_rows``, optimized for reports, which are usually small."""
    input_df = checkpoint(df)
    if is_single_partition(input_df):
        sorted_df = _with_position(
            input_df.sortWithinPartitions(*quoted(by), *map(column, order))
        )
    else:
        sorted_df = _sort_into_partitions(input_df, order, by)
    ranked = _rank_sorted(sorted_df, by, "place")
    return ranked.select(*quoted(df.columns), F.col("place").cast("int"))


def with_previous(
    df: DataFrame, col: str, order: Order, by: Sequence[str], name: str = "previous"
) -> DataFrame:
    """Add the value of ``col`` from the previous row in the group, or null for the first row.

    Like ``lag``, but a group can span tasks. ``order`` must have no ties within a group.
    """
    numbered = rank_rows(df, [*by, *order], name="_turn").withColumn(
        "_group", group_key(by)
    )
    lagged = numbered.select(
        "_group", expr("_turn + 1 AS _turn"), column(col).alias(name)
    )
    return numbered.join(lagged, ["_group", "_turn"], "left").select(
        quoted([*df.columns, name])
    )


def running_totals(
    df: DataFrame, order: Order, by: Sequence[str] = (), **sum_cols: ColumnOrName
) -> DataFrame:
    """Add cumulative sums per group, including the current row. ``order`` must have no ties.

    Sums are computed within range partitions, then offset by the totals of preceding partitions.
    """
    sorted_df = _sort_into_partitions(df, order, by).withColumn("_group", group_key(by))
    sorted_df = sorted_df.withColumns(
        {name: column(source) for name, source in sum_cols.items()}
    )
    prior_partitions = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sorted_df.groupBy("_group", "_slice").agg(
        *[
            F.sum(F.sum(name)).over(prior_partitions).alias(f"_carried_{name}")
            for name in sum_cols
        ]
    )
    partition_window = Window.partitionBy("_group", "_slice").orderBy("_row")
    totals = {
        name: F.sum(name).over(partition_window) + coalesce(f"_carried_{name}", lit(0))
        for name in sum_cols
    }
    joined = sorted_df.join(broadcast_if_small(offsets), ["_group", "_slice"])
    return joined.withColumns(totals).select(*quoted(df.columns), *sum_cols)


def group_key(by: Sequence[str]) -> Column:
    """Combine zero or more grouping columns into a single null-safe join key."""
    return struct(*quoted(by)) if by else struct(lit(0))


def _sort_into_partitions(df: DataFrame, order: Order, by: Sequence[str]) -> DataFrame:
    """Sort and checkpoint, adding the partition ID ``_slice`` and an increasing ID ``_row``."""
    return checkpoint(_with_position(df.orderBy(*quoted(by), *map(column, order))))


def _with_position(df: DataFrame) -> DataFrame:
    position_cols = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    return df.withColumns(position_cols)


def _rank_sorted(sorted_df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    if not is_single_partition(sorted_df):
        return _rank_across_partitions(
            sorted_df.withColumn("_group", group_key(by)), name
        )
    if by:
        return number_rows(sorted_df, ["_row"], by, name)
    return sorted_df.withColumn(name, F.col("_row") + 1)


def _rank_across_partitions(sorted_df: DataFrame, name: str) -> DataFrame:
    window = Window.partitionBy("_group").orderBy("_slice")
    offsets = (
        sorted_df.groupBy("_group", "_slice")
        .agg(count("*").alias("rows"), F.max("_row").alias("last"))
        .select(
            "_group",
            "_slice",
            (F.sum("rows").over(window) - F.col("last")).alias("_shift"),
        )
    )
    joined = sorted_df.join(broadcast_if_small(offsets), ["_group", "_slice"])
    return joined.withColumn(name, F.col("_row") + F.col("_shift"))
