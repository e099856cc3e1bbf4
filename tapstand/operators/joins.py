"""Join features to labels, filter one table by another, and attach lookups and group totals."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, try_divide, when, xxhash64

from tapstand.functions import column, quoted
from tapstand.operators.ordering import group_key
from tapstand.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    JoinType,
    find_hot_keys,
    salted_join,
)
from tapstand.operators.weights import (
    WEIGHT,
    data_columns,
    aggregate_weights,
    weight_column,
)
from tapstand.sources.scratch import checkpoint, can_broadcast, is_single_partition

_HOT_KEY_ROWS = 20_000


def join_labels(
    df: DataFrame, labels: DataFrame, key: str = "id", hot: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Inner join features to labels on ``key``, returning one row per matching pair.

    Use this when the individual rows are needed, and ``join_labels_weighted`` to count them.
    """
    return salted_join(df, labels, key, "inner", hot)


def join_labels_left(
    df: DataFrame, labels: DataFrame, key: str = "id", hot: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Left join features to labels on ``key``, keeping unlabelled rows."""
    return salted_join(df, labels, key, "left", hot)


def join_labels_weighted(
    df: DataFrame,
    labels: DataFrame,
    key: str = "id",
    how: JoinType = "inner",
    hot: Sequence = (),
) -> DataFrame:
    """Join features to labels, aggregating duplicate labels into row weights to avoid fan-out.

    A key with a million duplicates on each side yields a million rows, not a trillion. Labels are
    aggregated map-side, so ``hot`` only needs to list the hot keys of the feature rows.
    """
    label_counts = aggregate_weights(labels, *data_columns(labels)).withColumnRenamed(
        WEIGHT, "_copies"
    )
    weight = weight_column(df) * coalesce("_copies", lit(1))
    joined_df = salted_join(df, label_counts, key, how, HotKeys(left=hot))
    return joined_df.withColumn(WEIGHT, weight).drop("_copies")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join a lookup table of any size that has one row per key.

    The lookup is checkpointed, then broadcast if it is small enough. Otherwise ``df`` is sampled
    to find hot keys, which are salted.
    """
    return join_materialized(df, checkpoint(lookup_df), on, how)


def join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    salt: Column | None = None,
) -> DataFrame:
    """Like ``join_lookup``, for a lookup already on disk. See ``salted_join`` for ``salt``."""
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    return join_skewed(df, lookup_df, on, how, salt)


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    salt: Column | None = None,
    known_hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join a large lookup table, salting the hot keys found in a sample of ``df``.

    ``known_hot_keys`` is a small DataFrame of additional keys to salt.
    """
    key_hash = xxhash64(*quoted(on))
    hot_hashes = find_hot_keys(df, key_hash, _HOT_KEY_ROWS)
    if known_hot_keys is not None:
        hot_hashes += [row[0] for row in known_hot_keys.select(key_hash).collect()]
    if not hot_hashes:
        return df.join(lookup_df, list(on), how)
    # Hashes don't compress, so use 0 for all but the hot keys to reduce shuffle size.
    hot_key_hash = when(key_hash.isin(hot_hashes), key_hash).otherwise(0)
    left = df.withColumn("_digest", hot_key_hash)
    right = lookup_df.withColumn("_digest", hot_key_hash)
    return salted_join(
        left, right, ["_digest", *on], how, HotKeys(hot_hashes), salt
    ).drop("_digest")


def filter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows that match a row of ``keys`` on all ``on`` columns, using a left semi join."""
    return df.join(keys, list(on), "left_semi").select(quoted(df.columns))


def union_tagged(tables: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union tables by column name, prepending ``tag_col`` with each row's source table name.

    Columns missing from a table are filled with null.
    """
    tagged_dfs = [
        df.select(lit(name).alias(tag_col), "*") for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)


def with_group_totals(df: DataFrame, keys: Sequence[str], **aggs: Column) -> DataFrame:
    """Add aggregates over each row's group, like a window function, for groups of any size.

    A window shuffles a whole group to one task, so it is used only when the checkpointed table is
    small. Otherwise the totals are aggregated map-side and joined back.
    """
    checkpointed_df = checkpoint(df)
    if is_single_partition(checkpointed_df):
        window = Window.partitionBy(*quoted(keys))
        return checkpointed_df.withColumns(
            {name: expr.over(window) for name, expr in aggs.items()}
        )
    if not keys:
        return checkpointed_df.withColumns(
            {name: checkpointed_df.agg(expr).scalar() for name, expr in aggs.items()}
        )
    keyed_df = checkpointed_df.withColumn("_group", group_key(keys))
    group_totals = keyed_df.groupBy("_group").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return join_lookup(keyed_df, group_totals, ["_group"]).drop("_group")


def share_of_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    scale: float = 100,
    name: str = "share",
) -> DataFrame:
    """Add each row's share of its group's total ``value``, as a percentage by default."""
    with_totals = with_group_totals(df, keys, _total=F.sum(column(value)))
    return with_totals.withColumn(
        name, try_divide(column(value), "_total") * scale
    ).drop("_total")
