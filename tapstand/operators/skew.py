"""Salted joins for skewed join keys.

Adaptive query execution detects skew by compressed partition size. Duplicate rows compress to
almost nothing, so it can miss them. Known hot keys are therefore salted explicitly.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tapstand.functions import column
from tapstand.session import shuffle_partitions

JoinType = Literal["inner", "left"]

_MAX_HOT_KEYS = 1000
# Salts are hash-partitioned, so an even distribution requires many distinct salt values.
_MIN_SALTS = 256


class HotKeys(NamedTuple):
    """High-frequency key values on the left and right sides of a join."""

    left: Sequence = ()
    right: Sequence = ()


NO_HOT_KEYS = HotKeys()


def find_hot_keys(
    df: DataFrame, key: Column | str, min_rows: int = 100_000, fraction: float = 0.001
) -> list:
    """Return the keys estimated to have at least ``min_rows`` rows, from a ``fraction`` sample.

    At most 1,000 keys are returned; any key beyond that limit holds under 0.1% of the rows. The
    list only affects how work is distributed, not the join result.
    """
    sample_df = df.sample(fraction=fraction, seed=0)
    counts = sample_df.groupBy(column(key).alias("key")).count().dropna()
    hot_keys = counts.filter(col("count") >= min_rows * fraction).orderBy(
        desc("count"), "key"
    )
    return [row.key for row in hot_keys.take(_MAX_HOT_KEYS)]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: JoinType = "inner",
    hot: HotKeys = NO_HOT_KEYS,
    salt: Column | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting hot keys and replicating the other side's matching rows.

    If ``on`` names several columns, ``hot`` lists values of the first. Rows are salted by source
    partition ID. Pass a ``salt`` that varies across left rows to distribute them more finely.
    """
    on = [on] if isinstance(on, str) else list(on)
    if not hot.left and not hot.right:
        return left.join(right, on, how)

    key, n_salts = on[0], shuffle_partitions(left.sparkSession)
    # Unlike a random salt, the partition ID is stable across task retries.
    left_salt = right_salt = spark_partition_id()
    if salt is not None:
        left_salt, n_salts = F.hash(salt, left_salt), max(n_salts, _MIN_SALTS)

    def assign_salt(keys: Sequence, salt_expr: Column) -> Column:
        return when(column(key).isin(*keys), pmod(salt_expr, lit(n_salts))).otherwise(0)

    def explode_salts(keys: Sequence) -> Column:
        max_salt = when(column(key).isin(*keys), n_salts - 1).otherwise(0)
        return explode(sequence(lit(0), max_salt))

    left = left.withColumns(
        {"_salt": assign_salt(hot.left, left_salt), "_pepper": explode_salts(hot.right)}
    )
    right = right.withColumns(
        {
            "_pepper": assign_salt(hot.right, right_salt),
            "_salt": explode_salts(hot.left),
        }
    )
    right = right.withColumn("_matched", lit(True)).hint("merge")
    joined = left.join(right, [*on, "_salt", "_pepper"], how)
    # Drop left replicas whose salt bucket has no right rows; they are not true unmatched rows.
    is_unmatched_replica = col("_matched").isNull() & column(key).isin(*hot.right)
    return joined.filter(~is_unmatched_replica.eqNullSafe(True)).drop(
        "_salt", "_pepper", "_matched"
    )
