"""Upsert changed rows into a target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tapstand.functions import column, quoted
from tapstand.operators.ordering import one_per_key
from tapstand.sources.scratch import broadcast_if_small, checkpoint


def latest_per_key(df: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """Return the latest row for each key by the ``version`` columns, treating null as oldest."""
    return one_per_key(df, key, [column(name).desc() for name in version])


def upsert(
    target: DataFrame, changes: DataFrame, key: str, version: Sequence[str]
) -> DataFrame:
    """Replace entire target rows with changes that have a higher ``version``, and insert new keys.

    ``target`` has one row per key and a ``change_kind`` column; ``changes`` has the remaining
    columns and may contain duplicate keys. Replaced rows are marked ``updated``. New rows are
    marked ``inserted`` and keep that status through later updates. The result is the same however
    the changes are ordered, duplicated or split across merges.

    Only keys and versions are compared to select the changes to apply. If their keys are small
    enough to broadcast, the other columns of the target table are not shuffled.
    """
    row_ver = struct(*quoted(version))
    known = target.select(
        column(key), row_ver.alias("_stamp"), col("change_kind").alias("_kind")
    )
    change_kind = when(col("_kind") != "inserted", "updated").otherwise("inserted")
    upserts = checkpoint(
        latest_per_key(changes, key, version)
        .join(known, key, "left")
        .filter(col("_stamp").isNull() | (row_ver > col("_stamp")))
        .withColumn("change_kind", change_kind)
        .drop("_stamp", "_kind")
    )
    unchanged = target.join(
        broadcast_if_small(upserts.select(column(key))), key, "left_anti"
    )
    return unchanged.unionByName(upserts).select(quoted(target.columns))
