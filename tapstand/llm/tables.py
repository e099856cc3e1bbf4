"""Read corpus tables and join lookup columns without column name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tapstand.operators.joins import join_lookup
from tapstand.operators.skew import JoinType
from tapstand.sources.tables import input_path, repartition_for_parallelism


def read_corpus(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a corpus table. ``spread`` repartitions a small table to parallelise expensive work."""
    path = input_path(data_dir, name)
    df = spark.read.parquet(path)
    return repartition_for_parallelism(df, path) if spread else df


def with_lookup_columns(
    df: DataFrame, lookup: DataFrame, on: Mapping[str, Column], how: JoinType = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup``, which must have one row per join key.

    ``on`` maps each lookup key column to an expression on ``df``, and the join is null-safe. Added
    columns overwrite existing columns of the same name. The lookup is broadcast if its measured
    size is small; otherwise the join salts hot keys.
    """
    added_columns = [name for name in lookup.columns if name not in on]
    temp_names = [f"_column_{i}" for i in range(len(df.columns))]
    join_key = struct(*[value.alias(name) for name, value in on.items()])
    keyed = df.select("*", join_key).toDF(*temp_names, "_key")
    joined = join_lookup(
        keyed, lookup.select(struct(*on).alias("_key"), *added_columns), ["_key"], how
    )
    original_columns = [
        col(temp).alias(name)
        for temp, name in zip(temp_names, df.columns)
        if name.lower() not in added_columns
    ]
    return joined.select(*original_columns, *added_columns)
