"""Assign records to weighted shards by rendezvous hashing (Thaler and Ravishankar, 1998).

For each record, every shard gets an exponentially distributed score, derived from a hash of the
record key and shard number, with rate equal to the shard's weight. The lowest score is selected.
Shards therefore fill in proportion to their weights, and adding, removing or reweighting a shard
only moves records into or out of that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tapstand.functions.columns import ColumnOrName, column, literal_array
from tapstand.operators.ordering import rank_rows

Shards = int | Mapping[int, float]

_FRACTION_BITS = 52


def rendezvous_shard(key: ColumnOrName, shards: Shards) -> Column:
    """Return the shard for a key, given a count of equal shards or a map of number to weight.

    Keys are hashed as strings, so 7 maps to the same shard as an integer, a long or a string. All
    null keys map to one shard. Shards with weight 0 receive no records.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        0 <= w < math.inf for w in weights.values()
    ):
        raise ValueError("shard weights must be finite, not negative and not all zero")
    active_shards = [
        {"number": number, "weight": w} for number, w in weights.items() if w
    ]
    key_hash = xxhash64(column(key).cast("string"))

    def score_shard(shard: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(key_hash, shard.number), 64 - _FRACTION_BITS)
        score = -log((bits + 0.5) / 2.0**_FRACTION_BITS) / shard.weight
        return struct(score.alias("wait"), shard.number.alias("number"))

    candidates = literal_array(active_shards, "struct<number: int, weight: double>")
    return array_min(transform(candidates, score_shard)).number


def assign_shards(df: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its 0-based position within the shard in key order.

    Slots are computed using range partitioning, so no task handles a whole shard. Rows with equal
    keys get consecutive slots, and null keys sort first. Both columns overwrite existing columns
    of the same name.
    """
    sharded = df.withColumns(
        {"shard": rendezvous_shard(key, shards), "slot": column(key)}
    )
    packed = sharded.select(
        struct("*").alias("record"), "shard", col("slot").alias("key")
    )
    ranked = rank_rows(packed, ["key"], ["shard"])
    record_with_slot = col("record").withField("slot", col("place") - 1)
    return ranked.select(record_with_slot.alias("record")).select("record.*")
