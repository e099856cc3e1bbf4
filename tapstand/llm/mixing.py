"""Interleave sources to target weights by Pfair scheduling (Baruah, Cohen, Plaxton, Varvel, 1996).

Each source is shuffled and split into blocks. For a source with share ``w``, block ``k`` is
released at slot ``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``. Each slot is assigned
to the released block with the earliest deadline. After ``t`` slots, any source that is not yet
exhausted has had more than ``w * t - 1`` and fewer than ``w * t + 1`` blocks scheduled.

Shares are integer ticket counts, so the schedule repeats with a period equal to their sum. One
period is computed in parallel frames and joined to the blocks to assign their slots.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, inline, lit, xxhash64

from tapstand.functions.columns import column, literal_array
from tapstand.llm import pfair
from tapstand.llm.tables import with_lookup_columns
from tapstand.operators.joins import join_lookup
from tapstand.operators.ordering import rank_rows

Weights = Mapping[str | None, float]
Blocks = Mapping[str | None, int]

BLOCK_ROWS = 8
MAX_SOURCES = 4096
MIN_RESOLUTION = 4096


def count_blocks(
    df: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    block_rows: int = BLOCK_ROWS,
) -> Blocks:
    """Count the blocks per source. Raise ``ValueError`` for more than ``MAX_SOURCES`` sources."""
    row_counts = (
        _distinct_record_keys(df, source, key)
        .groupBy("source")
        .count()
        .take(MAX_SOURCES + 1)
    )
    _validate_source_count(row_counts)
    return {name: math.ceil(n_rows / block_rows) for name, n_rows in row_counts}


def cap_source_weights(block_counts: Blocks, max_ratio_to_mean: float = 2.0) -> Blocks:
    """Weight sources by size, capped at a multiple of the mean size.

    With these weights, a mix of ``count_required_slots`` slots uses each smaller source exactly
    once in full and prevents a large source from dominating.
    """
    max_weight = math.ceil(
        max_ratio_to_mean * sum(block_counts.values()) / max(len(block_counts), 1)
    )
    return {name: min(size, max_weight) for name, size in block_counts.items()}


def quantize_weights(weights: Weights, n_blocks: int = 0) -> dict[str | None, int]:
    """Convert positive weights to integer ticket counts, sorted by source name with null first.

    Proportions are exact if representable in a mix of up to ``max(n_blocks, MIN_RESOLUTION)``
    blocks. Otherwise they are rounded up to whole blocks of that mix, so no source is starved.
    """
    _validate_source_count(weights)
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("source weights must be finite and not negative")
    names = sorted(
        filter(weights.get, weights), key=lambda name: (name is not None, name)
    )
    exact_weights = [Fraction(str(weights[name])) for name in names]
    total = sum(exact_weights)
    shares = [weight / total for weight in exact_weights]
    exact_period = math.lcm(*(share.denominator for share in shares))
    period = min(exact_period, max(n_blocks, MIN_RESOLUTION))
    return {name: math.ceil(share * period) for name, share in zip(names, shares)}


def count_required_slots(block_counts: Blocks) -> int:
    """Count the slots needed to schedule exactly these block counts when used as weights."""
    return sum(block_counts.values())


def mix_sources(
    df: DataFrame,
    weights: Weights,
    source: str = "source",
    key: str = "doc_id",
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``block`` in its source and that block's ``release``, ``deadline``, ``slot``.

    When ordered by ``slot``, each source has the ``share`` that ``quantize_weights`` derives from
    its weight. All rows are kept: once a source is exhausted its slots stay empty, and the others
    keep their relative proportions. Deadline ties are broken by source name.

    Null is a valid source and key. Rows with a duplicate source and key count once and share a
    block. Sources with zero or missing weight get nulls. The five columns overwrite existing
    columns of the same name. Only sources and keys are sorted, using range partitioning so that no
    task handles a whole source.
    """
    shuffle_order = [xxhash64(lit(seed), "key"), "key"]
    ranked = rank_rows(
        _distinct_record_keys(df, source, key), shuffle_order, ["source"]
    )
    tickets = quantize_weights(
        weights, ranked.filter((col("place") - 1) % block_rows == 0).count()
    )
    ticket_table = _build_ticket_table(df.sparkSession, tickets)

    block = col("block")
    n_tickets = col("held")
    period = sum(tickets.values())
    blocks = (
        ranked.join(broadcast(ticket_table), col("source").eqNullSafe(col("owner")))
        .withColumn("block", pfair.integer_divide(col("place") - 1, block_rows))
        .withColumn("ticket", block % n_tickets)
    )
    period_schedule = pfair.build_period_schedule(
        df.sparkSession, list(tickets.values())
    )
    period_schedule = period_schedule.withColumnRenamed("block", "ticket")
    schedule = join_lookup(blocks, period_schedule, ["number", "ticket"]).select(
        "source",
        "key",
        (n_tickets / period).alias("share"),
        block,
        pfair.release(block, n_tickets, period).alias("release"),
        pfair.deadline(block, n_tickets, period).alias("deadline"),
        (pfair.integer_divide(block, n_tickets) * period + col("slot")).alias("slot"),
    )
    return with_lookup_columns(df, schedule, _record_key_columns(source, key))


def _build_ticket_table(
    spark: SparkSession, tickets: Mapping[str | None, int]
) -> DataFrame:
    """Build one row per source: name (``owner``), index (``number``), ticket count (``held``)."""
    rows = [
        {"owner": name, "number": i, "held": tickets[name]}
        for i, name in enumerate(tickets)
    ]
    rows_array = literal_array(rows, "struct<owner: string, number: int, held: long>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))


def _record_key_columns(source: str, key: str) -> dict[str, Column]:
    return {"source": column(source).cast("string"), "key": column(key)}


def _distinct_record_keys(df: DataFrame, source: str, key: str) -> DataFrame:
    return df.select(
        [value.alias(name) for name, value in _record_key_columns(source, key).items()]
    ).distinct()


def _validate_source_count(sources: Sequence | Mapping) -> None:
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them before mixing")
