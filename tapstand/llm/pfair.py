"""Compute an earliest-deadline-first Pfair schedule of any length, in parallel frames.

A source with ``h`` of ``p`` tickets releases block ``k`` at slot ``floor(k * p / h)``, and the
block is due before slot ``ceil((k + 1) * p / h)``. Each slot is assigned to the released block
with the earliest deadline, with ties broken by the lowest source number.

That rule is sequential, but the only state a frame of slots needs is which sources have a pending
block at its start, and this can be computed directly:

1. The backlog before a slot is the number of released blocks minus the number of elapsed slots.
2. A block can still be pending only if it fits within the minimum backlog since its release. This
   is its capacity, stored in the ``room`` column.
3. The pending blocks are the lowest-priority ones that can each be assigned a distinct backlog
   position within their capacity.

Frames are therefore scheduled independently, and together they match the sequential schedule.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_max,
    array_min,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tapstand.functions.columns import literal_array
from tapstand.operators.selection import compute_once
from tapstand.session import shuffle_partitions

FRAME_SLOTS = 256

# The product of slots and tickets overflows 64 bits at a few billion blocks.
_WIDE_DECIMAL = "decimal(19, 0)"
_ASSIGNMENT_SCHEMA = "struct<number: int, block: long, slot: long>"


def release(block: Column, held: Column, period: int) -> Column:
    """Return the first eligible slot for a block whose source has ``held`` of ``period`` tickets."""
    return integer_divide(block.cast(_WIDE_DECIMAL) * period, held)


def deadline(block: Column, held: Column, period: int) -> Column:
    """Return the slot before which the block must be scheduled."""
    return integer_divide((block + 1).cast(_WIDE_DECIMAL) * period + held - 1, held)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to double."""
    return call_function("div", dividend, lit(divisor))


def build_period_schedule(
    spark: SparkSession, tickets: Sequence[int], frame_slots: int = FRAME_SLOTS
) -> DataFrame:
    """Return one row per ticket, with the source ``number``, ``block`` and assigned ``slot``.

    The schedule repeats after this period. ``frame_slots`` does not affect the result.
    """
    period = sum(tickets)
    held = literal_array(tickets, "long")
    frame_size = max(frame_slots, len(tickets))
    latest_releases = _get_latest_releases(
        spark.range(frame_size, period, frame_size).toDF("now"),
        held,
        period,
        frame_size,
    )
    initial_counts = spark.range(min(period, 1)).select(
        "id", literal_array([0] * len(tickets), "long")
    )
    return _schedule_frames(
        _count_scheduled_blocks(latest_releases).union(initial_counts),
        held,
        period,
        frame_size,
    )


def _count_released_before(slot: Column, held: Column, period: int) -> Column:
    return integer_divide(slot.cast(_WIDE_DECIMAL) * held + period - 1, period)


def _get_latest_releases(
    boundaries: DataFrame, held: Column, period: int, frame_size: int
) -> DataFrame:
    """Return each source's latest released block and its capacity at every frame boundary."""
    boundary = col("now")

    def get_release_slots(n_tickets: Column) -> Column:
        start, stop = (
            _count_released_before(slot, n_tickets, period)
            for slot in (boundary - frame_size, boundary)
        )
        blocks = array_remove(sequence(start, stop), stop)
        return transform(blocks, lambda block: release(block, n_tickets, period))

    def add_prior_releases(acc: Column, n_tickets: Column) -> Column:
        return acc + _count_released_before(boundary - frame_size, n_tickets, period)

    def with_backlog(slot: Column, n_released: Column) -> Column:
        return struct(
            slot.alias("slot"), (col("earlier") + n_released - slot).alias("backlog")
        )

    # The backlog shrinks between releases, so its minimum is just before one or at the boundary.
    slots = array_append(
        sort_array(flatten(transform(held, get_release_slots))), boundary
    )
    n_prior_releases = aggregate(held, lit(0).cast("long"), add_prior_releases)
    block, n_tickets = col("block"), col("held")
    since_release = F.filter("lows", lambda entry: entry.slot > col("release"))
    latest_releases = (
        boundaries.transform(compute_once, "earlier", n_prior_releases)
        .withColumn("lows", transform(slots, with_backlog))
        .select("now", "lows", posexplode(held).alias("number", "held"))
        .withColumn("block", _count_released_before(boundary, n_tickets, period) - 1)
        .transform(compute_once, "release", release(block, n_tickets, period))
        .withColumn("lowest", array_min(since_release.backlog))
    )
    # A block has one row for each frame boundary that its window crosses.
    capacity = F.min("lowest").over(
        Window.partitionBy("number", "block").orderBy("now")
    )
    deadline_slot = deadline(block, n_tickets, period)
    return latest_releases.select(
        "now",
        "number",
        "block",
        deadline_slot.alias("deadline"),
        capacity.alias("room"),
    )


def _count_scheduled_blocks(latest_releases: DataFrame) -> DataFrame:
    """Count the blocks scheduled per source before each frame boundary, as the array ``served``."""

    def assign_position(occupied: Column, block: Column) -> Column:
        """Assign the highest free backlog position within capacity, or 0 if it cannot be pending."""
        available = array_except(sequence(lit(0), block.room.cast("int")), occupied)
        return array_append(occupied, coalesce(array_max(available), lit(0)))

    def count_scheduled(block: Column, position: Column) -> Column:
        return struct(
            block.number, (block.block + (position == 0).cast("int")).alias("served")
        )

    latest_blocks = collect_list(struct("deadline", "number", "block", "room"))
    positions = aggregate("blocks", literal_array([], "int"), assign_position)
    return (
        latest_releases.repartition(
            shuffle_partitions(latest_releases.sparkSession), "now"
        )
        .groupBy("now")
        .agg(sort_array(latest_blocks, asc=False).alias("blocks"))
        .select(
            "now",
            sort_array(zip_with("blocks", positions, count_scheduled)).served.alias(
                "served"
            ),
        )
    )


def _schedule_frames(
    boundaries: DataFrame, held: Column, period: int, frame_size: int
) -> DataFrame:
    def build_candidate(block: Column, source_index: Column) -> Column:
        return struct(
            deadline(block, held[source_index], period).alias("deadline"),
            source_index.alias("number"),
            release(block, held[source_index], period).alias("release"),
            block.alias("block"),
        )

    def schedule_slot(state: Column, slot: Column) -> Column:
        def assign_slot(acc: Column, selected: Column) -> Column:
            next_candidate = build_candidate(selected.block + 1, selected.number)
            candidates = transform(
                acc.claims,
                lambda candidate, i: when(
                    i == selected.number, next_candidate
                ).otherwise(candidate),
            )
            assignment = struct(selected.number, selected.block, slot).cast(
                _ASSIGNMENT_SCHEMA
            )
            return _frame_state(candidates, array_append(acc.given, assignment))

        # Aggregate over a one-element array to evaluate the selection once per slot, not per source.
        selected = array_min(
            F.filter(state.claims, lambda candidate: candidate.release <= slot)
        )
        return aggregate(array(selected), state, assign_slot)

    slots = sequence("now", least(col("now") + frame_size, lit(period)) - 1)
    initial_state = _frame_state(
        transform("served", build_candidate), literal_array([], _ASSIGNMENT_SCHEMA)
    )
    return boundaries.select(
        inline(aggregate(slots, initial_state, schedule_slot).given)
    )


def _frame_state(candidates: Column, assignments: Column) -> Column:
    return struct(candidates.alias("claims"), assignments.alias("given"))
