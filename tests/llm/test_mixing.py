import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from tapstand.llm import jobs, mixing, pfair
from tests.support import executed_plan, rows, table

SCHEMA = "doc_id long, source string"


def corpus(spark, sizes):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    return table(spark, SCHEMA, *enumerate(sources))


def earliest_deadline_first(shares, n_slots):
    scheduled = Counter()
    for slot in range(n_slots):
        windows = {
            name: (
                math.floor(scheduled[name] / share),
                math.ceil((scheduled[name] + 1) / share),
            )
            for name, share in shares.items()
        }
        _, name = min(
            (deadline, name)
            for name, (release, deadline) in windows.items()
            if release <= slot
        )
        yield name, scheduled[name], *windows[name], slot
        scheduled[name] += 1


@pytest.mark.parametrize(
    "weights",
    [{"a": 5, "b": 3, "c": 2}, {"a": 12, **dict.fromkeys("bcdefghijk", 1)}, {"a": 1}],
)
def test_blocks_are_scheduled_by_earliest_deadline_with_lag_below_one(spark, weights):
    total = sum(weights.values())
    shares = {name: Fraction(weight, total) for name, weight in weights.items()}
    documents = corpus(
        spark, {name: 3 * 2 * weight for name, weight in weights.items()}
    )
    mixed = mixing.mix_sources(documents, weights, block_rows=2).drop("doc_id", "share")
    stream = [tuple(row) for row in mixed.orderBy("slot").collect()]
    assert (
        stream[::2] == stream[1::2] == list(earliest_deadline_first(shares, 3 * total))
    )

    scheduled = Counter()
    for name, _, release, deadline, slot in stream[::2]:
        scheduled[name] += 1
        assert release <= slot < deadline
        assert all(
            abs(scheduled[s] - share * (slot + 1)) < 1 for s, share in shares.items()
        )


@pytest.mark.parametrize("seed, frame_slots", list(enumerate([1, 2, 7, 16, 50, 256])))
def test_independently_scheduled_frames_match_sequential_schedule(
    spark, seed, frame_slots
):
    rng = random.Random(seed)
    weights = [rng.randint(1, rng.choice([2, 30, 400])) for _ in range(3 + 4 * seed)]
    shares = {
        source_id: Fraction(weight, sum(weights))
        for source_id, weight in enumerate(weights)
    }
    sequential = earliest_deadline_first(shares, sum(weights))
    expected = [(source_id, block, slot) for source_id, block, *_, slot in sequential]
    assert (
        pfair.build_period_schedule(spark, weights, frame_slots)
        .orderBy("slot")
        .collect()
        == expected
    )


def test_windows_are_exact_when_intermediate_product_exceeds_64_bits(spark):
    block = 10**11 + 7
    weight = 3 * 10**11 + 1
    period = 10**12 + 39
    bounds = [
        fn(lit(block), lit(weight), period) for fn in (pfair.release, pfair.deadline)
    ]
    expected = block * period // weight, -(-(block + 1) * period // weight)
    assert spark.range(1).select(bounds).first() == expected


def test_exhausted_source_leaves_its_slots_empty(spark):
    mixed = mixing.mix_sources(
        corpus(spark, {"a": 4, "b": 1}), {"a": 1, "b": 1}, block_rows=1
    )
    assert rows(mixed.select("slot", "source")) == list(zip([0, 1, 2, 4, 6], "abaaa"))


def test_order_depends_on_seed_but_not_partitioning(spark, as_if_large):
    documents = corpus(spark, {"a": 200, "b": 30})
    weights = {"a": 0.7, "b": 0.3}
    mixed = mixing.mix_sources(documents, weights)
    assert rows(mixed) == rows(mixing.mix_sources(documents.repartition(7), weights))
    assert rows(mixed) != rows(mixing.mix_sources(documents, weights, seed=1))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", executed_plan(mixed)
    )


def test_handles_nulls_duplicates_unweighted_sources_and_conflicting_columns(
    spark, any_size
):
    records = [(1, None), (None, "a"), (None, "a"), (2, "unlisted"), (3, "muted")]
    schema = f"{SCHEMA}, slot string, key string, _key string"
    documents = table(spark, schema, *[(*record, *"xyz") for record in records])
    mixed = mixing.mix_sources(documents, {"a": 1, None: 1, "muted": 0}, block_rows=1)
    expected = [(1, 0), (2, None), (3, None), (None, 1), (None, 1)]
    assert rows(mixed.select("doc_id", "slot", "key", "_key")) == [
        (*e, *"yz") for e in expected
    ]


def test_handles_empty_input_and_empty_weights(spark):
    empty_df = corpus(spark, {})
    assert mixing.cap_source_weights(mixing.count_blocks(empty_df)) == {}
    assert mixing.mix_sources(empty_df, {"a": 1}).collect() == []
    assert rows(mixing.mix_sources(corpus(spark, {"a": 1}), {})) == [
        (0, "a", *[None] * 5)
    ]


def test_dominant_source_weight_is_capped(spark):
    blocks = mixing.count_blocks(
        corpus(spark, {"a": 91, "b": 10, "c": 9, None: 1}), block_rows=5
    )
    assert blocks == {"a": 19, "b": 2, "c": 2, None: 1}
    assert mixing.cap_source_weights(blocks) == {**blocks, "a": 12}


def test_quantizes_fractional_weights_and_rejects_invalid_ones():
    assert mixing.quantize_weights({"a": 0.7, "b": 0.2, "c": 0.1}) == {
        "a": 7,
        "b": 2,
        "c": 1,
    }
    assert mixing.quantize_weights({"b": 0.75, "a": 0.25, "c": 1e-9}) == {
        "a": 1024,
        "b": 3072,
        "c": 1,
    }
    for weights in (
        {"a": -1},
        dict.fromkeys(map(str, range(mixing.MAX_SOURCES + 1)), 1),
    ):
        with pytest.raises(ValueError):
            mixing.quantize_weights(weights)


def test_long_schedule_matches_weights_exactly_even_for_tiny_sources(spark, any_size):
    sizes = {"a": 6001, "b": 2999, "c": 3, "d": 1}
    mixed = mixing.mix_sources(corpus(spark, sizes), sizes, block_rows=1).toPandas()
    target = mixed.source.map(sizes) / len(mixed)
    assert sorted(mixed.slot) == list(range(mixing.count_required_slots(sizes)))
    assert (mixed.share == target).all()
    assert ((mixed.block + 1 - target * (mixed.slot + 1)).abs() < 1).all()


def test_job_schedules_every_document(spark, small_dir):
    stream = jobs.source_schedule(spark, small_dir).toPandas()
    assert len(stream) == stream.doc_id.nunique() == 200
    assert stream.groupby("slot").source.nunique().max() == 1
    slots_in_mix = sorted(set(stream.slot[stream.in_mix]))
    assert slots_in_mix == list(range(len(slots_in_mix))) != []
