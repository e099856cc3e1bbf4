import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tapstand.llm import jobs
from tapstand.llm.sharding import assign_shards, rendezvous_shard
from tests.llm.texts import sample
from tests.support import table


def placements(spark, *layouts):
    return (
        spark.range(20_000)
        .select([rendezvous_shard("id", layout) for layout in layouts])
        .collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(
        shard for (shard,) in placements(spark, {3: 1, 5: 2.5, 8: 0, 9: 6.5})
    )
    assert sizes == pytest.approx({3: 2000, 5: 5000, 9: 13_000}, rel=0.06)


def test_adding_a_shard_moves_only_its_share_of_records(spark):
    moved = [after for before, after in placements(spark, 8, 9) if before != after]
    assert set(moved) == {8} and len(moved) == pytest.approx(20_000 / 9, rel=0.06)


def test_removing_or_reweighting_a_shard_moves_only_its_own_records(spark):
    result = placements(spark, 3, {0: 1, 2: 1}, {0: 1, 1: 4, 2: 1})
    assert {before for before, removed, _ in result if before != removed} == {1}
    assert {reweighted for before, _, reweighted in result if before != reweighted} == {
        1
    }


def test_shard_assignment_is_independent_of_key_type(spark):
    shards = [
        rendezvous_shard(col("id").cast(dtype), 50)
        for dtype in ("int", "long", "string")
    ]
    assert all(len(set(row)) == 1 for row in spark.range(100).select(shards).collect())


def test_slots_are_contiguous_with_null_and_duplicate_keys_and_conflicting_columns(
    spark, any_size
):
    keys = [None, None, *[7] * 30, *range(60)]
    schema = "doc_id long, slot string, key string, `a.b` string, record string, place string"
    result = assign_shards(
        table(spark, schema, *[(key, *"vwxyz") for key in keys]), 3
    ).toPandas()
    assert (
        len(result) == len(keys) and result.groupby("doc_id").shard.nunique().max() == 1
    )
    assert set(result["key"] + result["a.b"] + result["record"] + result["place"]) == {
        "wxyz"
    }
    for _, shard in result.sort_values("slot").groupby("shard"):
        assert list(shard.slot) == list(range(len(shard)))
        assert shard.doc_id.fillna(-1).is_monotonic_increasing


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(table(spark, "doc_id long"), 3).collect() == []


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(shards):
    with pytest.raises(ValueError):
        rendezvous_shard("id", shards)


def test_job_reports_size_and_checksum_for_every_document(spark, small_dir):
    texts = sample(small_dir, "documents").set_index("doc_id").text.str.encode("utf-8")
    result = jobs.document_shards(spark, small_dir).collect()
    expected = {
        doc_id: (len(data) + 1, zlib.crc32(data)) for doc_id, data in texts.items()
    }
    assert {row.doc_id: (row["size"], row.text_crc32) for row in result} == expected
    assert all(row.grown_shard in (row.shard, 8) for row in result)
