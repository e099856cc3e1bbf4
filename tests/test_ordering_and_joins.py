import math
import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lag,
    lit,
    sequence,
    spark_partition_id,
)

from tapstand.operators import (
    distributions,
    joins,
    ordering,
    profiling,
    quality,
    segments,
)
from tapstand.operators.merging import upsert
from tapstand.operators.skew import HotKeys, find_hot_keys, salted_join
from tapstand.operators.weights import (
    WEIGHT,
    aggregate_weights,
    aggregate_weights_by_key_sets,
)
from tapstand.plans import views
from tapstand.session import temporary_settings
from tests.sample_tables import form, write_tables
from tests.support import assert_same_rows, sort_rows, rows, table, values


@pytest.fixture
def scores(spark):
    """Return 3,000 rows skewed towards one group, with tied scores and a null group."""
    rng = random.Random(3)
    groups = ["hot"] * 7 + ["cold", "", None]
    records = [(i, rng.choice(groups), rng.randrange(20)) for i in range(3000)]
    return table(spark, "id long, `the group` string, score long", *records)


def brute_force_ranks(scores, grouped):
    counts, expected = Counter(), []
    for key, group, score in sorted(
        scores.collect(), key=lambda row: (-row.score, row.id)
    ):
        counts[grouped and group] += 1
        expected.append((key, group, score, counts[grouped and group]))
    return sort_rows(expected)


@pytest.mark.parametrize("by", [[], ["the group"]])
@pytest.mark.parametrize("rank", [ordering.rank_rows, ordering.with_place])
def test_rank_rows(scores, any_size, by, rank):
    ranked = rank(scores, [desc("score"), "id"], by)
    expected = brute_force_ranks(scores, bool(by))
    assert rows(ranked) == expected
    assert rows(ranked.filter("id < 9").orderBy("id")) == [
        row for row in expected if row[0] < 9
    ]


@pytest.mark.parametrize("by", [[], ["the group"]])
@pytest.mark.parametrize("n", [3, 1200])
def test_top_rows(scores, by, n):
    top = ordering.top_rows(scores, [desc("score"), "id"], n, by)
    assert rows(top) == [
        row for row in brute_force_ranks(scores, bool(by)) if row[-1] <= n
    ]


@pytest.mark.parametrize("by", [[], ["the group"]])
def test_lag_and_running_totals_match_window_functions(scores, any_size, by):
    order = [desc("score"), "id"]
    window = Window.partitionBy(*by).orderBy(*order)
    previous = scores.withColumn("previous", lag("id").over(window))
    assert rows(ordering.with_previous(scores, "id", order, by)) == rows(previous)
    totals = scores.withColumn("total", F.sum("score").over(window))
    assert rows(ordering.running_totals(scores, order, by, total="score")) == rows(
        totals
    )


@pytest.mark.parametrize(
    "ascending, expected", [(True, [3, 1, 2, 4]), (False, [1, 3, 2, 4])]
)
def test_missing_values_sort_last(spark, ascending, expected):
    df = table(spark, "id int, x double", (1, 5.0), (2, math.nan), (3, -1.0), (4, None))
    actual = ordering.sort_rows(df, ["x", "id"], [ascending, True]).collect()
    assert [row.id for row in actual] == expected


def test_sort_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(90_000, numPartitions=16).selectExpr("if(id % 3 = 0, 7, id) AS id")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        actual = (
            ordering.sort_rows(df, ["id"])
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert actual["id"].to_pandas().is_monotonic_increasing
    assert max(Counter(actual["task"].to_pylist()).values()) < 90_000 / 6


def test_preview_expands_weighted_rows(spark):
    df = table(spark, f"id int, {WEIGHT} long", (3, 10**12), (1, 2), (None, 1), (2, 1))
    assert [row.id for row in ordering.preview(df, "id").collect()] == [1, 1, 2, 3, 3]
    assert [row.id for row in ordering.preview(df.select("id"), "id").collect()] == [
        1,
        2,
        3,
        None,
    ]


def test_group_totals_and_shares(scores, any_size):
    totals = Counter()
    for _, group, score in scores.collect():
        totals[group] += score
    expected = [(*row, row.score / totals[row[1]] * 100) for row in scores.collect()]
    assert_same_rows(
        joins.share_of_group(scores, ["the group"], "score").collect(), expected
    )
    overall = joins.with_group_totals(scores, [], total=F.sum("score"))
    assert set(values(overall, "total")) == {totals.total()}


def test_null_join_keys_do_not_match(spark):
    forms = table(spark, "id int, x string", (1, "a"), (2, "b"), (None, "c"))
    labels = table(spark, "id int, y string", (1, "p"), (1, "p"), (None, "q"), (9, "r"))
    assert rows(joins.join_labels(forms, labels)) == [(1, "a", "p")] * 2
    assert values(joins.join_labels_left(forms, labels), "y", "x") == [
        "p",
        "p",
        None,
        None,
    ]
    assert rows(joins.filter_by_keys(forms, labels, ["id"])) == [(1, "a")]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_with_hot_keys_on_both_sides(spark, how):
    left = spark.range(300, numPartitions=6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id < 60 THEN 2 WHEN id < 290 THEN id END AS k",
        "id AS a",
    )
    right = spark.range(200, numPartitions=2).selectExpr(
        "CASE WHEN id < 40 THEN 2 WHEN id < 80 THEN 100 ELSE id - 79 END AS k",
        "id AS b",
    )
    hot_keys = HotKeys(
        *(find_hot_keys(df, "k", min_rows=30, fraction=1.0) for df in (left, right))
    )
    assert hot_keys == ([1, 2], [2, 100])
    assert rows(salted_join(left, right, "k", how, hot_keys)) == rows(
        left.join(right, "k", how)
    )


def test_hot_key_sampling_is_deterministic(spark):
    search = partial(find_hot_keys, spark.range(500), "id", min_rows=1, fraction=0.2)
    assert search() == search()


@pytest.mark.parametrize("hot_side", [0, 1])
def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large, hot_side):
    sides = [spark.range(450_000, numPartitions=16)] * 2
    sides[hot_side] = sides[hot_side].selectExpr("if(id % 3 = 0, 7, id) AS id")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = salted_join(
            *sides, "id", hot=HotKeys(*(find_hot_keys(s, "id") for s in sides))
        )
        counts = joined.groupBy(spark_partition_id()).count().collect()
    assert sum(n for _, n in counts) == 450_000
    assert max(n for _, n in counts) < 450_000 / 6


@pytest.mark.parametrize("crowded", ["'hot'", "NULL"])
def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(
    spark, as_if_large, crowded
):
    df = spark.range(450_000, numPartitions=16).selectExpr(
        "'r' AS region", f"if(id % 3 = 0, {crowded}, string(id % 500)) AS ward"
    )
    lookup = df.dropna().distinct().withColumn("found", col("ward"))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = joins.join_lookup(df, lookup, ["region", "ward"], "left")
        counts = (
            joined.filter("found <=> ward")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(n for _, n in counts) == 450_000
    assert max(n for _, n in counts) < 450_000 / 6


def test_weighted_join_counts_duplicates_without_row_explosion(spark, as_if_large):
    forms = spark.range(300_000).selectExpr("7L AS id", "'a' AS x")
    labels = spark.range(300_000).selectExpr("7L AS id", "'p' AS y")
    counts = segments.count_by(joins.join_labels_weighted(forms, labels), "x", "y")
    assert rows(counts) == [("a", "p", 300_000**2)]


@pytest.mark.parametrize(
    "operator",
    [
        profiling.shape,
        profiling.describe_all,
        quality.missing_report,
        partial(quality.duplicate_count, subset=["installer"]),
        partial(segments.group_mean, keys=["status"], value="population"),
        partial(distributions.box_stats, cols=["population"], by=["permit"]),
    ],
)
def test_weighted_rows_are_equivalent_to_repeated_rows(pumps, operator):
    weighted = pumps.withColumn(WEIGHT, col("id") % 4 + 1)
    repeated = weighted.withColumn(WEIGHT, explode(sequence(lit(1), WEIGHT))).drop(
        WEIGHT
    )
    assert_same_rows(operator(weighted).collect(), operator(repeated).collect())


def test_aggregation_by_key_sets_matches_separate_aggregations(pumps):
    key_sets = [["status", "installer"], ["permit"], ["installer", "status"]]
    for keys, counts in zip(
        key_sets, aggregate_weights_by_key_sets(pumps, key_sets), strict=True
    ):
        assert rows(counts) == rows(aggregate_weights(pumps, *keys))


def test_upsert_is_idempotent_and_independent_of_batching(spark):
    schema = "id int, x string, version int"
    target = table(
        spark,
        f"{schema}, change_kind string",
        (1, "a", None, "kept"),
        (2, "b", None, "kept"),
    )
    newer = table(spark, schema, (2, None, 5), (3, "new", 2))
    older = table(spark, schema, (2, "stale", 4), (3, "stale", 1), (3, "stale", 1))
    expected = [
        (1, "a", None, "kept"),
        (2, None, 5, "updated"),
        (3, "new", 2, "inserted"),
    ]
    for batches in ([newer.union(older)], [newer, older], [older, newer, newer]):
        merged = target
        for changes in batches:
            merged = upsert(merged, changes, "id", ["version"])
        assert rows(merged) == expected


def test_sort_job_orders_by_population_descending_with_unknowns_last(spark, tmp_path):
    populations = {1: 50, 2: 0, 3: 900, 4: None, 5: 50, 6: 1}
    forms = [
        form(point_id, population=n) for point_id, n in reversed(populations.items())
    ]
    actual = views.sort_rows(
        spark, write_tables(tmp_path, {"train_values": forms})
    ).collect()
    assert [row.id for row in actual] == [3, 1, 5, 6, 2, 4]
