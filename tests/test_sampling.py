from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tapstand.operators import sampling
from tapstand.plans import balancing
from tapstand.plans.inputs_sql import EXAMPLES
from tapstand.schema import FEATURES, MEASURES
from tapstand.sources.outputs import Output
from tests.support import connect_duckdb, rows


def load_examples(data_dir):
    return connect_duckdb(data_dir).sql(f"FROM {EXAMPLES}").df().set_index("id")


def classes(spark, **class_sizes):
    labels = lit([label for label, n in class_sizes.items() for _ in range(n)])
    return spark.range(sum(class_sizes.values())).withColumn("label", labels[col("id")])


def test_unstratified_split_is_stable_as_table_grows(spark):
    small_df, large_df = (
        sampling.train_test_split(spark.range(n), "id") for n in (5000, 9000)
    )
    assert rows(small_df) == rows(large_df.repartition(7).filter("id < 5000"))
    assert small_df.filter("subset = 'holdout'").count() == pytest.approx(1000, rel=0.1)
    assert rows(small_df) != rows(
        sampling.train_test_split(spark.range(5000), "id", seed=1)
    )


def test_stratified_split_is_exact_and_independent_of_partitioning(spark, any_size):
    df = classes(spark, a=100, b=34, c=3)
    split = sampling.train_test_split(df, "id", 0.29, stratify="label")
    holdout_counts = Counter(
        row.label for row in split.collect() if row.subset == "holdout"
    )
    assert holdout_counts == {"a": 29, "b": 9}
    assert rows(split) == rows(
        sampling.train_test_split(df.repartition(5), "id", 0.29, 0, "label")
    )


def test_holdout_is_20_percent_of_each_class_and_each_half_of_id_range(
    spark, medium_dir
):
    split = balancing.train_test_split(spark, medium_dir).toPandas().sort_values("id")
    is_holdout = split.subset == "holdout"
    class_sizes = load_examples(medium_dir).status.value_counts()
    assert len(split) == class_sizes.sum()
    assert (
        split[is_holdout].status.value_counts().to_dict()
        == (class_sizes // 5).to_dict()
    )
    assert all(
        0.17 < half.mean() < 0.23 for half in np.array_split(is_holdout.to_numpy(), 2)
    )


def test_class_weights_rejects_high_cardinality_label(spark):
    with pytest.raises(ValueError, match="not a class label"):
        sampling.class_weights(spark.range(500), "id")


def test_oversample_distributes_minority_rows_across_partitions(spark):
    df = spark.range(9004).selectExpr("id", "if(id < 3, 'rare', 'common') AS label")
    balanced_df = sampling.oversample(df, "id", "label").withColumn(
        "task", spark_partition_id()
    )
    minority_rows = balanced_df.filter("label = 'rare'").collect()
    assert sorted(Counter(row.id for row in minority_rows).values()) == [
        3000,
        3000,
        3001,
    ]
    assert len({row.task for row in minority_rows}) > 1
    assert balanced_df.filter("label = 'common'").count() == 9001


def test_oversample_minority_balances_classes_and_keeps_all_features(
    spark, awkward_dir, tmp_path
):
    copy_counts = balancing.oversample_minority(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    class_sizes = load_examples(awkward_dir).status.value_counts()
    for status, n_copies in copy_counts.groupby("status").n_copies:
        assert (len(n_copies), n_copies.sum()) == (
            class_sizes[status],
            class_sizes.max(),
        )
        assert n_copies.max() - n_copies.min() <= 1
    balanced_df = Output(spark, str(tmp_path)).read("balanced")
    assert balanced_df.columns == ["id", *FEATURES, "status"]
    assert balanced_df.distinct().count() == class_sizes.sum()


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_synthetic_oversample_interpolates_between_same_class_neighbours(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    examples = load_examples(data_dir)
    measures = examples[MEASURES].astype(float).replace([np.inf, -np.inf], 0).fillna(0)
    z_scores = (measures - measures.mean()) / measures.std(ddof=0)
    class_sizes = examples.status.value_counts()
    result = balancing.synthetic_oversample(spark, data_dir).toPandas()

    assert set(result.status) == set(class_sizes.index[1:])
    assert result.gap.between(0, 1).all() and 0.4 < result.gap.mean() < 0.6
    for status, group in result.groupby("status"):
        class_z_scores = z_scores[examples.status == status]
        assert sorted(group.seq_no) == list(
            range(1, class_sizes.max() - class_sizes[status] + 1)
        )
        base_counts = group.base_id.value_counts().reindex(
            class_z_scores.index, fill_value=0
        )
        assert base_counts.max() - base_counts.min() <= 1 and base_counts.sum() == len(
            group
        )
        for base, neighbour in zip(group.base_id, group.neighbour_id):
            distances = ((class_z_scores.drop(base) - z_scores.loc[base]) ** 2).sum(
                axis=1
            )
            assert distances[neighbour] <= distances.nsmallest(5).max() * (1 + 1e-9)
    base, other = (
        measures.loc[ids].to_numpy() for ids in (result.base_id, result.neighbour_id)
    )
    np.testing.assert_allclose(
        result[MEASURES], base + result[["gap"]].to_numpy() * (other - base)
    )


def test_synthetic_oversample_is_deterministic_for_identical_points(spark):
    df = classes(spark, large=40, alike=12, pair=2, alone=1).withColumn("x", lit(4.0))
    synthetic_df = sampling.synthetic_oversample(df, "id", "label", ["x"])
    assert Counter(row.label for row in synthetic_df.collect()) == {
        "alike": 28,
        "pair": 38,
    }
    assert synthetic_df.filter("base_id = neighbour_id OR x != 4").count() == 0
    rerun_df = sampling.synthetic_oversample(df.repartition(3), "id", "label", ["x"])
    assert rows(synthetic_df) == rows(rerun_df)
