"""Tests that model jobs add tasks as the input grows, keeping task size bounded."""

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tapstand.models.encoder import ShareEncoder, ClassificationTask
from tapstand.plans import training
from tapstand.plans.inputs import STATUS, WaterPoints
from tapstand.schema import STATUSES
from tapstand.session import min_parallelism, shuffle_partitions
from tapstand.streaming.jobs import stream_predict
from tests.sample_tables import form, label, make_visit, write_tables


@pytest.fixture
def many_to_score(as_if_large, tmp_path_factory, monkeypatch):
    """Write 1,200 forms and visits to score at 100 rows per task, with a shuffle join on ward."""
    monkeypatch.setattr("tapstand.session._TASK_ROWS", 100, raising=False)
    tables = {
        "train_values": [form(i, ward=str(i)) for i in range(100)],
        "train_labels": [label(i, STATUSES[0]) for i in range(100)],
        "test_values": [form(100 + i, ward=str(i)) for i in range(1200)],
        "resurveys": [
            make_visit(i, i, i, STATUSES[i % 3], ward=str(i)) for i in range(1200)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("many_to_score"), tables)


def assert_written_by_small_tasks(output_df):
    row_counts = [n for _, n in output_df.groupBy(input_file_name()).count().collect()]
    assert sum(row_counts) == 1200
    assert max(row_counts) < 150


def test_feature_vectors_per_task_stay_within_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "_TASK_EXAMPLES", 100, raising=False)
    tables = {
        "train_values": [form(i, ward=str(i % 7)) for i in range(1200)],
        "train_labels": [label(i, STATUSES[i % 3]) for i in range(1200)],
    }
    with training.stage_status_examples(
        WaterPoints(spark, write_tables(tmp_path, tables))
    ) as examples:
        encoder = ShareEncoder.fit(
            examples, ClassificationTask(["ward"], STATUS, STATUSES)
        )
        counts_df = (
            encoder.transform(examples, []).groupBy(spark_partition_id()).count()
        )
        row_counts = [n for _, n in counts_df.collect()]
    assert (sum(row_counts), max(row_counts)) == (1200, 100)


def test_label_join_is_split_into_bounded_tasks(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(training, "_TASK_EXAMPLES", 100)
    monkeypatch.setattr(
        training,
        "with_derived_features",
        lambda df: df.withColumn("task", spark_partition_id()),
    )
    tables = {
        "train_values": [form(i) for i in range(1200)],
        "train_labels": [label(i, STATUSES[i % 3]) for i in range(1200)],
    }
    with training.stage_status_examples(
        WaterPoints(spark, write_tables(tmp_path, tables))
    ) as examples:
        row_counts = [n for _, n in examples.groupBy("task").count().collect()]
    assert (sum(row_counts), len(row_counts)) == (1200, 12)
    assert max(row_counts) < 150


def test_stream_predict_scales_task_count_with_batch_size(spark, many_to_score):
    assert_written_by_small_tasks(
        stream_predict(spark, many_to_score, min_category_rows=1)
    )


def test_stage_status_examples_temporarily_applies_tuning_config(spark, single_dir):
    session = spark.newSession()
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(conf_key)
    with training.stage_status_examples(WaterPoints(session, single_dir)):
        assert session.conf.get(conf_key) == "8000"
    assert session.conf.get(conf_key, None) is None


@pytest.mark.parametrize("n_tasks", [0, 1, 500])
def test_min_parallelism_never_reduces_partitions_and_restores_config(spark, n_tasks):
    original_partitions = shuffle_partitions(spark)
    with min_parallelism(spark, n_tasks):
        assert shuffle_partitions(spark) == max(original_partitions, n_tasks)
    assert shuffle_partitions(spark) == original_partitions
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
