"""Bucketed input tables give the same results as unbucketed ones, without shuffling by id."""

import shutil

import pytest

from tapstand.errors import DataCheckError
from tapstand.plans import (
    cleaning,
    cleaning_sql,
    outcomes,
    outcomes_sql,
    profiles,
    profiles_sql,
)
from tapstand.plans.importing import bucket_inputs
from tapstand.plans.inputs import WaterPoints
from tapstand.sources.buckets import read_bucketed, write_bucketed
from tapstand.streaming import jobs as streams
from tapstand.streaming import jobs_sql as streams_sql
from tests.sample_tables import form, label, write_tables
from tests.support import assert_matches_sql, executed_plan, values


@pytest.fixture(scope="module")
def bucketed_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("bucketed"))
    bucket_inputs(spark, awkward_dir, output_dir, n_buckets=5)
    return output_dir


def test_bucketed_label_join_avoids_shuffle(
    spark, as_if_large, awkward_dir, bucketed_dir
):
    assert "Exchange" in executed_plan(WaterPoints(spark, awkward_dir).merged())
    points = WaterPoints(spark, bucketed_dir)
    for joined_df in (
        points.merged(),
        points.counted("left"),
        points.gaps("left"),
        points.examples(),
    ):
        assert "Exchange" not in executed_plan(joined_df)


@pytest.mark.parametrize(
    "job, sql",
    [
        (outcomes.status_scorecard, outcomes_sql.STATUS_SCORECARD_SQL),
        (profiles.preview, profiles_sql.PREVIEW_SQL),
        (cleaning.publish_clean_dataset, cleaning_sql.PUBLISH_CLEAN_DATASET_SQL),
        (streams.stream_join_labels, streams_sql.STREAM_JOIN_LABELS_SQL),
    ],
    ids=["report", "key lookup", "wide table", "stream"],
)
def test_results_are_unchanged(spark, as_if_large, awkward_dir, bucketed_dir, job, sql):
    assert_matches_sql(job(spark, bucketed_dir), sql, awkward_dir)


def test_copied_table_is_read_from_new_location(spark, tmp_path):
    original_dir = tmp_path / "original"
    copy_dir = tmp_path / "the team's copy"
    write_bucketed(spark.range(4), str(original_dir), "id", n_buckets=2)
    read_bucketed(spark, str(original_dir))
    shutil.copytree(original_dir, copy_dir)
    df = read_bucketed(spark, str(copy_dir))
    assert values(df, "id") == [0, 1, 2, 3]
    assert not any("original" in path for path in df.inputFiles())


def test_existing_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_bucketed(spark.range(4), str(tmp_path), "id", n_buckets=2)
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_bucketing_rejects_skewed_key(spark, as_if_large, tmp_path):
    tables = {
        "train_values": [form(1)],
        "train_labels": [label(1, "functional")] * 200_000,
    }
    source_dir = write_tables(tmp_path / "source", tables)
    with pytest.raises(DataCheckError, match="too many copies"):
        bucket_inputs(spark, source_dir, str(tmp_path / "bucketed"), n_buckets=2)
