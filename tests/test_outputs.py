import os
from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tapstand.session import run_concurrently, temporary_settings
from tapstand.sources import scratch
from tapstand.sources.outputs import STREAM_PROGRESS_DIR, Output
from tests.support import executed_plan, values


def test_rerun_replaces_output_and_interrupted_run_leaves_it_unchanged(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.read("numbers")
    for n in (3, 2):
        with output.publish() as draft:
            draft.write("numbers", spark.range(n))
            draft.report(n=n)
    with pytest.raises(InterruptedError), output.publish() as draft:
        draft.write("numbers", spark.range(9))
        raise InterruptedError
    assert values(output.read("numbers"), "id") == [0, 1]
    assert output.current().read_report() == {"n": 2}
    assert values(output.read_appended("numbers"), "id") == [0, 0, 1, 1, 2]


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with Output(spark, str(tmp_path)).publish() as draft:
        draft.write("numbers", spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_publish_once_reruns_only_when_input_or_settings_change(spark, tmp_path):
    source = tmp_path / "input"
    source.mkdir()
    output = Output(spark, str(tmp_path / "output"))
    runs = []
    for settings in ("a", "a", "b"):
        output.publish_once([str(source)], runs.append, settings)
    assert len(runs) == 2
    (source / "late file").write_text("x")
    assert output.publish_once([str(source)], runs.append, "b").number == 3


def test_publish_once_reruns_when_nested_file_is_rewritten_with_same_size(
    spark, tmp_path
):
    nested_file = tmp_path / "input" / "region=1" / "part"
    nested_file.parent.mkdir(parents=True)
    output = Output(spark, str(tmp_path / "output"))
    runs = []
    for offset_seconds, text in enumerate(["old", "new"]):
        nested_file.write_text(text)
        os.utime(nested_file, (1e9 + offset_seconds, 1e9 + offset_seconds))
        output.publish_once([str(tmp_path / "input")], runs.append)
    assert len(runs) == 2


def test_old_and_interrupted_runs_expire_except_for_streaming_output(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    run_dirs = []
    for interrupted in (False, True, False, False, True):
        with suppress(InterruptedError), output.publish() as draft:
            run_dirs.append(draft.folder)
            draft.write("numbers", spark.range(1))
            if interrupted:
                raise InterruptedError
    assert output.expired(keep=2) == run_dirs[:2]
    assert output.expired() == sorted(run_dirs[:3])
    assert all(map(os.path.isdir, run_dirs))
    (tmp_path / STREAM_PROGRESS_DIR).mkdir()
    assert output.expired() == []


def test_rolling_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpoint = scratch.make_rolling_checkpointer()
    df = checkpoint(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_dirs = set(checkpoint_dir.iterdir())
    for _ in range(3):
        df = checkpoint(df.selectExpr("id + 1 AS id"))
    assert (
        values(df, "id") == [3, 4, 5]
        and len(set(checkpoint_dir.iterdir()) - existing_dirs) == 1
    )


def test_checkpoint_truncates_lineage_and_staged_checkpoint_is_deleted_on_exit(spark):
    checkpointed_df = scratch.checkpoint(spark.range(5).distinct())
    assert "Aggregate" not in executed_plan(checkpointed_df)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.is_relative_to(
        urlparse(scratch.get_checkpoint_dir(spark)).path
    )

    existing_dirs = set(checkpoint_dir.iterdir())
    with scratch.staged(checkpointed_df.filter("id < 3")) as staged_df:
        (staged_dir,) = set(checkpoint_dir.iterdir()) - existing_dirs
        assert values(staged_df, "id") == [0, 1, 2]
    assert not staged_dir.exists() and checkpointed_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("limit, expected", [(100_000, True), (5_000, False)])
def test_broadcast_if_small_respects_byte_threshold(
    spark, as_if_large, limit, expected
):
    wide_rows = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    with temporary_settings(spark, {scratch.BROADCAST_BYTES_KEY: str(limit)}):
        joined = spark.range(100).join(scratch.broadcast_if_small(wide_rows), "id")
    assert ("BroadcastHashJoin" in executed_plan(joined)) == expected


def test_concurrent_tasks_inherit_local_properties_and_propagate_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("tapstand.test", "inherited")
    actual = run_concurrently(
        spark, {"a": lambda: context.getLocalProperty("tapstand.test")}
    )
    assert actual == {"a": "inherited"}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": spark.range(3).count, "broken": lambda: 1 / 0})
