"""Tests that streaming jobs match batch results regardless of input arrival or interruptions."""

import os
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tapstand.plans.ingest_sql import CSV_REJECTS_SQL, INGEST_SURVEY_CSV_SQL
from tapstand.schema import VALUES_SCHEMA
from tapstand.session import temporary_settings
from tapstand.sources.outputs import Output
from tapstand.streaming import jobs, jobs_sql
from tapstand.streaming.runner import BATCH_BYTES_KEY
from tapstand.streaming.state import publish_latest
from tests.sample_tables import awkward, form, label, make_visit, write_tables
from tests.support import assert_matches_sql, rows, values

STATEFUL_JOBS = {
    "stream_ingest_csv": ["csv_lines"],
    "stream_join_labels": ["train_values", "train_labels"],
    "stream_status_scorecard": ["resurveys"],
    "stream_quality_monitor": ["resurveys"],
}


@contextmanager
def stopping(monkeypatch, after_publishing):
    """Make the next micro-batch fail just before, or just after, its output is published."""
    original_publish = Output.publish

    @contextmanager
    def failing_publish(self, number=None):
        with original_publish(self, number) as staged:
            yield staged
            if not after_publishing:
                raise InterruptedError
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Output, "publish", failing_publish)
        yield


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_incremental_runs_match_batch_after_failure_recovery(
    spark, tmp_path, monkeypatch, name
):
    job, tables = getattr(jobs, name), awkward()
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    for batch_idx in range(3):
        write_tables(
            data_dir, {t: tables[t][batch_idx::3] for t in STATEFUL_JOBS[name]}
        )
        if batch_idx:
            with stopping(monkeypatch, after_publishing=batch_idx == 1):
                job(spark, data_dir, output_dir)
        result = job(spark, data_dir, output_dir)
        assert_matches_sql(result, getattr(jobs_sql, f"{name.upper()}_SQL"), data_dir)


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "resurveys.parquet").mkdir()
    run = partial(
        jobs.stream_quality_monitor, spark, str(tmp_path), str(tmp_path / "output")
    )
    assert run().count() == 0
    write_tables(tmp_path, {"resurveys": [make_visit(1, 0, 1, None)]})
    assert values(run(), "n_visits", "saved_on") == [1]
    assert list(tmp_path.glob("output/_progress/state/**/*.changelog"))


def test_stream_processes_files_regardless_of_age(spark, tmp_path):
    run = partial(
        jobs.stream_quality_monitor, spark, str(tmp_path), str(tmp_path / "output")
    )
    write_tables(tmp_path, {"resurveys": [make_visit(1, 0, 1, None)]})
    run()
    write_tables(tmp_path / "found", {"resurveys": [make_visit(2, 0, 1, None)]})
    (old_file,) = tmp_path.glob("found/*/*.parquet")
    os.utime(old_file, (1e9, 1e9))
    old_file.rename(tmp_path / "resurveys.parquet" / old_file.name)
    assert values(run(), "n_visits", "saved_on") == [2]


def test_join_evicts_matched_forms_from_state_within_run_and_still_deduplicates(
    spark, tmp_path
):
    output = Output(spark, str(tmp_path / "output"))
    run = partial(jobs.stream_join_labels, spark, str(tmp_path), output.folder)
    for new_id in (3, 4, 5):
        labels = [label(1, None), label(new_id, None)]
        forms = [form(1), form(2), form(new_id)]
        write_tables(tmp_path, {"train_values": forms, "train_labels": labels})
    with temporary_settings(spark, {BATCH_BYTES_KEY: "1"}):
        assert values(run(), "id") == [1, 3, 4, 5]

    state_df = spark.read.format("statestore").load(f"{output.folder}/_progress")
    buffered_df = state_df.filter("contains(to_json(value), 'basin')")
    assert state_df.count() == 5 and rows(buffered_df.select("key.id")) == [(2,)]
    run()
    assert output.current().number == 4
    write_tables(tmp_path, {"train_values": forms, "train_labels": labels})
    assert values(run(), "id") == [1, 3, 4, 5]


def test_accepted_and_quarantined_lines_accumulate_across_batches(spark, tmp_path):
    lines = awkward()["csv_lines"]
    data_dir = str(tmp_path / "data")
    for batch_idx in range(2):
        write_tables(data_dir, {"csv_lines": lines[batch_idx::2]})
    output = Output(spark, str(tmp_path / "output"))
    with temporary_settings(spark, {BATCH_BYTES_KEY: "1"}):
        jobs.stream_ingest_csv(spark, data_dir, output.folder)

    assert len(list(output.history())) == 2
    accepted = output.read_appended("train_values/outcome=accepted").select(
        "line_id", *VALUES_SCHEMA.names
    )
    expected = f"SELECT * EXCLUDE (dataset) FROM ({INGEST_SURVEY_CSV_SQL}) WHERE dataset ^@ 'train'"
    assert_matches_sql(accepted, expected, data_dir)
    assert_matches_sql(
        output.read_appended("quarantine").drop("line"), CSV_REJECTS_SQL, data_dir
    )


def test_publish_latest_emits_only_changes_to_latest_records(spark, tmp_path):
    output = Output(spark, str(tmp_path / "output"))
    changes = []
    batches = [
        [(1, 5), (2, 1)],
        [(1, 3), (3, 4)],
        [(2, 7)],
        [(1, 5), (1, 6), (3, 2), (2, 7)],
    ]
    for batch_idx, batch in enumerate(batches):
        path = tmp_path / f"{batch_idx}.csv"
        path.write_text("\n".join(f"{key},{version}" for key, version in batch))
        os.utime(path, (1e9 + batch_idx, 1e9 + batch_idx))
    reader = spark.readStream.option("maxFilesPerTrigger", 1)
    stream = reader.csv(f"{tmp_path}/*.csv", "id int, version int")
    publish_latest(
        stream, "id", ["version"], output, lambda df, _: changes.append(rows(df))
    )
    assert changes == [
        [(1, 5, 1), (2, 1, 1)],
        [(3, 4, 1)],
        [(2, 1, -1), (2, 7, 1)],
        [(1, 5, -1), (1, 6, 1)],
        [],
    ]


def test_stream_encoding_is_stable_when_training_data_changes(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    for point_id, basin in enumerate(["b", "a"]):
        forms = [form(point_id, basin=basin)]
        write_tables(
            data_dir, {"train_values": forms, "train_labels": [label(point_id, None)]}
        )
        write_tables(data_dir, {"test_values": forms})
        encoded_df = jobs.stream_encode(spark, str(data_dir), output_dir)
    assert values(encoded_df, "basin") == [0, -1]
