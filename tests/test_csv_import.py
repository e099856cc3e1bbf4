"""CSV import tests. All files, valid or malformed, are synthetic."""

import csv
import io
import random

import pytest

from tapstand.plans import importing
from tapstand.schema import VALUES_SCHEMA
from tapstand.session import temporary_settings
from tapstand.sources.csv_records import list_uploads, read_records
from tapstand.sources.outputs import Output
from tests.sample_tables import form
from tests.support import rows

LABEL_HEADER = "id,status_group\n"


def write_uploads(upload_dir, files):
    for name, text in files.items():
        (upload_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (upload_dir / name).write_bytes(text.encode())
    return str(upload_dir)


def to_csv(records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue()


def test_file_name_must_match_exactly_one_dataset(spark, tmp_path):
    expected = {
        "test/train_values_latest.csv": ("train_values", None),
        "TRAINING set LABELS.CSV": ("train_labels", None),
        "values-test (2).csv": ("test_values", None),
        "latest_values.csv": (None, "unknown_dataset"),
        "train_and_test_values.csv": (None, "ambiguous_name"),
        "train_values.csv.bak": (None, "not_csv"),
        "._train_values.csv": (None, "hidden_name"),
    }
    upload_dir = write_uploads(tmp_path, dict.fromkeys(expected, "x"))
    uploads_df = list_uploads(
        spark, upload_dir, ["train_values", "train_labels", "test_values"]
    )
    assert {
        name: tuple(classification) for name, *classification in uploads_df.collect()
    } == expected


def test_records_are_numbered_across_splits_and_preserve_line_breaks(
    spark, tmp_path, any_size
):
    rng = random.Random(6)
    tokens = [*'aé",\n\n', "\r\n", "long" * 30, "\n" * 80]
    files = {
        name: [
            [str(n), "".join(rng.choices(tokens, k=n % 7))] for n in range(n_records)
        ]
        for name, n_records in {"a b/[1]+100%.csv": 300, "{b}.csv": 50}.items()
    }
    upload_dir = write_uploads(
        tmp_path / "my uploads",
        {name: to_csv(records) for name, records in files.items()},
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        actual = read_records(spark, upload_dir, list(files)).drop("n_lines").collect()
    assert sorted(actual) == [
        (name, record_no, to_csv([record]).removesuffix("\r\n"))
        for name, records in files.items()
        for record_no, record in enumerate(records, start=1)
    ]


def test_unterminated_quote_does_not_buffer_rest_of_file(spark, tmp_path):
    upload_dir = write_uploads(tmp_path, {"a.csv": 'id\n"open\n' + "more\n" * 500})
    records_df = read_records(spark, upload_dir, ["a.csv"], max_bytes=1000)
    assert rows(records_df) == [("a.csv", 1, "id", 1), ("a.csv", 2, '"open', 501)]


def test_every_file_and_record_is_accounted_for(spark, tmp_path):
    point = form(1, population=20, gps_height=1600, wpt_name='two\r\n"lines",\n')
    files = {
        f"{name}/train_values_latest.csv": to_csv(
            [header, [point[field] for field in header]]
        )
        for name, header in {
            "a": VALUES_SCHEMA.names,
            "b": VALUES_SCHEMA.names[::-1],
        }.items()
    }
    files["TRAIN_LABELS.CSV"] = (
        '﻿"status_group","id"\nNA,7\n\nNA,7\nx,1.5\nx,\nx\nx,"cut\noff'
    )
    files |= {
        "train_labels_old.csv": "id,status\n1,x\n",
        "train_labels_blank.csv": LABEL_HEADER,
    }
    files |= {
        "train_labels_twice.csv": "id,status_group,id\n",
        "test_values.csv": "",
        "notes": "x",
    }
    output = Output(spark, str(tmp_path / "output"))
    imported_df = importing.import_csv(
        spark, write_uploads(tmp_path / "in", files), output.folder
    )

    forms_df = imported_df.filter("dataset = 'train_values'").select(
        VALUES_SCHEMA.names
    )
    assert [row.asDict() for row in forms_df.collect()] == [point, point]
    labels_df = imported_df.filter("dataset = 'train_labels'").select(
        "record_no", "id", "status_group"
    )
    assert rows(labels_df) == [(2, 7, None), (4, 7, None)]
    assert rows(output.read("quarantine").select("record_no", "reason")) == [
        (5, "bad_value"),
        (6, "missing_id"),
        (7, "field_count"),
        (8, "malformed"),
    ]
    assert rows(output.read("unread_files")) == [
        ("notes", "not_csv"),
        ("test_values.csv", "empty"),
        ("train_labels_old.csv", "wrong_header"),
        ("train_labels_twice.csv", "wrong_header"),
    ]
    assert rows(output.read("ledger")) == [
        ("TRAIN_LABELS.CSV", 2, 2, 4),
        ("a/train_values_latest.csv", 1, 1, 0),
        ("b/train_values_latest.csv", 1, 1, 0),
        ("train_labels_blank.csv", 1, 0, 0),
    ]


def test_interrupted_import_publishes_nothing_and_can_be_rerun(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    (tmp_path / "in").mkdir()
    upload_dir = str(tmp_path / "in")
    output = Output(spark, str(tmp_path / "output"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(importing, "load_deliveries", raise_interrupted)
        importing.import_csv(spark, upload_dir, output.folder)
    assert output.current() is None
    assert importing.import_csv(spark, upload_dir, output.folder).collect() == []
