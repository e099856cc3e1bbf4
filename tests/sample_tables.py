"""Small input tables. All names, coordinates and malformed lines are synthetic test data."""

import csv
import io
import math
import random
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tapstand.schema import (
    CATEGORICAL_FEATURES,
    DATASET_SCHEMAS,
    STATUSES,
    TABLE_SCHEMAS,
    VALUES_SCHEMA,
)

EDGE_CASE_TEXTS = [
    *[None, "", " ", "nan", "NA", "none", "None", "missing", "unknown", "other"],
    *["0", "007", "True"],
    *[
        "Z",
        "a",
        "A",
        " a ",
        "#tap",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash",
        'end\\"',
        "it's",
    ],
    *[
        "tab\there",
        "two\nlines",
        "cr\rhere",
        "crlf\r\nhere",
        "\n",
        "${x}",
        "nul\x00",
        "\ufeffmark",
    ],
    *["caf\u00e9", "cafe\u0301", "\uff37ell", "\U0001f6b0 tap", "long note " * 700],
]

EDGE_CASE_INSTALLERS = [
    *[
        "Wellco",
        "wellco ",
        " WELLCO",
        "Wellca",
        "Welca",
        "Wellcao",
        "Bellcao",
        "Wellco\t",
    ],
    *["Aqua", "aqub", "\u00c5sel drill", "\u00e5sel drill", "sel drill"],
    *["Pump\U0001f6b0s", "Pumpas"],
    *["x" * 90 + "a", "x" * 90 + "b", "x" * 90, "Pupmas", "", " ", None, "missing"],
]

EDGE_CASE_DATES = [
    *[
        "2020-02-29",
        "2021-02-29",
        "2022-13-01",
        "14/03/2021",
        "2021-3-4",
        " 2021-03-04",
        "2021",
    ],
    *[
        "2021-03-04 ",
        "2021-03-04\n",
        "2021-03-04T10:00",
        "0000-01-01",
        "0202-05-06",
        "1582-10-10",
    ],
    *["9999-12-31", "\uff12021-03-04", "soon", "", None],
]

EDGE_CASE_STATUSES = [
    None,
    "Functional",
    "NON FUNCTIONAL",
    "functional ",
    "not visited",
    "",
    "missing",
]

EDGE_CASE_NUMBERS = {
    "amount_tsh": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        -1.0,
        -0.5,
        -9.0,
        350000.0,
    ],
    "gps_height": [None, 0, -90],
    "longitude": [None, math.nan, 0.0, -0.0, 180.0, -180.0, 180.5, math.inf],
    "latitude": [None, math.nan, 0.0, -1e-7, -99.0, 90.0, 21.0],
    "num_private": [None, 2**53, 2**53 + 1],
    "region_code": [None, -4, 2**40],
    "population": [None, -1, 0, 1, 100, 101, 500, 2000, 10000, 10001],
    "construction_year": [None, 0, -5, 1921, 1922, 1923, 2022, 2027],
}

EDGE_CASE_FIELDS = {
    "id": [
        "",
        "NA",
        '""',
        "x",
        "1.0",
        "+5",
        "-0",
        '"7"',
        "9223372036854775808",
        "\u0661",
    ],
    "amount_tsh": [
        *["1e3", "1E-2", ".5", "5.", "-.5e+1"],
        *["1e999", "inf", "Infinity", "NAN", "1d", "."],
    ],
    "gps_height": [
        "-9223372036854775808",
        "9223372036854775807",
        "0" * 30 + "1",
        "0x10",
        "1_0",
    ],
    "population": [
        " 12",
        "12 ",
        "\t12",
        '"1,200"',
        "1998.0",
        "about 200",
        "#N/A N/A",
        '"None"',
    ],
    "permit": ["TRUE", "fAlSe", "yes", "1", " true", "fal\u017fe", "<NA>"],
    "wpt_name": [
        *[
            '"a ""q"", b"',
            '""""',
            '"open',
            'in"side',
            '"a"b',
            ' "a"',
            '"a" ',
            "a\tb",
            "a\\",
        ],
        *[
            '"a\\"',
            "\u4e95\u6238",
            "\U0001f6b0",
            "a\x01b",
            "a\rb",
            '"a\rb"',
            "a\x7f",
            "a\u2028b",
        ],
        *["one,more", '"' + 'x"",' * 3000 + '"', "none", "na"],
    ],
}


def form(point_id, **overrides):
    """Build a water point record with default values and optional field overrides."""
    defaults = dict.fromkeys(CATEGORICAL_FEATURES, "plain") | {
        "id": point_id,
        "amount_tsh": 0.1,
        "date_recorded": "2022-06-15",
        "gps_height": 900,
        "longitude": 77.5,
        "latitude": -20.5,
        "num_private": 0,
        "region_code": 1,
        "district_code": 1,
        "population": 150,
        "public_meeting": True,
        "permit": False,
        "construction_year": 2000,
    }
    return {name: (defaults | overrides)[name] for name in VALUES_SCHEMA.names}


def label(point_id, status):
    return {"id": point_id, "status_group": status}


def make_visit(visit_id, offset_hours, point_id, status, **overrides):
    """Build a resurvey record saved ``offset_hours`` into 2024 (null timestamp if None)."""
    saved_at = (
        None
        if offset_hours is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=offset_hours)
    )
    return {"visit_id": visit_id, "saved_at": saved_at, "status_group": status} | form(
        point_id, **overrides
    )


def to_csv_line(record, **raw_fields):
    """Serialize a record as CSV, overriding ``raw_fields`` with raw, unquoted text."""
    fields = []
    for name, value in record.items():
        buffer = io.StringIO()
        csv.writer(buffer).writerow([value, ""])
        fields.append(raw_fields.get(name, buffer.getvalue().removesuffix(",\r\n")))
    return ",".join(fields)


def make_delivery(delivery_no, **lines_by_dataset):
    """Build the ``csv_lines`` rows for one delivery, including a header for each file."""
    records = []
    for dataset, lines in lines_by_dataset.items():
        header = ",".join(DATASET_SCHEMAS.get(dataset, VALUES_SCHEMA).names)
        for line_no, line in enumerate([header, *lines], start=1):
            records.append(
                {
                    "line_id": delivery_no * 100_000 + len(records),
                    "file_name": f"delivery_{delivery_no}/{dataset}.csv",
                    "dataset": dataset,
                    "line_no": line_no,
                    "line": line,
                }
            )
    return records


def awkward():
    """Build tables of a few hundred rows with dirty values, ties, extreme ids and a hot key."""
    rng = random.Random(11)
    ids = [*range(1, 240), -1, -1000, -1001, 2**53 + 1, 2**63 - 1, -(2**63)]
    forms = [_random_form(rng, point_id) for point_id in ids]
    labels = [label(i, _random_status(rng)) for i in [*ids[:5], *ids[12:], 900, 901]]
    labels[0] = label(ids[0], "Non Functional")
    test_forms = [_random_form(rng, point_id) for point_id in [3, *range(1000, 1060)]]
    test_forms[1] |= {"installer": "never seen", "basin": "never seen"}

    visits = []
    for visit_id in rng.sample(range(-50, 400), 200):
        fields = _random_form(rng, rng.choice([1, 1, 2, 2000, rng.randrange(200, 300)]))
        offset_hours = rng.choice([None, 0, 23.99, 24, 24, 100, 9000, -500_000.5])
        visits.append(
            make_visit(
                visit_id, offset_hours, fields.pop("id"), _random_status(rng), **fields
            )
        )

    tables = {
        "train_values": forms
        + forms[:1] * 110
        + forms[20:40]
        + [forms[50] | {"id": 700}],
        "train_labels": labels
        + labels[:1] * 4
        + labels[25:45]
        + [label(700, "functional")],
        "test_values": test_forms,
        "csv_lines": _make_edge_case_lines(forms, labels, test_forms),
        "resurveys": visits + visits[:1] * 60 + visits[10:30],
    }
    # Forms that differ only by null vs. NaN, or by the sign of zero, count as duplicates.
    for point_id, amount in enumerate([None, math.nan, 0.0, -0.0], start=800):
        tables["train_values"].append(form(point_id, amount_tsh=amount))
        tables["train_labels"].append(label(point_id, "functional"))
    for records in tables.values():
        rng.shuffle(records)
    return tables


def single():
    """Build tables with one water point each, so every column is constant or all null."""
    record = form(1, funder=None, num_private=None)
    lines = make_delivery(
        0, train_values=[to_csv_line(record)], train_labels=["1,functional"]
    )
    return {
        "train_values": [record],
        "train_labels": [label(1, "functional")],
        "test_values": [form(2, population=7)],
        "csv_lines": lines + make_delivery(1, test_values=[to_csv_line(form(2))]),
        "resurveys": [make_visit(1, 5, 1, "non functional")],
    }


def empty():
    return {name: [] for name in TABLE_SCHEMAS}


def write_tables(data_dir, tables):
    """Append one Parquet file to each table's directory and return the data directory."""
    for name, records in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(table, table_dir / f"part-{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def _random_status(rng):
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_STATUSES)
    return rng.choices(STATUSES, weights=[5, 2, 4])[0]


def _random_form(rng, point_id):
    def sample_value(typical, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.25 else typical

    fields = {
        name: sample_value(rng.choice("pqr"), EDGE_CASE_TEXTS)
        for name in CATEGORICAL_FEATURES
    }
    typical_numbers = {
        "amount_tsh": rng.choice([0.0, 0.0, 5.0, 20.5, 500.0]),
        "gps_height": rng.randrange(2000),
        "longitude": 77 + rng.randrange(8) / 4,
        "latitude": -20 - rng.randrange(8) / 4,
        "num_private": 0,
        "region_code": rng.randrange(3),
        "population": rng.randrange(700),
        "construction_year": rng.randrange(1990, 2020),
    }
    fields |= {
        name: sample_value(typical, EDGE_CASE_NUMBERS[name])
        for name, typical in typical_numbers.items()
    }
    fields |= {
        "date_recorded": sample_value(
            f"202{rng.randrange(1, 4)}-06-15", EDGE_CASE_DATES
        ),
        "installer": rng.choice(EDGE_CASE_INSTALLERS),
        "management": sample_value(rng.choice(["p", "q", None]), EDGE_CASE_TEXTS),
        "public_meeting": rng.choice([True, False, None]),
        "permit": rng.choice([True, None]),
        "recorded_by": "plain",
        "scheme_name": None,
    }
    return form(point_id, **fields)


def _make_edge_case_lines(forms, labels, test_forms):
    valid_line = to_csv_line(form(5))
    edge_case_lines = [
        to_csv_line(form(5), **{name: raw})
        for name in EDGE_CASE_FIELDS
        for raw in EDGE_CASE_FIELDS[name]
    ]
    edge_case_lines += [
        "",
        " ",
        ",",
        '"',
        valid_line + ",",
        valid_line[:50],
        valid_line + "\r",
        "," * 39,
        valid_line,
        valid_line,
    ]
    edge_case_lines.append(to_csv_line(form(5), id="", population="x"))
    edge_case_lines.append(to_csv_line(form(5), permit="x", population="x"))
    bad_labels = [
        "5",
        "5,a,b",
        ",functional",
        "x,functional",
        '5,"open',
        "5,NA",
        '"5",""',
        "",
    ]
    return [
        *make_delivery(
            0,
            train_values=[to_csv_line(record) for record in forms],
            train_labels=bad_labels,
            test_values=[to_csv_line(record) for record in test_forms],
        ),
        *make_delivery(
            1,
            train_values=edge_case_lines,
            train_labels=[to_csv_line(record) for record in labels],
        ),
        *make_delivery(2, test_values=[], notes=[valid_line]),
    ]
