"""CSV parsing tests. All CSV text, valid or malformed, is synthetic."""

import csv
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tapstand.sources import csv_files, csv_lines
from tapstand.sources.tables import read_table, write_table
from tests.sample_tables import EDGE_CASE_TEXTS
from tests.support import rows, table, values


def create_lines_df(spark, lines):
    return table(spark, "line_no long, line string", *enumerate(lines, start=2))


def reference_split_fields(line):
    """Parse an RFC 4180 line character by character. Return None if it is malformed."""
    fields, state = [""], "start"
    for char in line:
        if (char < " " and char not in "\t\r\n") or char == "\x7f":
            return None
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char in '"\r\n' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    if state == "quoted":
        return None
    return [None if field in csv_lines.MISSING_TOKENS else field for field in fields]


def test_split_fields_matches_reference_parser(spark):
    rng = random.Random(4)
    tokens = [*'""",,,aa \\\t\r\n\x01\x7f#é🚰', "NA", '""', '","']
    lines = ["".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(6000)]
    actual = values(
        csv_lines.split_fields(create_lines_df(spark, lines)), "fields", "line_no"
    )
    assert dict(zip(lines, actual)) == {
        line: reference_split_fields(line) for line in lines
    }


def test_long_quoted_field_is_not_truncated(spark):
    record = ['a "b", ' * 100_000, "x" * 500_000]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(record)
    assert (
        csv_lines.split_fields(create_lines_df(spark, [buffer.getvalue()]))
        .first()
        .fields
        == record
    )


def test_validate_lines_reports_first_rejection_reason(spark):
    expected = {
        "1,2.5,TRUE": ("accepted", None, None),
        '"+1",NA,': ("accepted", None, None),
        "": ("skipped", None, None),
        '1,"2': ("rejected", "malformed", None),
        ",x": ("rejected", "field_count", None),
        "None,x,x": ("rejected", "missing_id", None),
        "1.0,2,true": ("rejected", "bad_value", "id"),
        "1, 2,yes": ("rejected", "bad_value", "x"),
    }
    schema = StructType.fromDDL("id long, x double, ok boolean")
    validated_rows = csv_lines.validate_lines(
        create_lines_df(spark, expected), schema, "id"
    ).collect()
    assert {
        row.line: (row.outcome, row.reason, row.column_name) for row in validated_rows
    } == expected


@pytest.fixture
def csv_file(tmp_path):
    path = tmp_path / "forms.csv"
    path.write_text(
        "id,flow l.s,name,ok,day,blank\n"
        '1,NA,"a ""q"", b",True,2011-03-14,\n'
        "2,2,none,,2012-01-01,None\n"
        "3,2.5,0,false,,\n"
    )
    return str(path)


def test_read_csv_infers_types_and_reads_missing_tokens_as_null(spark, csv_file):
    df = csv_files.read_csv(spark, csv_file)
    assert [
        dtype for _, dtype in df.dtypes
    ] == "bigint double string boolean string double".split()
    assert rows(df) == [
        (1, None, 'a "q", b', True, "2011-03-14", None),
        (2, 2.0, "none", None, "2012-01-01", None),
        (3, 2.5, "0", False, None, None),
    ]


def test_read_csv_fails_on_type_mismatch(spark, csv_file):
    valid_df = csv_files.read_csv(
        spark, csv_file, StructType.fromDDL("day date, id int")
    )
    assert str(values(valid_df, "day")[0]) == "2011-03-14"
    with pytest.raises(PySparkException, match="is not bigint: 2.5"):
        csv_files.read_csv(
            spark, csv_file, StructType.fromDDL("`flow l.s` long")
        ).collect()


def test_value_type_census_counts_inferred_types(spark):
    df = table(spark, "x string", ("1",), ("2",), ("about 3",), (None,))
    expected = [("x", "integer", 2), ("x", "missing", 1), ("x", "string", 1)]
    assert rows(csv_files.value_type_census(df)) == expected


def test_read_csv_preserves_quoted_line_breaks_and_rejects_reordered_headers(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('name,population,gps_height\n"a\nb",20,1600\n')
    assert rows(csv_files.read_csv(spark, str(tmp_path))) == [("a\nb", 20, 1600)]
    (tmp_path / "b.csv").write_text("name,gps_height,population\nc,1600,20\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        csv_files.read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("file_format", ["parquet", "csv", "tsv"])
def test_edge_case_strings_and_extreme_numbers_round_trip(spark, tmp_path, file_format):
    numbers = [5e-324, 0.1 + 0.2, float("inf"), float("-inf"), None]
    data = [
        (text, 2**63 - 1 - i, numbers[i % 5])
        for i, text in enumerate(EDGE_CASE_TEXTS)
        if text != ""
    ]
    df = table(spark, "text string, id long, x double", *data)
    write_table(df, str(tmp_path / "out"), file_format)
    assert rows(
        read_table(spark, str(tmp_path / "out"), df.schema, file_format)
    ) == rows(df)
