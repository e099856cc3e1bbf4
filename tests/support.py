"""Helpers for building small DataFrames and comparing results."""

import math
from pathlib import Path

import duckdb
import pytest

from tapstand.schema import TABLE_SCHEMAS
from tapstand.sources.scratch import BROADCAST_BYTES_KEY
from tapstand.sources.tables import create_small_df

# Disable partition coalescing and broadcasts so small inputs exercise the large-data code paths.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES_KEY: "0",
}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def table(spark, schema, *records):
    """Create a DataFrame from the given rows, spread across several partitions."""
    return create_small_df(spark, records, schema).repartition(3)


def rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(df.collect())


def sort_rows(records):
    return sorted(map(tuple, records), key=_sort_key)


def values(df, name, order_by="id"):
    """Collect the values of column ``name``, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(order_by).collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert list(actual_row) == [_approx(value) for value in expected_row]
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(df.collect(), expected.fetchall())


def executed_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _approx(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
    return value


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [(i, value) for i, value in enumerate(row) if isinstance(value, float)]
    return non_floats, [
        (i, math.inf if math.isnan(v) else float(f"{v:.7g}")) for i, v in floats
    ]
