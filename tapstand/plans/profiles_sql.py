"""DuckDB reference queries for the ``profiles`` jobs that return exact results."""

from tapstand.plans.inputs_sql import (
    AS_TEXT,
    FINITE_OR_NULL,
    IS_MISSING,
    LEFT_MERGED,
    MERGED,
    NAN_AS_NULL,
    cells,
    format_columns,
    place,
)
from tapstand.schema import (
    CATEGORICAL_FEATURES,
    LABEL,
    LABELS_SCHEMA,
    NUMERIC_FEATURES,
    VALUES_SCHEMA,
)

_MERGED_FIELDS = [*VALUES_SCHEMA, LABELS_SCHEMA[LABEL]]
_NAMES = [field.name for field in _MERGED_FIELDS]
_TYPES = [field.dataType.simpleString() for field in _MERGED_FIELDS]


def column_profile(table: str, n_columns: int) -> str:
    """Build a query that profiles the first ``n_columns`` non-id columns of a merged table."""
    names = _NAMES[1 : n_columns + 1]
    dtypes = _TYPES[1 : n_columns + 1]
    categorical_cols = [
        name for name in names if name in (*CATEGORICAL_FEATURES, LABEL)
    ]
    return f"""
    WITH numbers AS (
        SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
               min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
               quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
               max(value) AS max_value
        FROM {cells(table, NUMERIC_FEATURES, FINITE_OR_NULL)} GROUP BY column_name),
    texts AS (
        SELECT column_name, sum(uses) AS n, count(*) AS n_distinct,
               first(value ORDER BY uses DESC, value) AS top_value, max(uses) AS top_count
        FROM (SELECT column_name, value, count(*) AS uses FROM {cells(table, categorical_cols, AS_TEXT)}
              WHERE value IS NOT NULL GROUP BY ALL)
        GROUP BY column_name)
    SELECT column_name, column_no, data_type, coalesce(n, 0)::BIGINT AS n_present,
           (SELECT count(*) FROM {table}) - n_present AS n_missing,
           mean, std, min_value, q1, median, q3, max_value,
           if(data_type IN ('string', 'boolean'), coalesce(n_distinct, 0), NULL) AS n_distinct,
           top_value, top_count
    FROM (SELECT unnest({names}) AS column_name, unnest({dtypes}) AS data_type,
                 unnest(range(1, {n_columns + 1}))::INTEGER AS column_no)
    LEFT JOIN (FROM numbers UNION ALL BY NAME FROM texts) USING (column_name)
    """


def _overview_sql(name: str, table: str, fields: list) -> str:
    dtypes = [field.dataType.simpleString() for field in fields]
    reported_dtypes = ("bigint", "double", "string", "boolean")
    missing_counts = format_columns(
        f"count(*) FILTER ({IS_MISSING})", [field.name for field in fields]
    )
    return f"""
    SELECT '{name}' AS table_name, n_rows, {len(fields)} AS n_columns,
           {", ".join(f"{dtypes.count(dtype)} AS n_{dtype}" for dtype in reported_dtypes)},
           len([n FOR n IN gaps IF n > 0])::INTEGER AS n_columns_with_missing,
           list_sum(gaps)::BIGINT AS n_missing_cells
    FROM (SELECT count(*) AS n_rows, [{missing_counts}] AS gaps FROM {table})
    """


DATASET_PROFILE_SQL = column_profile(LEFT_MERGED, 40)

TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    [
        _overview_sql("train_values", "train_values", VALUES_SCHEMA.fields),
        _overview_sql("train_labels", "train_labels", LABELS_SCHEMA.fields),
        _overview_sql("test_values", "test_values", VALUES_SCHEMA.fields),
        _overview_sql("merged", MERGED, _MERGED_FIELDS),
    ]
)

PREVIEW_SQL = f"SELECT * REPLACE ({NAN_AS_NULL}) FROM {MERGED} ORDER BY id LIMIT 5"

COLUMN_INFO_SQL = f"""
SELECT unnest(range(1, {len(_NAMES) + 1}))::INTEGER AS column_no, unnest({_NAMES}) AS column_name,
       unnest({_TYPES}) AS data_type, unnest([{format_columns("count({c})", _NAMES)}]) AS n_present
FROM (SELECT * REPLACE ({NAN_AS_NULL}) FROM {MERGED})
"""

DESCRIBE_NUMERIC_SQL = f"""
SELECT column_name, n_present, mean, std, min_value, q1, median, q3, max_value
FROM ({column_profile(MERGED, 40)}) WHERE data_type IN ('bigint', 'double')
"""

DESCRIBE_CATEGORICAL_SQL = f"""
SELECT column_name, n_present, n_distinct, top_value, top_count
FROM ({column_profile(MERGED, 40)}) WHERE data_type IN ('string', 'boolean')
"""

DESCRIBE_ALL_SQL = column_profile("test_values", 39)

CARDINALITY_SQL = f"""
SELECT *, {place("n_distinct DESC, column_name")} FROM (
    SELECT unnest({_NAMES}) AS column_name,
           unnest([{format_columns("count(DISTINCT {c})", _NAMES)}]) AS n_distinct
    FROM (SELECT * REPLACE ({NAN_AS_NULL}) FROM {MERGED}))
"""
