"""DuckDB reference queries for the ``ingest`` jobs."""

from tapstand.plans.inputs_sql import NAN_AS_NULL, format_columns
from tapstand.schema import DATASET_SCHEMAS, MEASURES, VALUES_SCHEMA
from tapstand.sources.csv_lines import MISSING_TOKENS

_TEXT_CHARS = r"\t\x20\x21\x23-\x2B\x2D-\x7E\x{80}-\x{10FFFF}"
_FIELD_PATTERN = rf'(?:"(?:[{_TEXT_CHARS},\r\n]|"")*"|[{_TEXT_CHARS}]*)'
_IS_DECIMAL = (
    r"(regexp_full_match({c}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND coalesce(isfinite(TRY_CAST({c} AS DOUBLE)), false))"
)
_DECLARED_COLUMNS = ", ".join(
    str((dataset, len(schema), column_no, field.name, field.dataType.simpleString()))
    for dataset, schema in DATASET_SCHEMAS.items()
    for column_no, field in enumerate(schema, start=1)
)
_TYPED_COLUMNS = ", ".join(
    f"TRY_CAST(fields[{column_no}] AS {field.dataType.simpleString()}) AS {field.name}"
    for column_no, field in enumerate(VALUES_SCHEMA, start=1)
)

VALIDATED_LINES = f"""
WITH declared(dataset, width, column_no, column_name, data_type) AS (VALUES {_DECLARED_COLUMNS}),
split AS (
    SELECT *, regexp_full_match(line, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') AS well_formed,
           [if(text IN {MISSING_TOKENS}, NULL, text) FOR text IN
               [if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw) FOR raw IN
                   regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)]] AS fields
    FROM csv_lines JOIN (SELECT DISTINCT dataset, width FROM declared) USING (dataset)
    WHERE line_no != 1 AND line != ''),
records AS (SELECT * FROM split WHERE well_formed AND len(fields) = width),
kinds AS (
    SELECT line_id, dataset, column_no, column_name, data_type, fields[column_no] AS field,
           CASE WHEN field IS NULL THEN 'missing'
                WHEN regexp_full_match(field, '[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]')
                     THEN 'boolean'
                WHEN regexp_full_match(field, '[+-]?[0-9]+')
                     AND TRY_CAST(field AS BIGINT) IS NOT NULL THEN 'integer'
                WHEN {_IS_DECIMAL.format(c="field")} THEN 'float'
                ELSE 'string' END AS kind
    FROM records JOIN declared USING (dataset)),
misfits AS (
    SELECT line_id, arg_min(column_name, column_no) AS misfit
    FROM kinds
    WHERE kind != 'missing' AND data_type != 'string' AND (data_type, kind) NOT IN
          (('boolean', 'boolean'), ('bigint', 'integer'),
           ('double', 'integer'), ('double', 'float'))
    GROUP BY line_id),
checked AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                   WHEN len(fields) != width THEN 'field_count'
                   WHEN fields[1] IS NULL THEN 'missing_id'
                   WHEN misfit IS NOT NULL THEN 'bad_value' END AS reason
    FROM split LEFT JOIN misfits USING (line_id)),
forms AS (
    SELECT line_id, dataset, {_TYPED_COLUMNS}
    FROM checked WHERE reason IS NULL AND dataset != 'train_labels')
"""

INGEST_SURVEY_CSV_SQL = f"{VALIDATED_LINES} SELECT * FROM forms"

LOAD_AND_MERGE_SQL = f"""{VALIDATED_LINES}
SELECT f.line_id AS value_line_id, l.line_id AS label_line_id, f.* EXCLUDE (line_id, dataset),
       l.fields[2] AS status_group
FROM forms f JOIN checked l ON f.id = TRY_CAST(l.fields[1] AS BIGINT)
WHERE f.dataset = 'train_values' AND l.dataset = 'train_labels' AND l.reason IS NULL
"""

CSV_REJECTS_SQL = f"""{VALIDATED_LINES}
SELECT line_id, file_name, line_no, reason, if(reason = 'bad_value', misfit, NULL) AS column_name
FROM checked WHERE reason IS NOT NULL
"""

INFER_CSV_SCHEMA_SQL = f"""{VALIDATED_LINES}
SELECT dataset, column_name, column_no,
       CASE WHEN count(*) FILTER (kind != 'missing') = 0 THEN 'double'
            WHEN bool_and(kind IN ('missing', 'boolean')) THEN 'boolean'
            WHEN bool_and(kind IN ('missing', 'integer')) THEN 'bigint'
            WHEN bool_and(kind IN ('missing', 'integer', 'float')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (kind = 'missing') AS n_missing
FROM declared LEFT JOIN kinds USING (dataset, column_name, column_no)
GROUP BY dataset, column_name, column_no
"""

VALUE_TYPE_CENSUS_SQL = f"""{VALIDATED_LINES}
SELECT dataset, column_name, kind, count(*) AS n FROM kinds GROUP BY ALL
"""

TO_NUMERIC_SQL = f"""{VALIDATED_LINES}
SELECT line_id, {format_columns(f"if({_IS_DECIMAL}, TRY_CAST({{c}} AS DOUBLE), NULL) AS {{c}}", MEASURES)}
FROM (SELECT line_id,
             {", ".join(f"trim(fields[{VALUES_SCHEMA.names.index(c) + 1}], ' ') AS {c}" for c in MEASURES)}
      FROM records WHERE dataset != 'train_labels')
"""

_TEXT_COLUMNS = [
    field.name for field in VALUES_SCHEMA if field.dataType.simpleString() == "string"
]

WRITE_TABLE_SQL = f"""
SELECT unnest(['parquet', 'csv']) AS file_format,
       * REPLACE ({NAN_AS_NULL}, {format_columns("nullif({c}, '') AS {c}", _TEXT_COLUMNS)})
FROM train_values
"""
