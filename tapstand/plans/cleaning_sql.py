"""DuckDB reference queries for the ``cleaning`` jobs."""

from tapstand.plans.cleaning import REDUNDANT
from tapstand.plans.inputs_sql import (
    AGE_AT_VISIT,
    AS_TEXT,
    ZERO_FILLED,
    MERGED,
    NAN_AS_NULL,
    POPULATION_GROUP,
    PUMP_AGE,
    RECORDED_ON,
    format_columns,
)
from tapstand.schema import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    ZERO_SENTINEL_COLUMNS,
)

_FILLED_FEATURES = ", ".join(
    [
        format_columns(ZERO_FILLED + " AS {c}", NUMERIC_FEATURES),
        format_columns(
            f"coalesce({AS_TEXT}, 'missing') AS {{c}}", CATEGORICAL_FEATURES
        ),
    ]
)

ANALYSIS_TABLE_SQL = f"""
SELECT * EXCLUDE ({format_columns("{c}", REDUNDANT)})
         REPLACE ({format_columns("nullif({c}, 0) AS {c}", ZERO_SENTINEL_COLUMNS)},
                  coalesce(management, 'unknown') AS management,
                  lower(status_group) AS status_group, {RECORDED_ON} AS date_recorded),
       if(lower(status_group) = 'non functional', 1, 0) AS is_failed,
       {POPULATION_GROUP} AS pop_group, {PUMP_AGE} AS pump_age
FROM (SELECT * REPLACE ({NAN_AS_NULL}) FROM {MERGED})
"""

PUBLISH_CLEAN_DATASET_SQL = f"""
SELECT * EXCLUDE (id, recorded_by, scheme_name, date_recorded) FROM (
    SELECT * REPLACE ({_FILLED_FEATURES}),
           coalesce(year({RECORDED_ON}), 0)::INTEGER AS year_recorded,
           coalesce(month({RECORDED_ON}), 0)::INTEGER AS month_recorded
    FROM (SELECT DISTINCT * FROM {MERGED} WHERE status_group IS NOT NULL))
"""

CLEAN_DATA_SQL = f"""
SELECT 'train' AS dataset,
       * REPLACE ({_FILLED_FEATURES}, coalesce(status_group, 'missing') AS status_group)
FROM {MERGED}
UNION ALL
SELECT 'test', * REPLACE ({_FILLED_FEATURES}), NULL FROM test_values
"""

DEDUPLICATE_SQL = f"""
SELECT min(id) AS id, * EXCLUDE (id), count(*) AS n_copies
FROM (SELECT * REPLACE ({NAN_AS_NULL}) FROM train_values) GROUP BY ALL
"""

DATE_PARTS_AND_AGES_SQL = f"""
SELECT id, {RECORDED_ON} AS recorded_on, year(recorded_on)::INTEGER AS year_recorded,
       month(recorded_on)::INTEGER AS month_recorded, 2026 - construction_year AS age_in_2026,
       {AGE_AT_VISIT} AS age_at_visit, {PUMP_AGE} AS valid_age
FROM train_values
"""

# DuckDB's levenshtein counts bytes, so it is only a prefilter; edits are verified by code point.
MERGE_NAME_VARIANTS_SQL = """
WITH RECURSIVE names AS (
    SELECT installer, count(*) AS n_rows,
           translate(trim(installer, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS form
    FROM train_values WHERE installer IS NOT NULL GROUP BY installer),
forms AS (SELECT DISTINCT form FROM names WHERE length(form) >= 6),
shortlist AS MATERIALIZED (
    SELECT a.form AS a, b.form AS b FROM forms a JOIN forms b
    ON length(a.form) - length(b.form) IN (0, 1) AND levenshtein(a.form, b.form) BETWEEN 1 AND 4),
links AS (
    SELECT unnest([a, b]) AS form, unnest([b, a]) AS other FROM shortlist
    WHERE list_bool_or([left(a, i) || substr(a, i + 2)
                        = if(length(a) = length(b), left(b, i) || substr(b, i + 2), b)
                        FOR i IN range(length(a))])),
reached(form, member) AS (
    SELECT form, form FROM names
    UNION SELECT reached.form, links.other FROM reached JOIN links ON reached.member = links.form)
SELECT installer, n_rows,
       first(installer) OVER (PARTITION BY lowest ORDER BY n_rows DESC, installer) AS canonical,
       count(*) OVER (PARTITION BY lowest) AS group_names,
       (sum(n_rows) OVER (PARTITION BY lowest))::BIGINT AS group_rows
FROM names JOIN (SELECT form, min(member) AS lowest FROM reached GROUP BY form) USING (form)
"""
