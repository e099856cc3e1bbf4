"""DuckDB SQL reference queries for the ``audits`` jobs."""

from tapstand.plans.audits import FOLLOWS_FROM, OFTEN_ZERO
from tapstand.plans.inputs_sql import (
    AGE_AT_VISIT,
    AS_TEXT,
    IS_MISSING,
    LEFT_MERGED,
    HAS_VALID_COORDINATES,
    MERGED,
    NAN_AS_NULL,
    POINTS,
    RECORDED_ON,
    cells,
    haversine_km,
    place,
)
from tapstand.schema import CATEGORICAL_FEATURES, FEATURES, LABEL, STATUSES

VALIDATE_SURVEY_SQL = f"""
WITH forms AS (SELECT * REPLACE ({NAN_AS_NULL}) FROM {LEFT_MERGED})
SELECT id, 'bad_date' AS rule_name FROM forms WHERE {RECORDED_ON} IS NULL
UNION SELECT id, 'bad_age' FROM forms WHERE {AGE_AT_VISIT} NOT BETWEEN 0 AND 100
UNION SELECT id, 'no_position' FROM forms WHERE coalesce(longitude, 0) = 0 OR latitude IS NULL
UNION SELECT id, 'bad_position' FROM forms
      WHERE longitude NOT BETWEEN -180 AND 180 OR latitude NOT BETWEEN -90 AND 90
UNION SELECT id, 'negative_measure' FROM forms WHERE amount_tsh < 0 OR population < 0
UNION SELECT id, 'no_label' FROM forms WHERE status_group IS NULL
UNION SELECT id, 'bad_label' FROM forms WHERE lower(status_group) NOT IN {tuple(STATUSES)}
"""

_DEPENDENT_CELLS = " UNION ALL ".join(
    f"SELECT id, '{dependent}' AS column_name, {determinant} AS determinant, {dependent} AS found FROM points"
    for dependent, determinant in FOLLOWS_FROM.items()
)

CATEGORY_CONFLICTS_SQL = f"""
WITH points AS {POINTS},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, determinant, found) AS n
    FROM ({_DEPENDENT_CELLS}) WHERE determinant IS NOT NULL AND found IS NOT NULL)
SELECT * EXCLUDE (n),
       first(found) OVER (PARTITION BY column_name, determinant ORDER BY n DESC, found) AS expected
FROM counted QUALIFY found != expected
"""

MISPLACED_POINTS_SQL = f"""
WITH located AS (SELECT id, region, lga, ward, longitude, latitude FROM {POINTS} WHERE {HAS_VALID_COORDINATES}),
centres AS (
    SELECT region, lga, ward, median(longitude) AS longitude, median(latitude) AS latitude
    FROM located GROUP BY region, lga, ward HAVING count(*) >= 5)
SELECT located.*, centres.longitude AS centre_longitude, centres.latitude AS centre_latitude,
       {haversine_km("located", "centres")} AS distance_km
FROM located JOIN centres USING (region, lga, ward) WHERE distance_km > 50
"""

LABEL_JOIN_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM train_values) AS value_rows,
       (SELECT count(*) FROM train_labels) AS label_rows,
       (SELECT count(DISTINCT id) FROM train_values) AS value_ids,
       (SELECT count(DISTINCT id) FROM train_labels) AS label_ids,
       (SELECT count(DISTINCT id) FROM {MERGED}) AS matched_ids,
       (SELECT count(DISTINCT id) FROM train_values ANTI JOIN train_labels USING (id))
           AS unlabelled_ids,
       (SELECT count(DISTINCT id) FROM train_labels ANTI JOIN train_values USING (id))
           AS orphan_label_ids,
       (SELECT count(DISTINCT id) FROM {MERGED} WHERE status_group IS NULL) AS null_status_ids,
       (SELECT count(*) FROM {MERGED}) AS inner_join_rows,
       (SELECT count(*) FROM {LEFT_MERGED}) AS left_join_rows,
       (SELECT count(DISTINCT id) FROM train_values JOIN test_values USING (id)) AS ids_also_in_test
"""

_MISSING_FLAGS = cells(LEFT_MERGED, [*FEATURES, LABEL], IS_MISSING)

MISSING_REPORT_SQL = f"""
SELECT column_name, count(*) FILTER (value) AS n_missing,
       round_even(n_missing / count(*) * 100 * 100, 0) / 100 AS pct_missing,
       {place("n_missing DESC, column_name")}
FROM {_MISSING_FLAGS} GROUP BY column_name HAVING n_missing > 0
"""

MISSING_MATRIX_SQL = f"""
SELECT id // 1000 - if(id % 1000 < 0, 1, 0) AS id_bucket, column_name, count(*) AS n_rows,
       count(*) FILTER (value) AS n_missing, n_missing / n_rows AS share_missing
FROM {_MISSING_FLAGS} GROUP BY id_bucket, column_name
"""

SENTINEL_COUNTS_SQL = f"""
SELECT column_name, count(*) FILTER (value) AS n_zero, {place("n_zero DESC, column_name")}
FROM (SELECT unnest({OFTEN_ZERO}) AS column_name)
LEFT JOIN {cells(LEFT_MERGED, OFTEN_ZERO, "{c} = 0")} USING (column_name)
GROUP BY column_name
"""

SENTINEL_OVERLAP_SQL = f"""
SELECT unnest(['construction_year+population+gps_height', 'longitude',
               'construction_year+longitude']) AS column_set,
       unnest([count(*) FILTER (construction_year = 0 AND population = 0 AND gps_height = 0),
               count(*) FILTER (longitude = 0),
               count(*) FILTER (construction_year = 0 AND longitude = 0)]) AS n_all_zero,
       count(*) AS n_rows
FROM {MERGED}
"""

SENTINEL_HOTSPOTS_SQL = f"""
SELECT region, count(*) AS n_zero, {place("n_zero DESC, region")}
FROM {MERGED} WHERE construction_year = 0 AND region IS NOT NULL
GROUP BY region QUALIFY place <= 5
"""

DUPLICATE_COUNT_SQL = f"""
WITH merged AS (SELECT * REPLACE ({NAN_AS_NULL}) FROM {MERGED})
SELECT *, n_rows - n_distinct AS n_duplicates FROM (
    SELECT unnest(['all_columns', 'without_id', 'features']) AS compared,
           (SELECT count(*) FROM merged) AS n_rows,
           unnest([
               (SELECT count(*) FROM (SELECT DISTINCT * FROM merged)),
               (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM merged)),
               (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id, status_group) FROM merged))
           ]) AS n_distinct)
"""

COMBINATION_COUNTS_SQL = f"""
SELECT *, count(*) AS n FROM (
    SELECT 'payment' AS column_set, coalesce(payment, 'unknown') AS value_1,
           payment_type AS value_2, '' AS value_3
    FROM {MERGED}
    UNION ALL
    SELECT 'extraction', coalesce(extraction_type, 'unknown'),
           extraction_type_group, extraction_type_class
    FROM {MERGED})
WHERE value_2 IS NOT NULL AND value_3 IS NOT NULL GROUP BY ALL
"""

REDUNDANT_COLUMNS_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM train_values),
stacked AS (SELECT * FROM {cells("numbered", FEATURES[-16:], "{c}", keep="row_no")}
            WHERE value IS NOT NULL),
pairs AS (SELECT a.column_name AS determinant, b.column_name AS dependent, a.value, count(*) AS n
          FROM stacked a JOIN stacked b USING (row_no) GROUP BY 1, 2, 3, b.value),
per_value AS (SELECT determinant, dependent, sum(n) AS n, max(n) AS commonest
              FROM pairs GROUP BY determinant, dependent, value),
wanted AS (SELECT determinant, unnest({FEATURES[-16:]}) AS dependent
           FROM (SELECT unnest({FEATURES[-16:]}) AS determinant))
SELECT determinant, dependent, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n - commonest), 0)::BIGINT AS n_exceptions, n_exceptions = 0 AS is_determined
FROM wanted LEFT JOIN per_value USING (determinant, dependent)
WHERE determinant != dependent GROUP BY determinant, dependent
"""

TRAIN_TEST_SHIFT_SQL = f"""
WITH forms AS (SELECT *, true AS is_train FROM train_values
               UNION ALL SELECT *, false FROM test_values),
counts AS (SELECT column_name, count(*) FILTER (is_train) AS a, count(*) FILTER (NOT is_train) AS b
           FROM {cells("forms", CATEGORICAL_FEATURES, AS_TEXT, keep="is_train")}
           GROUP BY column_name, value)
SELECT column_name, count(*) FILTER (a > 0) AS n_train_values,
       count(*) FILTER (b > 0) AS n_test_values, count(*) FILTER (a = 0) AS n_unseen_values,
       coalesce(sum(b) FILTER (a = 0), 0)::BIGINT AS n_unseen_rows,
       sum(abs(a / (SELECT nullif(count(*), 0) FROM train_values)
               - b / (SELECT nullif(count(*), 0) FROM test_values))) / 2 AS distance
FROM (SELECT unnest({CATEGORICAL_FEATURES}) AS column_name) LEFT JOIN counts USING (column_name)
GROUP BY column_name
"""
