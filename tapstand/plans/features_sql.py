"""DuckDB reference queries for the ``features`` jobs."""

from tapstand.plans.features import IMPUTED, MANY_VALUED
from tapstand.plans.inputs_sql import (
    AS_TEXT,
    EXAMPLES,
    ZERO_FILLED,
    FINITE_OR_NULL,
    MERGED,
    POINTS,
    cells,
    format_columns,
)
from tapstand.schema import (
    CATEGORICAL_FEATURES,
    CLASSES,
    FEATURES,
    MEASURES,
    NUMERIC_FEATURES,
)

TEXT_OR_NAN = f"coalesce({AS_TEXT}, 'nan')"

_TRAIN_AND_TEST = """(
    SELECT 'train' AS dataset, * FROM train_values UNION ALL SELECT 'test', * FROM test_values)"""

FIT_ORDINAL_SQL = f"""
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
FROM {cells(MERGED, CATEGORICAL_FEATURES, TEXT_OR_NAN)} GROUP BY column_name, value
"""

_JOIN_CODES = f"""
LEFT JOIN (FROM vocabulary WHERE column_name = '{{c}}') AS of_{{c}}
ON of_{{c}}.value = {TEXT_OR_NAN}"""

PREPARE_FEATURES_SQL = f"""
WITH vocabulary AS MATERIALIZED ({FIT_ORDINAL_SQL}),
forms AS (SELECT 'train' AS dataset, * FROM {MERGED}
          UNION ALL SELECT 'test', *, NULL FROM test_values)
SELECT forms.* REPLACE ({format_columns(ZERO_FILLED + " AS {c}", NUMERIC_FEATURES)},
                        {format_columns("coalesce(of_{c}.code, -1) AS {c}", CATEGORICAL_FEATURES)})
FROM forms {format_columns(_JOIN_CODES, CATEGORICAL_FEATURES, "")}
"""

ENCODED_TEST_FORMS = f"""
SELECT * EXCLUDE (dataset, status_group) FROM ({PREPARE_FEATURES_SQL}) WHERE dataset = 'test'
"""

_OWN_DISTINCT_COUNTS = """
SELECT '{c}' AS column_name, count(DISTINCT x) AS own_before,
       count(DISTINCT coalesce(x, 0)) AS own_after
FROM (SELECT if(isfinite({c}::DOUBLE), {c}, NULL) AS x FROM merged)"""

PROFILE_COMPARE_SQL = f"""
WITH merged AS {MERGED},
in_own_type AS ({format_columns(_OWN_DISTINCT_COUNTS, NUMERIC_FEATURES, " UNION ALL ")}),
stacked AS (
    SELECT id, column_name, NULL AS text, value AS before, coalesce(value, 0) AS after
    FROM {cells(MERGED, NUMERIC_FEATURES, FINITE_OR_NULL)}
    UNION ALL
    SELECT id, column_name, value, NULL,
           dense_rank() OVER (PARTITION BY column_name ORDER BY coalesce(value, 'nan')) - 1
    FROM {cells(MERGED, CATEGORICAL_FEATURES, AS_TEXT)})
SELECT column_name,
       count(id) - count(text) - count(before) AS missing_before,
       count(id) - count(after) AS missing_after,
       coalesce(max(own_before), count(DISTINCT text)) AS distinct_before,
       coalesce(max(own_after), count(DISTINCT after)) AS distinct_after,
       {format_columns("avg({c}) AS mean_{c}", ["before", "after"])},
       {format_columns("stddev_samp({c}) AS std_{c}", ["before", "after"])},
       {format_columns("quantile_cont({c}, 0.5) AS median_{c}", ["before", "after"])},
       {format_columns("max({c}) AS max_{c}", ["before", "after"])}
FROM (SELECT unnest({FEATURES}) AS column_name) LEFT JOIN stacked USING (column_name)
LEFT JOIN in_own_type USING (column_name)
GROUP BY column_name
"""

ENCODE_LABEL_SQL = """
SELECT id,
       if(decoded IS NULL, NULL, dense_rank() OVER (ORDER BY decoded NULLS LAST) - 1)::INTEGER
           AS label_code,
       decoded
FROM (SELECT id, lower(status_group) AS decoded FROM train_labels)
"""

_COLLAPSED = """
if({c} IS NULL OR {c} IN (SELECT {c} FROM train_values WHERE {c} IS NOT NULL
                          GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 10),
   {c}, 'other') AS {c}"""

COLLAPSE_RARE_SQL = f"SELECT dataset, id, {format_columns(_COLLAPSED, MANY_VALUED)} FROM {_TRAIN_AND_TEST}"

_Z_SCORE = """
({c} - (SELECT avg({c}) FROM train))
/ (SELECT if(min({c}) = max({c}), 1, stddev_pop({c})) FROM train) AS {c}"""

STANDARDIZE_SQL = f"""
WITH forms AS (SELECT dataset, id, {format_columns(FINITE_OR_NULL + " AS {c}", MEASURES)} FROM {_TRAIN_AND_TEST}),
train AS (SELECT * FROM forms WHERE dataset = 'train')
SELECT dataset, id, {format_columns(_Z_SCORE, MEASURES)} FROM forms
"""

_MEDIANS = format_columns("median(nullif({c}, 0)::DOUBLE) AS {c}", IMPUTED)
_VALUE_OR_MEDIAN = (
    "coalesce(nullif(forms.{c}, 0), wards.{c}, lgas.{c}, regions.{c}, country.{c})"
)

IMPUTE_BY_PLACE_SQL = f"""
WITH points AS {POINTS},
forms AS {_TRAIN_AND_TEST},
wards AS (SELECT region, lga, ward, {_MEDIANS} FROM points GROUP BY ALL),
lgas AS (SELECT region, lga, {_MEDIANS} FROM points GROUP BY ALL),
regions AS (SELECT region, {_MEDIANS} FROM points GROUP BY ALL),
country AS (SELECT {_MEDIANS} FROM points)
SELECT dataset, id, {format_columns(_VALUE_OR_MEDIAN + " AS {c}", IMPUTED)}
FROM forms LEFT JOIN wards USING (region, lga, ward) LEFT JOIN lgas USING (region, lga)
LEFT JOIN regions USING (region), country
"""

_SMOOTHED_SHARE = """
(count(*) FILTER (status = '{label}') OVER of_{c} + 10 * coalesce(
    count(*) FILTER (status = '{label}') OVER others / nullif(count(status) OVER others, 0), 1 / 3))
/ (count(status) OVER of_{c} + 10) AS {c}_{name}"""

_SMOOTHED_SHARES = ", ".join(
    _SMOOTHED_SHARE.format(c=feature, name=name, label=label)
    for feature in MANY_VALUED
    for name, label in CLASSES.items()
)

_OUT_OF_FOLD_FRAME = """
ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP"""

TARGET_ENCODE_SQL = f"""
SELECT dataset, id, status, {_SMOOTHED_SHARES}
FROM (SELECT 'train' AS dataset, (id % 5 + 5) % 5 AS fold, * FROM {EXAMPLES}
      UNION ALL BY NAME SELECT 'test' AS dataset, -1 AS fold, * FROM test_values)
WINDOW others AS ({_OUT_OF_FOLD_FRAME}),
       {format_columns(f"of_{{c}} AS (PARTITION BY coalesce({{c}}, 'missing') {_OUT_OF_FOLD_FRAME})", MANY_VALUED)}
"""
