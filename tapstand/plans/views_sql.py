"""DuckDB reference queries for the ``views`` jobs."""

from tapstand.plans.features_sql import ENCODED_TEST_FORMS, TEXT_OR_NAN
from tapstand.plans.inputs_sql import (
    ZERO_FILLED,
    LEFT_MERGED,
    MERGED,
    NAN_AS_NULL,
    format_columns,
)
from tapstand.plans.outcomes import CHARTED_CATEGORIES
from tapstand.plans.views import MAY_BE_UNKNOWN
from tapstand.schema import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    ZERO_SENTINEL_COLUMNS,
)

_FORMS = f"(SELECT * REPLACE ({NAN_AS_NULL}) FROM train_values)"

JOIN_LABELS_SQL = f"SELECT * REPLACE ({NAN_AS_NULL}) FROM {MERGED}"

JOIN_LABELS_LEFT_SQL = f"SELECT * REPLACE ({NAN_AS_NULL}) FROM {LEFT_MERGED}"

DROP_UNLABELLED_SQL = f"{JOIN_LABELS_SQL} WHERE status_group IS NOT NULL"

SELECT_EXISTING_SQL = (
    f"SELECT id, {format_columns('{c}', CHARTED_CATEGORIES)} FROM train_values"
)

SELECT_BY_TYPE_SQL = (
    f"SELECT id, {format_columns('{c}', NUMERIC_FEATURES)} FROM {_FORMS}"
)

FILTER_ROWS_SQL = f"SELECT * FROM {_FORMS} WHERE construction_year > 0"

DROP_MISSING_SQL = f"SELECT * FROM {_FORMS} WHERE {format_columns('{c} != 0', ZERO_SENTINEL_COLUMNS, ' AND ')}"

MIN_SUPPORT_SQL = f"""
SELECT * FROM {_FORMS} QUALIFY count(installer) OVER (PARTITION BY installer) >= 50
"""

SORT_ROWS_SQL = """
SELECT id, region, wpt_name, nullif(population, 0) AS population
FROM train_values ORDER BY 4 DESC NULLS LAST, id
"""

SENTINEL_TO_NULL_SQL = f"""
SELECT id, {format_columns("nullif({c}, 0) AS {c}", ZERO_SENTINEL_COLUMNS)} FROM {_FORMS}
"""

FILL_CATEGORICAL_SQL = f"""
SELECT id, {format_columns("coalesce({c}, 'unknown') AS {c}", MAY_BE_UNKNOWN)} FROM train_values
"""

FILL_NUMERIC_SQL = f"SELECT id, {format_columns(ZERO_FILLED + ' AS {c}', NUMERIC_FEATURES)} FROM train_values"

STRINGIFY_SQL = f"SELECT id, {format_columns(TEXT_OR_NAN + ' AS {c}', CATEGORICAL_FEATURES)} FROM test_values"

ORDINAL_ENCODE_SQL = f"SELECT id, {format_columns('{c}', CATEGORICAL_FEATURES)} FROM ({ENCODED_TEST_FORMS})"
