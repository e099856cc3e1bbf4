"""DuckDB SQL for the shared views of the input tables, used by the other ``*_sql`` modules.

The reference queries favour readability over scalability: they use fan-out joins, all-pairs
comparisons and full group sorts, which the Spark jobs avoid.
"""

from collections.abc import Iterable

from tapstand.schema import CLASSES, STATUSES


def format_columns(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Render a SQL template for each column, replacing ``{c}``, and join the results."""
    return separator.join(template.format(c=name) for name in columns)


def cells(table: str, columns: list[str], template: str, keep: str = "id") -> str:
    """Unpivot columns to ``column_name``, ``column_no`` and a ``value`` given by ``template``."""
    return f"""(
        SELECT {keep}, unnest({columns}) AS column_name,
               unnest(range(1, {len(columns) + 1}))::INTEGER AS column_no,
               unnest([{format_columns(template, columns)}]) AS value
        FROM {table})"""


def place(order_by: str, by: str = "NULL") -> str:
    """Return SQL for the 1-based row number within each partition, aliased as ``place``."""
    return (
        f"(row_number() OVER (PARTITION BY {by} ORDER BY {order_by}))::INTEGER AS place"
    )


def class_percentages(denominator: str) -> str:
    """Return SQL aggregates for each class count as a percentage of ``denominator``."""
    return ", ".join(
        f"count(*) FILTER (status = '{label}') / {denominator} * 100 AS pct_{name}"
        for name, label in CLASSES.items()
    )


def haversine_km(left: str, right: str) -> str:
    """Return SQL for the distance in km between two tables' coordinates, rounded to the metre."""
    return f"""round(2 * 6371 * asin(least(1, sqrt(
        sin(radians({left}.latitude - {right}.latitude) / 2) ** 2
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
          * sin(radians({left}.longitude - {right}.longitude) / 2) ** 2))), 3)"""


DOUBLES = ["amount_tsh", "longitude", "latitude"]

NAN_AS_NULL = format_columns("if(isnan({c}), NULL, {c}) AS {c}", DOUBLES)
FINITE_OR_NULL = "if(isfinite({c}::DOUBLE), {c}::DOUBLE, NULL)"
ZERO_FILLED = "if(isnan({c}::DOUBLE), 0, coalesce({c}, 0))"
IS_MISSING = (
    "({c} IS NULL OR (typeof({c}) = 'DOUBLE' AND isnan(TRY_CAST({c} AS DOUBLE))))"
)
AS_TEXT = (
    "if(typeof({c}) = 'BOOLEAN', "
    "CASE {c}::VARCHAR WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' END, {c}::VARCHAR)"
)

RECORDED_ON = (
    "if(regexp_full_match(date_recorded, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND date_recorded >= '0001', TRY_CAST(date_recorded AS DATE), NULL)"
)
AGE_AT_VISIT = f"(year({RECORDED_ON}) - nullif(construction_year, 0))"
PUMP_AGE = f"if({AGE_AT_VISIT} BETWEEN 0 AND 100, {AGE_AT_VISIT}, NULL)"
POPULATION_BAND = (
    "CASE WHEN population <= 0 THEN NULL WHEN population <= 100 THEN 1 "
    "WHEN population <= 500 THEN 2 WHEN population <= 2000 THEN 3 "
    "WHEN population <= 10000 THEN 4 END"
)
POPULATION_GROUP = f"['Very Low', 'Low', 'Medium', 'High'][{POPULATION_BAND}]"
HAS_VALID_COORDINATES = (
    "NOT isnan(longitude + latitude) AND longitude != 0 "
    "AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
)
N_FAILED = "count(*) FILTER (status = 'non functional')"

POINTS = "(SELECT DISTINCT ON (id) * FROM train_values)"
MERGED = "(SELECT * FROM train_values JOIN train_labels USING (id))"
LEFT_MERGED = "(SELECT * FROM train_values LEFT JOIN train_labels USING (id))"
MERGED_WITH_STATUS = f"(SELECT *, lower(status_group) AS status FROM {MERGED})"
LABELLED = f"(SELECT * FROM {MERGED_WITH_STATUS} WHERE status IS NOT NULL)"
MANAGEMENT_FILLED = f"(SELECT * REPLACE (coalesce(management, 'unknown') AS management) FROM {MERGED_WITH_STATUS})"
EXAMPLES = f"(SELECT DISTINCT ON (id) * FROM {MERGED_WITH_STATUS} WHERE status IN {tuple(STATUSES)})"
