"""DuckDB reference query for the ``hypotheses`` job."""

from tapstand.plans.charts_sql import bin_columns_sql
from tapstand.plans.inputs_sql import MERGED_WITH_STATUS, FINITE_OR_NULL, format_columns

_TEXT_COLUMNS = [
    "status",
    "extraction_type",
    "installer",
    "region",
    "water_quality",
    "management",
    "extraction_type_class",
    "quantity",
]


def _filter_top_sql(name: str, n: int) -> str:
    return f"""(SELECT * FROM points WHERE {name} IN (
        SELECT {name} FROM points GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT {n}))"""


HYPOTHESIS_REPORT_SQL = f"""
WITH points AS (
    SELECT {format_columns("coalesce({c}, 'missing') AS {c}", _TEXT_COLUMNS)},
           2026 - nullif(construction_year, 0) AS age, nullif(population, 0)::DOUBLE AS people,
           coalesce({FINITE_OR_NULL.format(c="amount_tsh")}, 0) AS amount
    FROM {MERGED_WITH_STATUS}),
counted(hypothesis, segment, series) AS (
    SELECT 'H1', extraction_type, status FROM points
    UNION ALL SELECT 'H2', installer, status FROM {_filter_top_sql("installer", 10)}
    UNION ALL SELECT 'H3', region, status FROM points
    UNION ALL SELECT 'H4', age_bin::VARCHAR, status
              FROM (SELECT status, {bin_columns_sql("age", 30)} FROM points WHERE age IS NOT NULL)
    UNION ALL SELECT 'H5', people_bin || ',' || amount_bin, status
              FROM (SELECT status, {bin_columns_sql("people", 20)}, {bin_columns_sql("amount", 20)}
                    FROM points WHERE people IS NOT NULL)
    UNION ALL SELECT 'H6', water_quality, status FROM points
    UNION ALL SELECT 'H7', management, status FROM points
    UNION ALL SELECT 'H9', region, extraction_type FROM {_filter_top_sql("region", 5)}
    UNION ALL SELECT 'H11', extraction_type_class, status FROM points
    UNION ALL SELECT 'H12', quantity, status FROM points)
SELECT hypothesis, segment, series, 'count' AS metric, count(*)::DOUBLE AS value
FROM counted GROUP BY hypothesis, segment, series
UNION ALL
SELECT 'H8', installer, status, 'mean_age', avg(age)
FROM {_filter_top_sql("installer", 5)} WHERE age IS NOT NULL GROUP BY installer, status
UNION ALL
SELECT 'H10', 'population', status, unnest(['min', 'q1', 'median', 'q3', 'max']),
       unnest(quantile_cont(people, [0, 0.25, 0.5, 0.75, 1]))
FROM points WHERE people IS NOT NULL GROUP BY status
"""
