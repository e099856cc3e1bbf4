"""DuckDB reference queries for the ``charts`` jobs."""

from tapstand.plans.charts import CHARTED_MEASURES
from tapstand.plans.inputs_sql import (
    AGE_AT_VISIT,
    FINITE_OR_NULL,
    LABELLED,
    LEFT_MERGED,
    MERGED,
    cells,
)
from tapstand.schema import MEASURES, NUMERIC_FEATURES, STATUSES


def bin_columns_sql(value: str, bins: int, by: str = "NULL") -> str:
    """Build SQL for equal-width bin columns ``<value>_lo``, ``<value>_hi`` and ``<value>_bin``."""
    lo, hi = (
        f"({agg}({value}) OVER (PARTITION BY {by}))::DOUBLE" for agg in ("min", "max")
    )
    return f"""
        {lo} - if({lo} = {hi}, 0.5, 0) AS {value}_lo, {hi} + if({lo} = {hi}, 0.5, 0) AS {value}_hi,
        least(floor({bins} * ({value} - {value}_lo) / ({value}_hi - {value}_lo)),
              {bins - 1})::INTEGER AS {value}_bin"""


def _histogram(source_sql: str, group_col: str, bins: int) -> str:
    return f"""
    SELECT {group_col}, bin_no, value_lo + bin_no * (value_hi - value_lo) / {bins} AS bin_low,
           value_lo + (bin_no + 1) * (value_hi - value_lo) / {bins} AS bin_high,
           count(*) FILTER (value_bin = bin_no) AS n
    FROM (SELECT *, unnest(range({bins}))::INTEGER AS bin_no FROM ({source_sql}))
    GROUP BY {group_col}, bin_no, value_lo, value_hi
    """


def _with_fences(source_sql: str, keys: str) -> str:
    return f"""(
    WITH used AS (SELECT * FROM ({source_sql}) WHERE value IS NOT NULL)
    SELECT *, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
    FROM used JOIN (SELECT {keys}, quantile_cont(value, 0.25) AS q1,
                           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
                    FROM used GROUP BY {keys}) USING ({keys}))"""


def _box_plot(source_sql: str, keys: str) -> str:
    return f"""
    SELECT {keys}, count(*) AS n, q1, median, q3,
           least(min(value) FILTER (value >= fence_low), q1) AS whisker_low,
           greatest(max(value) FILTER (value <= fence_high), q3) AS whisker_high,
           count(*) FILTER (value < fence_low OR value > fence_high) AS n_outliers
    FROM {_with_fences(source_sql, keys)} GROUP BY {keys}, q1, median, q3
    """


HISTOGRAM_SQL = _histogram(
    f"""SELECT column_name, {bin_columns_sql("value", 50, by="column_name")}
        FROM {cells(LEFT_MERGED, CHARTED_MEASURES, FINITE_OR_NULL)} WHERE value != 0""",
    "column_name",
    50,
)

HISTOGRAM_BY_SQL = _histogram(
    f"""SELECT status, {bin_columns_sql("value", 30)}
        FROM (SELECT status, 2026 - construction_year AS value FROM {LABELLED}
              WHERE construction_year != 0)""",
    "status",
    30,
)

DENSITY_GRID_SQL = f"""
SELECT x_bin, y_bin, status, x_lo + x_bin * (x_hi - x_lo) / 50 AS x_low,
       y_lo + y_bin * (y_hi - y_lo) / 50 AS y_low, count(*) AS n
FROM (SELECT status, {bin_columns_sql("x", 50)}, {bin_columns_sql("y", 50)}
      FROM (SELECT status, coalesce(population, 0) AS x,
                   coalesce({FINITE_OR_NULL.format(c="amount_tsh")}, 0) AS y
            FROM {LABELLED}))
GROUP BY ALL
"""

BOX_STATS_SQL = _box_plot(
    f"""WITH raw AS {cells(MERGED, NUMERIC_FEATURES, FINITE_OR_NULL)}
        SELECT 'raw' AS variant, column_name, value FROM raw
        UNION ALL SELECT 'filled', column_name, coalesce(value, 0) FROM raw
        UNION ALL SELECT 'log', column_name, ln(1 + if(value <= -1, NULL, coalesce(value, 0)))
                  FROM raw WHERE column_name = 'amount_tsh'""",
    "variant, column_name",
)

BOX_STATS_BY_SQL = _box_plot(
    f"""SELECT * FROM {cells(LABELLED, CHARTED_MEASURES, FINITE_OR_NULL, keep="status")}
        WHERE value != 0 AND status IN {tuple(STATUSES)}""",
    "column_name, status",
)

AGE_BOX_STATS_SQL = _box_plot(
    f"SELECT status, {AGE_AT_VISIT}::DOUBLE AS value FROM {LABELLED} WHERE construction_year > 0",
    "status",
)

OUTLIER_ROWS_SQL = f"""
SELECT DISTINCT id, column_name, value, fence_low, fence_high
FROM {_with_fences(cells("train_values", MEASURES, FINITE_OR_NULL), "column_name")}
WHERE value < fence_low OR value > fence_high
"""

CORRELATION_MATRIX_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM train_values),
stacked AS (SELECT * FROM {cells("numbered", NUMERIC_FEATURES, FINITE_OR_NULL, keep="row_no")}
            WHERE value IS NOT NULL),
pairs AS (SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS x, b.value AS y
          FROM stacked a JOIN stacked b USING (row_no))
SELECT column_a, column_b, count(x) AS n,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (SELECT column_a, unnest({NUMERIC_FEATURES}) AS column_b
      FROM (SELECT unnest({NUMERIC_FEATURES}) AS column_a))
LEFT JOIN pairs USING (column_a, column_b)
GROUP BY column_a, column_b
"""
