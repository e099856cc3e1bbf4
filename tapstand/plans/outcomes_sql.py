"""DuckDB reference queries for the ``outcomes`` jobs that need no solver or resampling."""

from tapstand.plans.inputs_sql import (
    AS_TEXT,
    MERGED_WITH_STATUS,
    EXAMPLES,
    LABELLED,
    MANAGEMENT_FILLED,
    MERGED,
    N_FAILED,
    NAN_AS_NULL,
    POPULATION_BAND,
    POPULATION_GROUP,
    PUMP_AGE,
    cells,
    class_percentages,
    format_columns,
    place,
)
from tapstand.plans.outcomes import CHARTED_CATEGORIES
from tapstand.schema import CATEGORICAL_FEATURES, CLASSES


def _aggregate_per_class(agg_template: str, prefix: str) -> str:
    return ", ".join(
        agg_template.format(only=f"FILTER (status = '{label}')")
        + f" AS {prefix}_{name}"
        for name, label in CLASSES.items()
    )


_LABELLED_WITH_AGE = f"(SELECT *, {PUMP_AGE} AS pump_age FROM {LABELLED})"

STATUS_SCORECARD_SQL = f"""
SELECT management, count(*) AS n_points, count(status) AS n_labelled,
       {class_percentages("n_labelled")}, {place("pct_functional DESC, management")}
FROM {MANAGEMENT_FILLED} GROUP BY management HAVING n_points >= 50 AND n_labelled > 0
"""

AGE_PROFILE_SQL = f"""
SELECT extraction_type_group, {_aggregate_per_class("avg(pump_age) {only}", "age")}
FROM {_LABELLED_WITH_AGE} WHERE extraction_type_group IS NOT NULL GROUP BY extraction_type_group
"""

VALUE_COUNTS_SQL = f"""
SELECT status_group, count(*) AS n, round_even(n / sum(n) OVER () * 100 * 100, 0) / 100 AS pct,
       {place("n DESC, status_group")}
FROM {MERGED} WHERE status_group IS NOT NULL GROUP BY status_group
"""

TOP_VALUES_SQL = f"""
SELECT column_name, value, count(*) AS n, {place("n DESC, value", by="column_name")}
FROM {cells(MERGED, ["installer", "region", "extraction_type"], "coalesce({c}, 'missing')")}
GROUP BY column_name, value QUALIFY place <= if(column_name = 'installer', 10, 5)
"""

FILTER_TOP_SQL = f"""
SELECT * REPLACE ({NAN_AS_NULL}) FROM train_values
WHERE installer IN (SELECT installer FROM train_values WHERE installer IS NOT NULL
                    GROUP BY installer ORDER BY count(*) DESC, installer LIMIT 5)
"""

OUTCOME_RATE_SQL = f"""
SELECT management, payment_type, count(*) AS n, {N_FAILED} AS n_failed,
       n_failed / n AS failure_rate, {place("failure_rate DESC, management, payment_type")}
FROM {MANAGEMENT_FILLED} WHERE payment_type IS NOT NULL GROUP BY management, payment_type
"""

TOP_SEGMENTS_SQL = f"SELECT * FROM ({OUTCOME_RATE_SQL}) WHERE place <= 10"

FILTER_BY_KEYS_SQL = f"""
SELECT * EXCLUDE (status) REPLACE ({NAN_AS_NULL}, status AS status_group)
FROM {MANAGEMENT_FILLED} SEMI JOIN ({TOP_SEGMENTS_SQL}) USING (management, payment_type)
"""

COUNT_BY_SQL = f"""
SELECT region, status, count(*) AS n FROM {LABELLED}
WHERE region IN (SELECT region FROM {MERGED} WHERE region IS NOT NULL
                 GROUP BY region ORDER BY count(*) DESC, region LIMIT 5)
GROUP BY region, status
"""

GROUP_MEAN_SQL = f"""
SELECT status, count(*) AS n, avg(pump_age) AS mean_pump_age FROM {_LABELLED_WITH_AGE} GROUP BY status
"""

PIVOT_MEAN_SQL = f"""
SELECT installer, {_aggregate_per_class("round_even(avg(pump_age::DOUBLE) {only} * 10, 0) / 10", "age")}
FROM {_LABELLED_WITH_AGE} WHERE installer IS NOT NULL GROUP BY installer
"""

SHARE_OF_GROUP_SQL = f"""
SELECT management, status, count(*) AS n, n / sum(n) OVER (PARTITION BY management) * 100 AS pct
FROM {MANAGEMENT_FILLED} WHERE status IS NOT NULL GROUP BY management, status
"""

PIVOT_TABLE_SQL = f"""
SELECT source, {_aggregate_per_class("count(*) {only}", "n")}
FROM {LABELLED} WHERE source IS NOT NULL GROUP BY source
"""

CROSSTAB_MANY_SQL = f"""
SELECT column_name AS feature, value, count(*) AS n, {class_percentages("n")},
       {place("pct_functional, value", by="feature")}
FROM {cells(LABELLED, CHARTED_CATEGORIES, "{c}", keep="status")}
WHERE value IS NOT NULL GROUP BY feature, value
"""

CROSSTAB_SHARE_SQL = f"""
WITH used AS (
    SELECT column_name AS feature, value, status, 1 AS one
    FROM {cells(MANAGEMENT_FILLED, ["region", "management", "quantity"], "{c}", keep="status")}
    WHERE value IS NOT NULL AND status IS NOT NULL)
SELECT feature, value, status, count(one) AS n,
       n / sum(n) OVER (PARTITION BY feature, value) * if(feature = 'quantity', 100, 1) AS share
FROM (SELECT DISTINCT feature, value FROM used)
JOIN (SELECT DISTINCT feature, status FROM used) USING (feature)
LEFT JOIN used USING (feature, value, status)
GROUP BY feature, value, status
"""

POPULATION_BAND_COUNTS_SQL = f"""
SELECT {POPULATION_GROUP} AS pop_group, {POPULATION_BAND} AS band_no, status, count(*) AS n
FROM {LABELLED} WHERE population BETWEEN 1 AND 10000 GROUP BY ALL
"""

POPULATION_BY_AGE_SQL = f"""
SELECT pump_age, status, count(*) AS n, avg(nullif(population, 0)) AS mean_population
FROM {_LABELLED_WITH_AGE} WHERE pump_age IS NOT NULL GROUP BY pump_age, status
"""

INTERACTION_RATES_SQL = f"""
SELECT quantity, extraction_type_group, count(*) AS n, {class_percentages("n")}
FROM {MERGED_WITH_STATUS} WHERE quantity IS NOT NULL AND extraction_type_group IS NOT NULL
GROUP BY quantity, extraction_type_group
"""

OUTCOME_RATE_CI_SQL = f"""
WITH rates AS (
    SELECT extraction_type_group, count(*) AS n, {N_FAILED} AS n_failed, n_failed / n AS p,
           1.959964::DOUBLE AS z, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM {MERGED_WITH_STATUS} WHERE extraction_type_group IS NOT NULL GROUP BY extraction_type_group)
SELECT extraction_type_group, n, n_failed, p AS failure_rate,
       if(p = 0, 0, centre - margin) AS ci_low, if(p = 1, 1, centre + margin) AS ci_high,
       {place("p DESC, extraction_type_group")}
FROM rates
"""

INSTALLER_AGE_ADJUSTED_FAILURE_SQL = f"""
SELECT installer, count(*) AS n, {N_FAILED} AS n_failed, sum(age_rate) AS expected_failed,
       n_failed / nullif(expected_failed, 0) AS failure_ratio, n >= 50 AS is_supported
FROM (SELECT *, avg(if(status = 'non functional', 1, 0)) OVER (PARTITION BY {PUMP_AGE}) AS age_rate
      FROM {EXAMPLES} WHERE {PUMP_AGE} IS NOT NULL)
WHERE installer IS NOT NULL GROUP BY installer
"""

REGIONAL_PUMP_TYPE_RISK_SQL = f"""
WITH counts AS (
    SELECT region, extraction_type, count(*) AS n, {N_FAILED} AS n_failed FROM {EXAMPLES}
    WHERE region IS NOT NULL AND extraction_type IS NOT NULL GROUP BY region, extraction_type),
rates AS (
    SELECT region, extraction_type, n, n_failed / n AS failure_rate,
           (SELECT sum(o.n_failed) / sum(o.n) FROM counts o
            WHERE o.extraction_type = c.extraction_type AND o.region != c.region) AS rate_elsewhere
    FROM counts c)
SELECT *, failure_rate / nullif(rate_elsewhere, 0) AS risk_ratio, n >= 50 AS is_supported FROM rates
"""

GEOGRAPHY_STATUS_TOTALS_SQL = f"""
SELECT geo_level, region, lga, ward, count(*) AS n, {_aggregate_per_class("count(*) {only}", "n")},
       n_non_functional / n AS failure_rate
FROM (SELECT status, unnest(['country', 'region', 'lga', 'ward']) AS geo_level,
             unnest(['', region, region, region]) AS region, unnest(['', '', lga, lga]) AS lga,
             unnest(['', '', '', ward]) AS ward
      FROM (SELECT status, {format_columns("coalesce({c}, 'missing') AS {c}", ["region", "lga", "ward"])}
            FROM {EXAMPLES}))
GROUP BY geo_level, region, lga, ward
"""

FEATURE_ASSOCIATION_SQL = f"""
WITH observed AS (
    SELECT column_name AS feature, value, status, count(*) AS o
    FROM {cells(EXAMPLES, CATEGORICAL_FEATURES, AS_TEXT, keep="status")}
    WHERE value IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT feature, value, status, coalesce(o, 0) AS o, in_row * in_column / total AS e
    FROM (SELECT feature, value, sum(o) AS in_row FROM observed GROUP BY ALL)
    JOIN (SELECT feature, status, sum(o) AS in_column FROM observed GROUP BY ALL) USING (feature)
    JOIN (SELECT feature, sum(o) AS total FROM observed GROUP BY ALL) USING (feature)
    LEFT JOIN observed USING (feature, value, status))
SELECT feature, coalesce(sum(o), 0)::BIGINT AS n, count(DISTINCT value) AS n_values,
       count(DISTINCT status)::INTEGER AS n_classes,
       if(least(n_values, n_classes) > 1, sum((o - e) ** 2 / e), NULL) AS chi_square,
       sqrt(chi_square / nullif(n * (least(n_values, n_classes) - 1), 0)) AS cramers_v
FROM (SELECT unnest({CATEGORICAL_FEATURES}) AS feature) LEFT JOIN grid USING (feature)
GROUP BY feature
"""

FAILURE_AGE_CURVE_SQL = f"""
WITH steps AS (
    SELECT extraction_type_group, {PUMP_AGE}::INTEGER AS pump_age, count(*) AS n,
           {N_FAILED} AS n_failed
    FROM {EXAMPLES} WHERE pump_age IS NOT NULL AND extraction_type_group IS NOT NULL GROUP BY 1, 2),
spans AS (
    SELECT extraction_type_group, a.pump_age AS youngest, b.pump_age,
           sum(b.n_failed) OVER so_far / sum(b.n) OVER so_far AS rate
    FROM steps a JOIN steps b USING (extraction_type_group) WHERE a.pump_age <= b.pump_age
    WINDOW so_far AS (PARTITION BY extraction_type_group, a.pump_age ORDER BY b.pump_age)),
floors AS (
    SELECT *, min(rate) OVER (PARTITION BY extraction_type_group, youngest ORDER BY pump_age DESC)
              AS lowest
    FROM spans)
SELECT extraction_type_group, pump_age, n, n_failed / n AS failure_rate, max(lowest) AS fitted_rate
FROM steps JOIN floors USING (extraction_type_group, pump_age) GROUP BY ALL
"""
