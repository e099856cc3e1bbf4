"""DuckDB reference queries for the ``baselines`` jobs."""

from tapstand.plans.inputs_sql import EXAMPLES, HAS_VALID_COORDINATES, format_columns
from tapstand.schema import STATUSES

_METRICS = ["precision", "recall", "f1"]

CONFUSION_MATRIX_SQL = f"""
WITH examples AS {EXAMPLES},
votes AS (
    SELECT e.id, other.status, count(*) AS n
    FROM examples e JOIN examples other ON e.ward = other.ward AND e.id != other.id GROUP BY ALL),
answers AS (
    SELECT id, status AS actual, coalesce(winner, 'functional') AS predicted
    FROM examples LEFT JOIN (SELECT id, first(status ORDER BY n DESC, status) AS winner
                             FROM votes GROUP BY id) USING (id))
SELECT actual, predicted, count(id) AS n
FROM (SELECT actual, unnest({STATUSES}) AS predicted FROM (SELECT unnest({STATUSES}) AS actual))
LEFT JOIN answers USING (actual, predicted)
GROUP BY actual, predicted
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH matrix AS ({CONFUSION_MATRIX_SQL}),
counts AS (
    SELECT actual AS label, n AS correct, sum(n) OVER (PARTITION BY actual) AS support,
           sum(n) OVER (PARTITION BY predicted) AS chosen
    FROM matrix QUALIFY actual = predicted),
classes AS (
    SELECT *, coalesce(correct / nullif(chosen, 0), 0) AS precision,
           coalesce(correct / nullif(support, 0), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
    FROM counts)
SELECT label, precision, recall, f1, support::BIGINT AS support FROM classes
UNION ALL SELECT 'macro avg', {format_columns("avg({c})", _METRICS)}, sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg',
                 {format_columns("coalesce(sum({c} * support) / nullif(sum(support), 0), 0)", _METRICS)},
                 sum(support)::BIGINT FROM classes
UNION ALL SELECT 'accuracy',
                 {format_columns("coalesce(sum(correct) / nullif(sum(support), 0), 0)", _METRICS)},
                 sum(support)::BIGINT FROM classes
"""

NEAREST_NEIGHBOUR_STATUS_SQL = f"""
WITH distances AS (
    SELECT t.id, e.id AS neighbour, e.status, t.longitude - e.longitude AS dx,
           t.latitude - e.latitude AS dy, sqrt(dx * dx + dy * dy) AS distance
    FROM (FROM test_values WHERE {HAS_VALID_COORDINATES}) t, (FROM {EXAMPLES} WHERE {HAS_VALID_COORDINATES}) e),
nearest AS (
    SELECT id, unnest(min((distance, neighbour, status), 5)) AS found FROM distances GROUP BY id),
votes AS (
    SELECT id, found[3] AS status, count(*) AS n, max(found[1]) AS distance
    FROM nearest GROUP BY id, status)
SELECT id, first(status ORDER BY n DESC, status) AS predicted, max(n)::INTEGER AS n_votes,
       max(distance) AS max_distance
FROM test_values LEFT JOIN votes USING (id) GROUP BY id
"""
