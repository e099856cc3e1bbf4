"""DuckDB reference queries for the ``maintenance`` jobs."""

from tapstand.plans.inputs_sql import EXAMPLES, HAS_VALID_COORDINATES, haversine_km
from tapstand.schema import STATUSES

REPAIR_PRIORITY_SQL = f"""
WITH located AS (SELECT * FROM {EXAMPLES} WHERE {HAS_VALID_COORDINATES}),
centres AS (
    SELECT region, lga, ward, median(longitude) AS longitude, median(latitude) AS latitude
    FROM located GROUP BY region, lga, ward HAVING count(*) >= 5),
points AS (
    SELECT located.*,
           if(centres.ward IS NULL, NULL, {haversine_km("located", "centres")} > 50) AS is_stray
    FROM located LEFT JOIN centres USING (region, lga, ward)),
walks AS (
    SELECT broken.id, min({haversine_km("broken", "working")}) AS walk
    FROM points broken, points working
    WHERE broken.status = 'non functional' AND broken.population > 0
      AND working.status != 'non functional' AND working.quantity IS DISTINCT FROM 'dry'
      AND broken.is_stray IS NOT TRUE AND working.is_stray IS NOT TRUE
    GROUP BY 1),
burdens AS (
    SELECT id, region, population, coalesce(is_stray, walk > 50, false) AS is_misplaced,
           if(is_misplaced, NULL, walk) AS distance_km,
           round(population * distance_km, 3) AS person_km
    FROM points LEFT JOIN walks USING (id) WHERE status = 'non functional' AND population > 0)
SELECT *, if(person_km IS NULL, NULL, row_number() OVER (ORDER BY person_km DESC, id)) AS place
FROM burdens
"""

STATUS_TRANSITIONS_SQL = f"""
WITH history AS (
    SELECT DISTINCT id, lower(status_group) AS status FROM train_labels
    UNION ALL BY NAME
    SELECT DISTINCT id, saved_at, visit_id, coalesce(management, 'unknown') AS management,
           lower(status_group) AS status
    FROM resurveys),
steps AS (
    SELECT management, lag(status) OVER in_order AS from_status, status AS to_status
    FROM history WHERE status IN {tuple(STATUSES)}
    WINDOW in_order AS (PARTITION BY id ORDER BY saved_at NULLS FIRST, visit_id NULLS FIRST))
SELECT *, count(*) AS n, n / sum(n) OVER (PARTITION BY management, from_status) AS share
FROM steps WHERE from_status IS NOT NULL GROUP BY management, from_status, to_status
"""
