"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from tapstand.plans.features_sql import ENCODED_TEST_FORMS
from tapstand.plans.ingest_sql import VALIDATED_LINES
from tapstand.plans.inputs_sql import (
    IS_MISSING,
    MERGED,
    NAN_AS_NULL,
    RECORDED_ON,
    class_percentages,
    format_columns,
)
from tapstand.plans.revisits_sql import LATEST_VISITS
from tapstand.schema import DATASET_SCHEMAS, FEATURES

STREAM_INGEST_CSV_SQL = f"""{VALIDATED_LINES}
SELECT l.file_name, count(*) - count(c.line_id) AS n_skipped,
       count(c.line_id) - count(c.reason) AS n_accepted, count(c.reason) AS n_rejected
FROM csv_lines l LEFT JOIN checked c ON l.line_id = c.line_id
WHERE l.dataset IN {tuple(DATASET_SCHEMAS)} GROUP BY l.file_name
"""

STREAM_JOIN_LABELS_SQL = f"SELECT DISTINCT * REPLACE ({NAN_AS_NULL}) FROM {MERGED}"

STREAM_STATUS_SCORECARD_SQL = f"""
SELECT management, count(*) AS n_points, {class_percentages("n_points")},
       n_points >= 50 AS is_supported
FROM (SELECT coalesce(management, 'unknown') AS management, lower(status_group) AS status
      FROM {LATEST_VISITS})
WHERE status IS NOT NULL GROUP BY management
"""

STREAM_QUALITY_MONITOR_SQL = f"""
SELECT make_timestamp(epoch_us(saved_at))::DATE AS saved_on, count(*) AS n_visits,
       sum({format_columns(IS_MISSING + "::INTEGER", FEATURES, " + ")})::BIGINT AS n_missing_cells,
       count(*) FILTER (construction_year = 0) AS n_zero_year,
       count(*) FILTER (population = 0) AS n_zero_population,
       count(*) FILTER (gps_height = 0) AS n_zero_height,
       count(*) FILTER (longitude = 0) AS n_zero_longitude,
       count(date_recorded) - count({RECORDED_ON}) AS n_bad_dates
FROM (SELECT DISTINCT * FROM resurveys WHERE saved_at IS NOT NULL) GROUP BY saved_on
"""

STREAM_ENCODE_SQL = ENCODED_TEST_FORMS
