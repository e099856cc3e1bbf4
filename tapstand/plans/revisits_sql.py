"""DuckDB reference query for the ``revisits`` job."""

from tapstand.plans.inputs_sql import LEFT_MERGED, NAN_AS_NULL

LATEST_VISITS = """(
    SELECT * FROM resurveys
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY saved_at DESC NULLS LAST, visit_id DESC) = 1
)"""

UPSERT_RESURVEYS_SQL = f"""
SELECT * REPLACE ({NAN_AS_NULL}) FROM (
    SELECT DISTINCT ON (id) *, NULL::BIGINT AS visit_id, 'kept' AS change_kind
    FROM {LEFT_MERGED} WHERE id NOT IN (SELECT id FROM resurveys)
    UNION ALL BY NAME
    SELECT * EXCLUDE (saved_at),
           if(id IN (SELECT id FROM train_values), 'updated', 'inserted') AS change_kind
    FROM {LATEST_VISITS})
"""
