"""DuckDB SQL reference query for ``class_weights``, the only ``balancing`` job without sampling."""

from tapstand.plans.inputs_sql import EXAMPLES

CLASS_WEIGHTS_SQL = f"""
SELECT id, status,
       count(*) OVER () / (count(DISTINCT status) OVER () * count(*) OVER (PARTITION BY status))
           AS weight
FROM {EXAMPLES}
"""
