"""DuckDB SQL equivalents of the preparation queries. Splits are omitted because they are pseudo-random."""

from flowlens.plans.inputs_sql import (
    FILLED_FLOWS_CTE,
    LABEL,
    LIVE_EVENTS,
    unpivot_features_sql,
    format_per_feature,
)

LABEL_CODES = f"""
SELECT record_id, {LABEL} AS label, (dense_rank() OVER (ORDER BY {LABEL}) - 1)::INT AS label_code
FROM flows WHERE attack_type IS NOT NULL
"""

CLASS_WEIGHTS = f"""
SELECT label, n_rows, sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS weight
FROM (SELECT {LABEL} AS label, count(*) AS n_rows FROM flows WHERE attack_type IS NOT NULL GROUP BY 1)
"""

SCALED_LIVE_FLOWS = f"""
WITH {FILLED_FLOWS_CTE}, {LIVE_EVENTS},
fills AS (SELECT feature, value AS fill FROM {unpivot_features_sql("medians", "1")}),
scales AS (
    SELECT feature, favg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM {unpivot_features_sql("filled", "record_id")} GROUP BY feature
),
scaled AS (
    SELECT event_id, feature, (if(isfinite(value), value, fill) - mean) / deviation AS value
    FROM {unpivot_features_sql("live", "event_id")} JOIN fills USING (feature) JOIN scales USING (feature)
)
SELECT event_id, {format_per_feature("max(value) FILTER (feature = '{0}') AS {0}")} FROM scaled GROUP BY event_id
"""
