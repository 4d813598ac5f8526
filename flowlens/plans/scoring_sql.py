"""DuckDB SQL equivalents of the deployed model and export queries."""

from flowlens.plans.inputs_sql import (
    CLASS_SCORES,
    DEPLOYED_PREDICTIONS,
    LABEL,
    LIVE_EVENTS,
    DEDUPLICATED_PREDICTIONS,
    unpivot_features_sql,
)

MODEL_INPUTS = f"""
WITH {LIVE_EVENTS},
rounded AS (
    SELECT event_id, feature_no, if(isfinite(try_cast(value AS FLOAT)), try_cast(value AS FLOAT), NULL) AS value
    FROM {unpivot_features_sql("live", "event_id")} JOIN model_features USING (feature)
)
SELECT event_id, list(value ORDER BY feature_no) AS feature_values, (count(*) - count(value))::INT AS n_missing
FROM rounded GROUP BY event_id
"""

DEPLOYED_SCORES = f"""
WITH RECURSIVE {LIVE_EVENTS}, inputs AS {unpivot_features_sql("live", "event_id AS id")}, {DEPLOYED_PREDICTIONS}
SELECT id AS event_id, prediction_label, confidence, probabilities FROM predicted
"""

DEPLOYED_METRICS = f"""
WITH RECURSIVE inputs AS {unpivot_features_sql("flows", "record_id AS id")}, {DEPLOYED_PREDICTIONS},
pairs AS (
    SELECT 'deployed' AS model_name, {LABEL} AS true_label, prediction_label
    FROM flows JOIN predicted ON id = record_id WHERE attack_type IS NOT NULL
),
classes AS (SELECT 'deployed' AS model_name, label FROM model_classes), {CLASS_SCORES}
SELECT 'confusion' AS section, t.label, p.label AS metric,
       (SELECT count(*) FROM pairs WHERE true_label = t.label AND prediction_label = p.label)::DOUBLE AS value
FROM classes t JOIN classes p USING (model_name)
UNION ALL SELECT row_kind, label, unnest(['precision', 'recall', 'f1']), unnest([precision, recall, f1])
FROM class_report
UNION ALL SELECT 'class', label, 'support', support FROM class_scores
UNION ALL SELECT 'overall', 'all', 'accuracy', avg((true_label = prediction_label)::INT) FROM pairs
"""

SCORED_FLOWS = f"""
WITH {DEDUPLICATED_PREDICTIONS}
SELECT prediction_id, batch_id, flows.*, prediction_label, confidence
FROM logged JOIN flows ON logged.record_id = flows.record_id
"""
