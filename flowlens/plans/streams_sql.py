"""DuckDB SQL for the expected output of the streaming queries once all input is processed."""

from flowlens.plans.inputs_sql import (
    DEPLOYED_PREDICTIONS,
    LABEL,
    LIVE_EVENTS,
    DEDUPLICATED_PREDICTIONS,
    NAN_AS_NULL,
    unpivot_features_sql,
)

ALERTS = f"""
WITH RECURSIVE {LIVE_EVENTS}, inputs AS {unpivot_features_sql("live", "event_id AS id")}, {DEPLOYED_PREDICTIONS}
SELECT event_id, captured_at, source_ip, destination_ip, prediction_label, confidence,
       upper(prediction_label) != 'BENIGN' AS is_malicious, confidence < 0.6 AS needs_review
FROM live JOIN predicted ON id = event_id WHERE is_malicious OR needs_review
"""

HOURLY_CLASS_SHARES = f"""
WITH {DEDUPLICATED_PREDICTIONS}
SELECT hour_start, prediction_label, count(*) AS n_records,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share,
       avg(confidence) FILTER (isfinite(confidence)) AS mean_confidence,
       count(*) FILTER (isfinite(confidence) AND confidence < 0.6) AS n_low_confidence
FROM (SELECT *, date_trunc('hour', scored_at) AS hour_start FROM logged) GROUP BY hour_start, prediction_label
"""

RUNNING_CONFUSION = f"""
WITH {DEDUPLICATED_PREDICTIONS},
cells AS (
    SELECT model_name, {LABEL} AS true_label, prediction_label, count(*) AS n_predictions
    FROM logged JOIN flows USING (record_id) WHERE attack_type IS NOT NULL GROUP BY ALL
)
SELECT *, sum(if(true_label = prediction_label, n_predictions, 0)) OVER own / sum(n_predictions) OVER own
              AS model_accuracy
FROM cells WINDOW own AS (PARTITION BY model_name)
"""

DAILY_FEATURE_STATISTICS = f"""
WITH {LIVE_EVENTS}, cells AS {unpivot_features_sql("live", "captured_at::DATE AS captured_on")}
SELECT captured_on, feature, count(value) AS n_values, count(*) - count(value) AS n_dirty, favg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
FROM (SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM cells) GROUP BY ALL
"""

DISTINCT_MEASUREMENTS = f"""
SELECT min(event_id) AS event_id, count(DISTINCT event_id) AS n_events, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM live_flows GROUP BY {NAN_AS_NULL}
"""
