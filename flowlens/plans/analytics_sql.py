"""The prediction-log queries in DuckDB SQL."""

from flowlens.plans.inputs_sql import DEDUPLICATED_PREDICTIONS, unpivot_features_sql
from flowlens.schema import FEATURES

_MALICIOUS = "upper(prediction_label) != 'BENIGN'"
_LOW_CONFIDENCE = "isfinite(confidence) AND confidence < 0.6"
_WITH_INPUTS = "logged JOIN flows USING (record_id)"


def _histogram(source: str, keys: str, bins: int) -> str:
    """Build CTEs that bin each group's finite ``value`` into ``histogram`` (keys, ``lo``, ``hi``, ``bin_no``, ``n``)."""
    return f"""
binned AS (
    SELECT {keys}, value, min(value) OVER own AS lo, max(value) OVER own AS hi,
           if(lo = hi, 0, least({bins - 1}, floor((value - lo) / (hi - lo) * {bins})))::INT AS bin_no
    FROM {source} WHERE isfinite(value) WINDOW own AS (PARTITION BY {keys})
),
bins AS (SELECT *, unnest(range({bins}))::INT AS bin_no FROM (SELECT DISTINCT {keys}, lo, hi FROM binned)),
histogram AS (SELECT bins.*, count(value) AS n FROM bins LEFT JOIN binned USING ({keys}, bin_no) GROUP BY ALL)"""


_CONFIDENCES = "(SELECT *, confidence AS value FROM logged)"

BATCH_FIGURES = f"""
WITH {DEDUPLICATED_PREDICTIONS}, {_histogram(_CONFIDENCES, "batch_id", 20)}
SELECT batch_id, count(*) AS n_records, count(*) FILTER (NOT {_MALICIOUS}) AS n_benign,
       n_records - n_benign AS n_malicious, n_malicious / n_records AS malicious_rate,
       count(*) FILTER ({_LOW_CONFIDENCE}) AS n_low_confidence,
       (SELECT list(n ORDER BY bin_no) FROM histogram h WHERE h.batch_id = logged.batch_id) AS confidence_bins,
       count(*) FILTER (record_id IN (SELECT record_id FROM flows)) AS n_with_input
FROM logged GROUP BY batch_id
"""

CLASS_SHARES = f"""
WITH {DEDUPLICATED_PREDICTIONS}
SELECT *, n_records / sum(n_records) OVER (PARTITION BY batch_id) AS share,
       row_number() OVER (PARTITION BY batch_id ORDER BY n_records DESC, prediction_label)::INT AS rank_no
FROM (SELECT batch_id, prediction_label, count(*) AS n_records FROM logged GROUP BY ALL)
"""

BATCH_SUMMARY = f"""
WITH {DEDUPLICATED_PREDICTIONS},
batches AS (
    SELECT batch_id, count(*) AS n_records, avg(confidence) FILTER (isfinite(confidence)) AS mean_confidence
    FROM logged GROUP BY batch_id
)
SELECT batch_id, batches.n_records, prediction_label AS top_prediction, top.n_records AS n_top, mean_confidence
FROM batches JOIN ({CLASS_SHARES}) top USING (batch_id) WHERE rank_no = 1
"""

DAILY_BREAKDOWN = f"""
WITH {DEDUPLICATED_PREDICTIONS}
SELECT model_name, scored_at::DATE AS scored_on, count(*) FILTER (NOT {_MALICIOUS}) AS n_benign,
       count(*) FILTER ({_MALICIOUS}) AS n_malicious, n_malicious / count(*) AS malicious_rate
FROM logged GROUP BY 1, 2
"""

CONFIDENCE_HISTOGRAM = f"""
WITH {DEDUPLICATED_PREDICTIONS}, {_histogram(_CONFIDENCES, "model_name", 20)}
SELECT model_name, bin_no, lo + (hi - lo) * bin_no / 20 AS bin_low, lo + (hi - lo) * (bin_no + 1) / 20 AS bin_high,
       n AS n_records
FROM histogram WHERE lo < hi OR bin_no = 0
"""

LOW_CONFIDENCE_REVIEW = f"""
WITH {DEDUPLICATED_PREDICTIONS}
SELECT prediction_id, batch_id, record_id, model_name, prediction_label, confidence,
       source_ip, destination_ip, destination_port, count(*) OVER (PARTITION BY batch_id) AS n_in_batch
FROM logged LEFT JOIN flows USING (record_id) WHERE {_LOW_CONFIDENCE}
"""

HOST_BREAKDOWN = f"""
WITH {DEDUPLICATED_PREDICTIONS},
traffic AS (SELECT *, count(*) OVER (PARTITION BY destination_ip, prediction_label) AS n_alike FROM {_WITH_INPUTS})
SELECT destination_ip, count(*) AS n_predictions, count(*) FILTER ({_MALICIOUS}) AS n_malicious,
       n_malicious / n_predictions AS malicious_rate,
       first(prediction_label ORDER BY n_alike DESC, prediction_label) FILTER ({_MALICIOUS}) AS top_attack,
       count(*) FILTER ({_LOW_CONFIDENCE}) AS n_low_confidence
FROM traffic GROUP BY destination_ip
"""

BATCH_HISTOGRAMS = f"""
WITH {DEDUPLICATED_PREDICTIONS}, {_histogram(unpivot_features_sql(_WITH_INPUTS, "batch_id", FEATURES[:6]), "batch_id, feature", 30)}
SELECT batch_id, feature, bin_no, lo AS min_value, hi AS max_value, n AS n_values
FROM histogram WHERE lo < hi OR bin_no = 0
"""

BATCH_CORRELATIONS = f"""
WITH {DEDUPLICATED_PREDICTIONS}, cells AS {unpivot_features_sql(_WITH_INPUTS, "batch_id, prediction_id")},
paired AS (
    SELECT a.batch_id, a.feature AS feature_a, b.feature AS feature_b,
           isfinite(a.value) AND isfinite(b.value) AS complete,
           if(complete, a.value, NULL) AS x, if(complete, b.value, NULL) AS y
    FROM cells a JOIN cells b USING (prediction_id) WHERE a.feature < b.feature
)
SELECT batch_id, feature_a, feature_b, count(x) AS n_pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM paired GROUP BY ALL
"""

LATEST_PREDICTIONS = """
SELECT record_id, prediction_id, batch_id, model_name, scored_at, prediction_label, confidence
FROM predictions QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY scored_at DESC, prediction_id DESC) = 1
"""
