"""DuckDB SQL equivalents of the exact evaluation queries."""

from flowlens.plans.inputs_sql import (
    CLASS_SCORES,
    LABEL,
    DEDUPLICATED_PREDICTIONS,
    HAS_VALID_PROBABILITIES,
    safe_divide_sql,
)

_LOGGED_PAIRS = f"""{DEDUPLICATED_PREDICTIONS},
pairs AS (
    SELECT model_name, {LABEL} AS true_label, prediction_label, prediction_id
    FROM logged JOIN flows USING (record_id) WHERE attack_type IS NOT NULL
)"""

_LABELS = "(SELECT list(label ORDER BY class_code) FROM model_classes)"
_LISTED_CLASSES = f"""
classes AS (SELECT model_name, unnest({_LABELS}) AS label FROM (SELECT DISTINCT model_name FROM logged))"""
_TRUE_CLASSES = (
    "classes AS (SELECT DISTINCT model_name, true_label AS label FROM pairs)"
)
_JUDGEABLE = f"judgeable AS (SELECT * FROM holdout_scores WHERE true_label IS NOT NULL AND {HAS_VALID_PROBABILITIES})"
_MOST_PROBABLE = f"{_LABELS}[list_position(probabilities, list_max(probabilities))]"

_MATRIX = """
grid AS (
    SELECT model_name, t.label AS true_label, p.label AS prediction_label
    FROM classes t JOIN classes p USING (model_name)
),
matrix AS (
    SELECT model_name, true_label, prediction_label, count(prediction_id) AS n_predictions
    FROM grid LEFT JOIN pairs USING (model_name, true_label, prediction_label) GROUP BY ALL
)"""

# Expects scores(model_name, label, score, is_positive).
_CURVES = """
points AS (
    SELECT model_name, label, score AS threshold,
           (sum(count_if(is_positive)) OVER downwards)::BIGINT AS true_positives,
           (sum(count_if(NOT is_positive)) OVER downwards)::BIGINT AS false_positives
    FROM scores GROUP BY model_name, label, score
    WINDOW downwards AS (PARTITION BY model_name, label ORDER BY score DESC)
    UNION ALL
    SELECT DISTINCT model_name, label, NULL, 0, 0 FROM scores
),
rates AS (
    SELECT *, true_positives + false_positives AS n_flagged,
           true_positives / nullif(max(true_positives) OVER curve, 0) AS tpr,
           false_positives / nullif(max(false_positives) OVER curve, 0) AS fpr,
           coalesce(true_positives / nullif(n_flagged, 0), 1) AS precision
    FROM points WINDOW curve AS (PARTITION BY model_name, label)
),
trapezoids AS (
    SELECT *, (fpr - lag(fpr) OVER along) * (tpr + lag(tpr) OVER along) / 2 AS under_roc,
           (tpr - lag(tpr) OVER along) * (precision + lag(precision) OVER along) / 2 AS under_pr
    FROM rates WINDOW along AS (PARTITION BY model_name, label ORDER BY n_flagged)
),
areas AS (
    SELECT model_name, label, max(true_positives) AS n_positive, max(false_positives) AS n_negative,
           sum(under_roc) AS roc_auc, sum(under_pr) AS pr_auc
    FROM trapezoids GROUP BY ALL
)"""

_ATTACK_CURVES = f"""{_JUDGEABLE},
scores AS (
    SELECT model_name, 'attack' AS label, true_label != 'BENIGN' AS is_positive,
           1 - probabilities[(SELECT class_code + 1 FROM model_classes WHERE label = 'BENIGN')] AS score
    FROM judgeable
), {_CURVES}"""

PREDICTION_ALIGNMENT = """
WITH per_record AS (
    SELECT model_name, record_id, count(DISTINCT prediction_id) AS n, count(*) AS n_logged FROM predictions GROUP BY ALL
),
per_model AS (
    SELECT model_name, sum(n)::BIGINT AS n_predictions, sum(n_logged - n)::BIGINT AS n_repeated_rows,
           count(*) AS n_records, count(*) FILTER (n > 1) AS n_rescored, count(*) - count(f.record_id) AS n_unknown,
           count(f.record_id) - count(attack_type) AS n_unlabelled,
           (SELECT count(*) FROM flows) - count(f.record_id) AS n_unscored
    FROM per_record p LEFT JOIN flows f ON p.record_id = f.record_id GROUP BY model_name
)
SELECT *, n_rescored + n_unknown + n_unlabelled + n_unscored = 0 AS aligned FROM per_model
"""

CONFUSION_MATRIX = (
    f"WITH {_LOGGED_PAIRS}, {_LISTED_CLASSES}, {_MATRIX} SELECT * FROM matrix"
)

CONFUSION_SHARES = f"""
WITH {_LOGGED_PAIRS},
classes AS (SELECT DISTINCT model_name, unnest([true_label, prediction_label]) AS label FROM pairs), {_MATRIX}
SELECT *, {safe_divide_sql("n_predictions", "sum(n_predictions) OVER of_true")} AS share_of_true,
       {safe_divide_sql("n_predictions", "sum(n_predictions) OVER of_predicted")} AS share_of_predicted,
       {safe_divide_sql("n_predictions", "sum(n_predictions) OVER (PARTITION BY model_name)")} AS share_of_all
FROM matrix
WINDOW of_true AS (PARTITION BY model_name, true_label), of_predicted AS (PARTITION BY model_name, prediction_label)
"""

CLASS_REPORT = f"WITH {_LOGGED_PAIRS}, {_LISTED_CLASSES}, {CLASS_SCORES} SELECT * FROM class_report"

MODEL_METRICS = f"""
WITH {_LOGGED_PAIRS}, {_TRUE_CLASSES}, {CLASS_SCORES},
accuracies AS (SELECT model_name, avg((true_label = prediction_label)::INT) AS accuracy FROM pairs GROUP BY ALL)
SELECT model_name, support AS n_predictions, accuracy, precision AS precision_weighted, recall AS recall_weighted,
       f1 AS f1_weighted
FROM class_report JOIN accuracies USING (model_name) WHERE row_kind = 'average' AND label = 'weighted'
"""

DETECTION_RATES = f"""
WITH {_LOGGED_PAIRS}
SELECT model_name, true_label, upper(true_label) != 'BENIGN' AS is_attack, count(*) AS n_predictions,
       count(*) FILTER (upper(prediction_label) != 'BENIGN') AS n_flagged,
       count(*) FILTER (true_label = prediction_label) AS n_exact, n_flagged / n_predictions AS flagged_rate
FROM pairs GROUP BY model_name, true_label
"""

BEST_MODEL = f"""
WITH {_JUDGEABLE}, pairs AS (SELECT *, {_MOST_PROBABLE} AS prediction_label FROM judgeable),
{_TRUE_CLASSES}, {CLASS_SCORES}
SELECT model_name, support AS n_samples, precision AS precision_weighted, f1 AS f1_weighted,
       row_number() OVER (ORDER BY f1 DESC, precision DESC, model_name != 'forest', model_name) = 1 AS is_best
FROM class_report WHERE row_kind = 'average' AND label = 'weighted'
"""

DECODED_PROBABILITIES = f"""
SELECT sample_id, model_name, {_MOST_PROBABLE} AS prediction_label, list_max(probabilities) AS confidence,
       map({_LABELS}, probabilities) AS class_probabilities
FROM (SELECT * REPLACE (if({HAS_VALID_PROBABILITIES}, probabilities, NULL) AS probabilities) FROM holdout_scores)
"""

ROC_POINTS = f"""
WITH {_ATTACK_CURVES}
SELECT model_name, true_positives, false_positives, threshold, fpr, tpr, roc_auc
FROM rates JOIN areas USING (model_name) WHERE roc_auc IS NOT NULL
"""

PRECISION_RECALL_POINTS = f"""
WITH {_ATTACK_CURVES}
SELECT model_name, n_flagged, true_positives, threshold, precision, tpr AS recall, pr_auc
FROM rates JOIN areas USING (model_name) WHERE pr_auc IS NOT NULL
"""

_CLASS_CURVES = f"""{_JUDGEABLE},
scores AS (
    SELECT *, true_label = label AS is_positive
    FROM (SELECT model_name, true_label, unnest({_LABELS}) AS label, unnest(probabilities) AS score FROM judgeable)
), {_CURVES}"""

AREAS_BY_CLASS = f"WITH {_CLASS_CURVES} SELECT * FROM areas"

POINTS_BY_CLASS = f"""
WITH {_CLASS_CURVES}
SELECT model_name, label, n_flagged, threshold, true_positives, false_positives, tpr, fpr, precision
FROM rates WHERE tpr IS NOT NULL
"""

SCORE_BANDS = """
WITH folds AS (
    SELECT run_id, train_size, if(isfinite(train_score), train_score, NULL) AS train,
           if(isfinite(val_score), val_score, NULL) AS val
    FROM fold_scores
)
SELECT run_id, train_size, count(*)::INT AS n_folds,
       if(count(train) = n_folds, avg(train), NULL) AS train_mean,
       if(count(train) = n_folds, stddev_pop(train), NULL) AS train_std,
       if(count(val) = n_folds, avg(val), NULL) AS val_mean,
       if(count(val) = n_folds, stddev_pop(val), NULL) AS val_std
FROM folds GROUP BY run_id, train_size
"""
