"""Evaluate previously trained models using logged predictions, holdout probabilities and fold scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowlens.errors import DataError
from flowlens.models.deployed import load_labels
from flowlens.operators import curves, metrics
from flowlens.operators.columns import require_rows
from flowlens.operators.holdout import (
    attack_scores,
    decode_probabilities,
    filter_evaluable_rows,
    one_vs_rest_scores,
)
from flowlens.operators.prediction_log import (
    check_alignment,
    compute_confusion_counts,
    deduplicate_predictions,
)
from flowlens.plans.inputs import resolve_output_folder
from flowlens.sources.reports import write_confusion_csv, write_reports
from flowlens.sources.tables import read_table
from flowlens.workspace import checkpoint_dataframe

_MODEL_KEYS = ["model_name"]
_MODEL_CLASS_KEYS = ["model_name", "label"]


def check_prediction_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model's predictions match the labelled records one-to-one."""
    return check_alignment(
        read_table(spark, data_dir, "predictions"), read_table(spark, data_dir, "flows")
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each model's confusion matrix over the full class list and write it as CSV."""
    labels = load_labels(spark, data_dir)
    # Add a placeholder row per model so that models that never scored a labelled record get an all-zero matrix.
    models_df = (
        read_table(spark, data_dir, "predictions").select(*_MODEL_KEYS).distinct()
    )
    counts_df = _load_confusion_counts(spark, data_dir).unionByName(
        models_df, allowMissingColumns=True
    )
    confusion_df = checkpoint_dataframe(
        metrics.confusion_rows(counts_df, labels, _MODEL_KEYS)
    )
    write_confusion_csv(confusion_df, labels, resolve_output_folder(spark, out_dir))
    return metrics.confusion_matrix(confusion_df, _MODEL_KEYS)


def confusion_matrix_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each model's confusion matrix by true class, predicted class and overall total."""
    confusion_df = metrics.confusion_rows(
        _load_confusion_counts(spark, data_dir), keys=_MODEL_KEYS
    )
    return metrics.normalised(
        metrics.confusion_matrix(confusion_df, _MODEL_KEYS), _MODEL_KEYS
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall, F1 and support per class, with macro and weighted averages."""
    return metrics.class_report(
        _load_confusion_counts(spark, data_dir),
        _MODEL_KEYS,
        load_labels(spark, data_dir),
    )


def model_metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged models on accuracy and weighted precision, recall and F1."""
    return metrics.overall_metrics(_load_confusion_counts(spark, data_dir), _MODEL_KEYS)


def attack_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's detection rate per attack class and false positive rate on benign traffic."""
    return metrics.detection_rates(_load_confusion_counts(spark, data_dir), _MODEL_KEYS)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the candidate model with the highest weighted F1 on the holdout set."""
    holdout_df, labels = _load_holdout(spark, data_dir)
    counts_df = metrics.confusion_counts(
        decode_probabilities(filter_evaluable_rows(holdout_df, labels), labels),
        _MODEL_KEYS,
    )
    return metrics.mark_best_model(
        metrics.overall_metrics(counts_df, _MODEL_KEYS)
    ).selectExpr(
        *_MODEL_KEYS,
        "n_predictions AS n_samples",
        "precision_weighted",
        "f1_weighted",
        "is_best",
    )


def decode_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each probability array into a predicted label, a confidence and a label-to-probability map."""
    decoded_df = decode_probabilities(*_load_holdout(spark, data_dir))
    return decoded_df.select(
        "sample_id",
        *_MODEL_KEYS,
        "prediction_label",
        "confidence",
        "class_probabilities",
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's attack-vs-benign ROC curve and AUC over all thresholds."""
    return curves.roc_curve(_attack_thresholds(spark, data_dir), _MODEL_KEYS)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's attack-vs-benign precision-recall curve and AUC over all thresholds."""
    return curves.precision_recall_curve(
        _attack_thresholds(spark, data_dir), _MODEL_KEYS
    )


def curve_areas_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC and precision-recall AUC for each model and class."""
    scores_df = one_vs_rest_scores(*_load_holdout(spark, data_dir))
    return curves.curve_areas(
        curves.thresholds(scores_df, _MODEL_CLASS_KEYS), _MODEL_CLASS_KEYS
    )


def class_curve_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    positives: Sequence[str] = (),
) -> DataFrame:
    """Compute one-vs-rest ROC and precision-recall points for the classes in ``positives`` (default: all).

    Writes the points to ``class_curves`` and the AUCs to ``class_curve_areas``.
    """
    holdout_df, labels = _load_holdout(spark, data_dir)
    require_rows(holdout_df, "the held-out scores")
    if unknown_labels := [label for label in positives if label not in labels]:
        raise DataError(f"The classes {list(labels)} do not include {unknown_labels}.")
    scores_df = one_vs_rest_scores(holdout_df, labels)
    thresholds_df = curves.thresholds(
        scores_df.filter(scores_df.label.isin(*(positives or labels))),
        _MODEL_CLASS_KEYS,
    )
    points_df = curves.both_curves(thresholds_df, _MODEL_CLASS_KEYS)
    auc_df = curves.curve_areas(thresholds_df, _MODEL_CLASS_KEYS).filter(
        "n_positive > 0"
    )
    write_reports(
        spark,
        {"class_curves": points_df, "class_curve_areas": auc_df},
        resolve_output_folder(spark, out_dir),
    )
    return points_df


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC for each model and class to within 0.002, without sorting the scores."""
    scores_df = one_vs_rest_scores(*_load_holdout(spark, data_dir))
    return curves.approximate_roc_areas(scores_df, _MODEL_CLASS_KEYS, "sample_id")


def learning_curve_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the recorded fold scores per run and training size."""
    scores_df = read_table(spark, data_dir, "fold_scores")
    require_rows(scores_df, "the fold scores")
    return metrics.score_bands(scores_df, ["run_id", "train_size"])


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = read_table(spark, data_dir, "predictions")
    predictions_df = deduplicate_predictions(
        log_df, "record_id", *_MODEL_KEYS, "prediction_label"
    )
    return compute_confusion_counts(
        predictions_df, read_table(spark, data_dir, "flows")
    )


def _load_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, tuple[str, ...]]:
    return read_table(spark, data_dir, "holdout_scores"), load_labels(spark, data_dir)


def _attack_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.thresholds(
        attack_scores(*_load_holdout(spark, data_dir)), _MODEL_KEYS
    )
