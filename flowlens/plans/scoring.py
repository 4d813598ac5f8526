"""Score stored flows with the deployed forest or a newly trained model, and export the results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs.evaluation import evaluate
from flowlens.jobs.upload_scoring import score_uploads
from flowlens.models.deployed import load_deployed, load_feature_headers
from flowlens.models.fitting import COMPACT_FOREST, LearnerSettings, fit_classifier
from flowlens.operators.columns import (
    align_features,
    select_labelled_rows,
    require_features,
)
from flowlens.operators.metrics import RATES, confusion_matrix
from flowlens.operators.prediction_log import deduplicate_predictions, join_flow_records
from flowlens.plans.inputs import (
    resolve_output_folder,
    read_live_events,
    load_standardised_examples,
)
from flowlens.schema import LABEL_COLUMN
from flowlens.sources.reports import read_csv, write_csv
from flowlens.sources.tables import read_table


def align_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the deployed model's features from live events, in model input order and cast to single precision."""
    features = tuple(load_feature_headers(spark, data_dir))
    return align_features(
        read_live_events(spark, data_dir, features), features, ["event_id"]
    )


def score_with_deployed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live events with the deployed forest, returning predictions and class probabilities."""
    classifier = load_deployed(spark, data_dir)
    scored_df = classifier.score(read_live_events(spark, data_dir, classifier.features))
    return scored_df.select(
        "event_id", "prediction_label", "confidence", "probabilities"
    )


def score_live_flows(
    spark: SparkSession, data_dir: str, learner: LearnerSettings = COMPACT_FOREST
) -> DataFrame:
    """Train on the labelled flows and score all live events, including those with missing or non-finite values."""
    training_set, scaler = load_standardised_examples(spark, data_dir)
    events_df = read_live_events(spark, data_dir, training_set.features)
    scored_df = fit_classifier(training_set, scaler, learner).score(events_df)
    return scored_df.select(
        "event_id", "prediction_label", "confidence", "class_probabilities"
    )


def score_uploads_with_new_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: LearnerSettings = COMPACT_FOREST,
) -> DataFrame:
    """Retrain on the features required in uploads, then validate, score and export each uploaded file."""
    training_set, scaler = load_standardised_examples(spark, data_dir)
    upload_training_set = replace(
        training_set, features=tuple(load_feature_headers(spark, data_dir))
    )
    classifier = fit_classifier(upload_training_set, scaler, learner)
    return score_uploads(
        read_table(spark, data_dir, "upload_csv"),
        classifier,
        resolve_output_folder(spark, out_dir),
    )


def evaluate_deployed_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the deployed forest on all labelled flows, write the reports and return the metrics in long format."""
    classifier = load_deployed(spark, data_dir)
    flows_df = read_table(spark, data_dir, "flows")
    require_features(flows_df, classifier.features)
    result = evaluate(
        classifier,
        select_labelled_rows(flows_df, LABEL_COLUMN, classifier.features),
        resolve_output_folder(spark, out_dir),
    )
    confusion_df = confusion_matrix(result.confusion).selectExpr(
        "'confusion' AS section",
        "true_label AS label",
        "prediction_label AS metric",
        "double(n_predictions) AS value",
    )
    metrics_df = result.report.unpivot(
        ["row_kind", "label"], [*RATES, "support"], "metric", "value"
    )
    accuracy_df = result.overall.selectExpr(
        "'overall'", "'all'", "'accuracy'", "accuracy"
    )
    return confusion_df.union(
        metrics_df.filter("row_kind = 'class' OR metric != 'support'")
    ).union(accuracy_df)


def export_scored_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join logged predictions to their input records, export them to ``scored_flows`` and read the CSV files back."""
    flows_df = read_table(spark, data_dir, "flows")
    prediction_cols = ["prediction_label", "confidence"]
    predictions_df = deduplicate_predictions(
        read_table(spark, data_dir, "predictions"),
        "batch_id",
        "record_id",
        *prediction_cols
    )
    scored_df = join_flow_records(
        predictions_df, flows_df, flows_df.drop("record_id").columns
    )
    export_df = scored_df.select(
        "prediction_id", "batch_id", *flows_df.columns, *prediction_cols
    )
    return read_csv(
        spark,
        write_csv(export_df, resolve_output_folder(spark, out_dir), "scored_flows"),
        export_df.schema,
    )
