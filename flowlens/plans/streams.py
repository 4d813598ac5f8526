"""Incremental streaming queries over the live feed and the prediction log.

Each query processes any new files and returns its output table. Rerunning with the same
``out_dir`` reads only the files that arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from flowlens.models.deployed import load_deployed
from flowlens.models.fitting import COMPACT_FOREST, LearnerSettings, fit_classifier
from flowlens.models.registry import has_published, load_published, publish
from flowlens.plans.inputs import resolve_output_folder, load_standardised_examples
from flowlens.schema import FEATURES, LIVE_FEED_SCHEMA, PREDICTION_LOG_SCHEMA
from flowlens.sources.tables import read_table, table_path
from flowlens.streaming import monitoring, scoring
from flowlens.streaming.feeds import read_feed
from flowlens.streaming.sinks import RunningSummary, append_to_table, table_folder


def stream_score_trained_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: LearnerSettings = COMPACT_FOREST,
) -> DataFrame:
    """Score new live events with the model saved in ``<out_dir>/model``, training one first if none exists."""
    folder = resolve_output_folder(spark, out_dir)
    model_dir = f"{folder}/model"
    if not has_published(spark, model_dir):
        publish(
            spark,
            fit_classifier(*load_standardised_examples(spark, data_dir), learner),
            model_dir,
        )
    classifier = load_published(spark, model_dir)
    feed = _read_live_feed(spark, data_dir, classifier.features)
    return _append_and_read(
        scoring.score_events(feed, classifier), f"{folder}/scored_events"
    )


def stream_deployed_model_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the live feed with the deployed forest and store the events that are malicious or need review."""
    classifier = load_deployed(spark, data_dir)
    alerts = scoring.select_alerts(
        _read_live_feed(spark, data_dir, classifier.features), classifier
    )
    return _append_and_read(alerts, f"{resolve_output_folder(spark, out_dir)}/alerts")


def stream_attack_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the hourly count, share and mean confidence of each predicted class."""
    folder = f"{resolve_output_folder(spark, out_dir)}/hourly_class_shares"
    return _refresh_and_read(
        monitoring.hourly_class_shares(_read_prediction_feed(spark, data_dir), folder)
    )


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each model's confusion matrix against the ground-truth labels."""
    flows = read_table(spark, data_dir, "flows")
    folder = f"{resolve_output_folder(spark, out_dir)}/running_confusion"
    return _refresh_and_read(
        monitoring.running_confusion(
            _read_prediction_feed(spark, data_dir), flows, folder
        )
    )


def stream_feature_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the live feed's daily feature statistics, including counts of null or non-finite values."""
    folder = f"{resolve_output_folder(spark, out_dir)}/daily_feature_statistics"
    return _refresh_and_read(
        monitoring.daily_feature_statistics(
            _read_live_feed(spark, data_dir), FEATURES, folder
        )
    )


def stream_remove_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the live feed on its feature values across all micro-batches and runs."""
    folder = f"{resolve_output_folder(spark, out_dir)}/distinct_measurements"
    return _refresh_and_read(
        monitoring.distinct_measurements(
            _read_live_feed(spark, data_dir), FEATURES, folder
        )
    ).drop(*FEATURES)


def _read_live_feed(
    spark: SparkSession, data_dir: str, features: tuple[str, ...] = FEATURES
) -> DataFrame:
    return read_feed(
        spark, table_path(data_dir, "live_flows"), LIVE_FEED_SCHEMA, features
    )


def _read_prediction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "predictions"), PREDICTION_LOG_SCHEMA)


def _append_and_read(rows: DataFrame, folder: str) -> DataFrame:
    append_to_table(rows, folder).awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(table_folder(folder))


def _refresh_and_read(summary: RunningSummary) -> DataFrame:
    summary.start().awaitTermination()
    return summary.read()
