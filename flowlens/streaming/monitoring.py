"""Incremental aggregates over the prediction log and the live feed. Redelivered rows are deduplicated."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from flowlens.functions.sql import to_aliased_columns, over, quote_identifiers
from flowlens.operators.duplicates import normalise_missing_values
from flowlens.operators.lookup_table import LookupTable
from flowlens.operators.metrics import confusion_counts
from flowlens.operators.moments import feature_moments, merge_moments
from flowlens.operators.prediction_log import count_per_record, true_labels
from flowlens.operators.summaries import AGGREGATE_COLUMNS, label_tallies
from flowlens.streaming.feeds import deduplicate_stream
from flowlens.streaming.sinks import RunningSummary
from flowlens.workspace import checkpoint_dataframe


def hourly_class_shares(prediction_log: DataFrame, job_dir: str) -> RunningSummary:
    """Aggregate the count, share, mean confidence and low-confidence count per hour and predicted label."""
    # Avoid date_trunc: it converts through the session time zone, where DST transitions skip some hours.
    hour_start = "timestampadd(HOUR, hour(scored_at), cast(to_date(scored_at) AS timestamp_ntz)) AS hour_start"
    predictions = prediction_log.selectExpr(
        "prediction_id", hour_start, "prediction_label", "confidence"
    )

    def combine(aggregates: DataFrame) -> DataFrame:
        totals = to_aliased_columns(
            **{name: f"sum({name})" for name in AGGREGATE_COLUMNS}
        )
        return aggregates.groupBy("hour_start", "prediction_label").agg(*totals)

    def compute_shares(aggregates: DataFrame) -> DataFrame:
        return aggregates.selectExpr(
            "hour_start",
            "prediction_label",
            "n_records",
            f"n_records / sum(n_records) {over(['hour_start'])} AS share",
            "try_divide(confidence_sum, n_confidences) AS mean_confidence",
            "n_low_confidence",
        )

    summarise = partial(label_tallies, keys=["hour_start"])
    return RunningSummary(
        deduplicate_stream(predictions, "prediction_id"),
        job_dir,
        summarise,
        combine,
        compute_shares,
    )


def running_confusion(
    prediction_log: DataFrame, flows: DataFrame, job_dir: str
) -> RunningSummary:
    """Aggregate each model's confusion matrix and accuracy against the labels in the static ``flows`` table."""
    predictions = prediction_log.select(
        "prediction_id", "record_id", "model_name", "prediction_label"
    )
    label_lookup = LookupTable(true_labels(flows), "record_id")

    def add_accuracy(counts: DataFrame) -> DataFrame:
        n_correct = f"sum(if(true_label = prediction_label, n_predictions, 0)) {over(['model_name'])}"
        return counts.selectExpr(
            "*",
            f"{n_correct} / sum(n_predictions) {over(['model_name'])} AS model_accuracy",
        )

    def summarise(batch_df: DataFrame) -> DataFrame:
        return confusion_counts(
            label_lookup.join(checkpoint_dataframe(count_per_record(batch_df))),
            ["model_name"],
            weight="count",
        )

    combine = partial(confusion_counts, keys=["model_name"], weight="n_predictions")
    return RunningSummary(
        deduplicate_stream(predictions, "prediction_id"),
        job_dir,
        summarise,
        combine,
        add_accuracy,
    )


def daily_feature_statistics(
    feed: DataFrame, features: Sequence[str], job_dir: str
) -> RunningSummary:
    """Aggregate finite and invalid value counts, mean, sample stddev, min and max per capture date and feature."""
    events = feed.selectExpr(
        "event_id", "to_date(captured_at) AS captured_on", *quote_identifiers(features)
    )

    def compute_statistics(moments: DataFrame) -> DataFrame:
        (std,) = to_aliased_columns(
            std="sqrt(try_divide(squared_deviations, n_values - 1))"
        )
        return moments.select(
            "captured_on",
            "feature",
            "n_values",
            "n_dirty",
            "mean",
            std,
            "min_value",
            "max_value",
        )

    summarise = partial(feature_moments, features=features, keys=["captured_on"])
    combine = partial(merge_moments, keys=["captured_on"])
    return RunningSummary(
        deduplicate_stream(events, "event_id"),
        job_dir,
        summarise,
        combine,
        compute_statistics,
    )


def distinct_measurements(
    feed: DataFrame, features: Sequence[str], job_dir: str
) -> RunningSummary:
    """Group events by feature values, tracking the minimum ``event_id``, count, and first and last arrival times."""
    events = normalise_missing_values(feed, features, ["event_id", "received_at"])

    def combine(aggregates: DataFrame) -> DataFrame:
        return aggregates.groupBy(*quote_identifiers(features)).agg(
            *to_aliased_columns(
                event_id="min(event_id)",
                n_events="sum(n_events)",
                first_received_at="min(first_received_at)",
                last_received_at="max(last_received_at)",
            )
        )

    def summarise(batch_df: DataFrame) -> DataFrame:
        initial_aggs = to_aliased_columns(
            n_events="1L",
            first_received_at="received_at",
            last_received_at="received_at",
        )
        return combine(batch_df.select("*", *initial_aggs))

    return RunningSummary(
        deduplicate_stream(events, "event_id"), job_dir, summarise, combine
    )
