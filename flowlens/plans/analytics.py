"""Analytics queries over the prediction log. Duplicate log entries are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from flowlens.jobs import batch_analysis
from flowlens.jobs.latest_predictions import LatestPredictionsTable
from flowlens.operators import summaries
from flowlens.operators.distributions import histogram_rows
from flowlens.operators.prediction_log import (
    deduplicate_predictions,
    host_breakdown,
    latest_predictions,
    select_low_confidence_predictions,
)
from flowlens.plans.inputs import resolve_output_folder, read_flows
from flowlens.sources.tables import read_table

_BATCH_KEYS = ["batch_id"]


def analyse_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    picks: Sequence[str] = (),
) -> DataFrame:
    """Write the analysis report for every scored batch and return each batch's key metrics."""
    flows, layout = read_flows(spark, data_dir)
    report_dir = resolve_output_folder(spark, out_dir)
    return batch_analysis.analyse_batches(
        _read_prediction_log(spark, data_dir), flows, layout.features, report_dir, picks
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored batch's row count, most frequent prediction and mean confidence."""
    predictions = deduplicate_predictions(
        _read_prediction_log(spark, data_dir),
        *_BATCH_KEYS,
        "prediction_label",
        "confidence",
    )
    return summaries.prediction_summary(
        summaries.label_tallies(predictions, _BATCH_KEYS), _BATCH_KEYS
    )


def attack_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each predicted class in each scored batch."""
    predictions = deduplicate_predictions(
        _read_prediction_log(spark, data_dir), *_BATCH_KEYS, "prediction_label"
    )
    return summaries.class_shares(
        summaries.label_tallies(predictions, _BATCH_KEYS), _BATCH_KEYS
    )


def benign_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count benign and malicious predictions per model and day."""
    keys = ["model_name", "scored_on"]
    log_df = _read_prediction_log(spark, data_dir).withColumn(
        "scored_on", to_date("scored_at")
    )
    aggregates_df = summaries.label_tallies(
        deduplicate_predictions(log_df, *keys, "prediction_label"), keys
    )
    return summaries.benign_breakdown(aggregates_df, keys).select(
        *keys, "n_benign", "n_malicious", "malicious_rate"
    )


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confidence histogram, with 20 equal-width bins over its observed range."""
    predictions = deduplicate_predictions(
        _read_prediction_log(spark, data_dir), "model_name", "confidence"
    )
    binned_df = summaries.confidence_bins(predictions, ["model_name"], "prediction_id")
    return (
        histogram_rows(binned_df)
        .drop("low", "high")
        .withColumnRenamed("n_values", "n_records")
    )


def low_confidence_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the predictions with a confidence below 0.6, with their flow's addresses, for manual review."""
    return select_low_confidence_predictions(
        _read_prediction_log(spark, data_dir), read_table(spark, data_dir, "flows")
    )


def host_attack_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predictions by destination host to show which hosts are targeted by attacks."""
    return host_breakdown(
        _read_prediction_log(spark, data_dir), read_table(spark, data_dir, "flows")
    )


def batch_feature_histograms(
    spark: SparkSession, data_dir: str, picks: Sequence[str] = ()
) -> DataFrame:
    """Compute per-batch histograms with 30 equal-width bins for the selected features (default: the first six)."""
    flows, layout = read_flows(spark, data_dir)
    features = picks or layout.features[: batch_analysis.N_BINNED_FEATURES]
    predictions = deduplicate_predictions(
        _read_prediction_log(spark, data_dir), *_BATCH_KEYS, "record_id"
    )
    return batch_analysis.compute_input_histograms(
        batch_analysis.join_batch_inputs(predictions, flows, features), features
    )


def batch_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of all input features for each scored batch."""
    flows, layout = read_flows(spark, data_dir)
    predictions = deduplicate_predictions(
        _read_prediction_log(spark, data_dir), *_BATCH_KEYS, "record_id"
    )
    return batch_analysis.compute_input_correlations(
        predictions, flows, layout.features
    )


def upsert_latest_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the log into the ``latest_predictions`` table one day at a time and return the table's contents."""
    log_df = _read_prediction_log(spark, data_dir)
    table = LatestPredictionsTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/latest_predictions"
    )
    table.merge_by_day(log_df)
    merged_df = table.read()
    return latest_predictions(log_df) if merged_df is None else merged_df


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")
