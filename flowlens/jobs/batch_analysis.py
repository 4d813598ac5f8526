"""Analysis report for every scored batch in the prediction log.

Writes the CSV directories ``breakdown``, ``confidence_histograms``, ``feature_histograms`` and
``feature_correlations`` under the report directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowlens.functions.sql import to_aliased_columns
from flowlens.operators.columns import unpivot_finite_features, require_rows
from flowlens.operators.correlation.pearson import pearson_by_group
from flowlens.operators.distributions import bin_counts, histogram_rows
from flowlens.operators.joins import HotKeys
from flowlens.operators.prediction_log import deduplicate_predictions, join_flow_records
from flowlens.operators.summaries import (
    benign_breakdown,
    confidence_bins,
    label_tallies,
)
from flowlens.session import run_concurrently
from flowlens.sources.reports import write_csv
from flowlens.workspace import checkpoint_dataframe, stored

N_BINNED_FEATURES = 6
FEATURE_BINS = 30


def analyse_batches(
    log_df: DataFrame,
    flows: DataFrame,
    features: Sequence[str],
    report_dir: str,
    features_to_bin: Sequence[str] = (),
) -> DataFrame:
    """Write the report and return summary metrics per batch. ``features_to_bin`` defaults to the first few features."""
    require_rows(log_df, "the prediction log")
    predictions = stored(
        deduplicate_predictions(
            log_df, "batch_id", "record_id", "prediction_label", "confidence"
        )
    )
    binned_features = features_to_bin or features[:N_BINNED_FEATURES]
    inputs = join_batch_inputs(predictions, flows, binned_features)

    def write_breakdown() -> DataFrame:
        breakdown = checkpoint_dataframe(
            benign_breakdown(label_tallies(predictions, ["batch_id"]), ["batch_id"])
        )
        write_csv(breakdown, report_dir, "breakdown")
        return breakdown

    def write_confidence_histograms() -> DataFrame:
        histograms = checkpoint_dataframe(
            confidence_bins(predictions, ["batch_id"], "prediction_id")
        )
        write_csv(
            histogram_rows(histograms).drop("low", "high"),
            report_dir,
            "confidence_histograms",
        )
        return histograms.selectExpr("batch_id", "counts AS confidence_bins")

    breakdown, confidence, *_ = run_concurrently(
        log_df.sparkSession,
        [
            write_breakdown,
            write_confidence_histograms,
            lambda: write_csv(
                compute_input_histograms(inputs, binned_features),
                report_dir,
                "feature_histograms",
            ),
            lambda: write_csv(
                compute_input_correlations(predictions, flows, features),
                report_dir,
                "feature_correlations",
            ),
        ],
    )
    input_counts = inputs.groupBy("batch_id").agg(
        *to_aliased_columns(n_with_input="count(1)")
    )
    return (
        breakdown.join(confidence, "batch_id", "left")
        .join(input_counts, "batch_id", "left")
        .fillna(0, "n_with_input")
    )


def join_batch_inputs(
    predictions: DataFrame, flows: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Join predictions to their input features and materialise the result for reuse."""
    return stored(
        join_flow_records(
            predictions.select("prediction_id", "batch_id", "record_id"),
            flows,
            features,
        )
    )


def compute_input_histograms(
    inputs: DataFrame, features: Sequence[str], n_bins: int = FEATURE_BINS
) -> DataFrame:
    """Compute a histogram per batch and feature, over the feature's range within that batch."""
    unpivoted_df = unpivot_finite_features(
        inputs, features, ["batch_id", "prediction_id"]
    )
    return histogram_rows(
        bin_counts(unpivoted_df, ["batch_id", "feature"], n_bins, "prediction_id")
    ).selectExpr(
        "batch_id",
        "feature",
        "bin_no",
        "low AS min_value",
        "high AS max_value",
        "n_values",
    )


def compute_input_correlations(
    predictions: DataFrame, flows: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation for every pair of distinct features within each batch."""
    batch_hot_keys = HotKeys.of(predictions, ["batch_id"], "prediction_id")
    inputs = join_flow_records(predictions, flows, features)
    return pearson_by_group(inputs, features, batch_hot_keys).filter(
        "feature_a != feature_b"
    )
