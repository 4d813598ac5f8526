"""Reporting aggregations over scored records, which have a ``prediction_label`` and a ``confidence``.

``keys`` are the grouping columns, such as batch, file or day. Window partitions hold only one row per label.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowlens.functions.numbers import finite_or_default, is_finite
from flowlens.functions.probabilities import REVIEW_THRESHOLD, needs_review
from flowlens.functions.sql import to_aliased_columns, over
from flowlens.functions.text import BENIGN_LABEL, is_benign
from flowlens.operators.distributions import bin_counts

CONFIDENCE_BINS = 20
AGGREGATE_COLUMNS = ("n_records", "n_confidences", "confidence_sum", "n_low_confidence")


def label_tallies(
    scored: DataFrame, keys: Sequence[str], threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Compute the additive ``AGGREGATE_COLUMNS`` per group and predicted label, as input to the summaries below."""
    confidence_expr = "confidence" if "confidence" in scored.columns else "double(NULL)"
    return scored.groupBy(*keys, "prediction_label").agg(
        *to_aliased_columns(
            n_records="count(1)",
            n_confidences=f"count({finite_or_default(confidence_expr)})",
            confidence_sum=f"sum({finite_or_default(confidence_expr)})",
            n_low_confidence=f"count_if({needs_review(confidence_expr, threshold)})",
        )
    )


def prediction_summary(aggregates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's row count, most frequent prediction (ties broken by label order) and mean confidence."""
    return aggregates_df.groupBy(*keys).agg(
        *to_aliased_columns(
            n_records="sum(n_records)",
            top_prediction="min_by(prediction_label, (-n_records, prediction_label))",
            n_top="max(n_records)",
            mean_confidence="try_divide(sum(confidence_sum), sum(n_confidences))",
        )
    )


def class_shares(aggregates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each predicted label's count, share and rank within its group."""
    return aggregates_df.selectExpr(
        *keys,
        "prediction_label",
        "n_records",
        f"n_records / sum(n_records) {over(keys)} AS share",
        f"row_number() {over(keys, 'n_records DESC, prediction_label')} AS rank_no",
    )


def benign_breakdown(
    aggregates_df: DataFrame, keys: Sequence[str], benign_label: str = BENIGN_LABEL
) -> DataFrame:
    """Count the benign, malicious and low-confidence predictions in each group."""
    n_malicious = (
        f"sum(if({is_benign('prediction_label', benign_label)}, 0, n_records))"
    )
    return aggregates_df.groupBy(*keys).agg(
        *to_aliased_columns(
            n_records="sum(n_records)",
            n_benign=f"sum(n_records) - {n_malicious}",
            n_malicious=n_malicious,
            malicious_rate=f"{n_malicious} / sum(n_records)",
            n_low_confidence="sum(n_low_confidence)",
        )
    )


def confidence_bins(
    scored: DataFrame,
    keys: Sequence[str],
    distribute_by: str,
    bins: int = CONFIDENCE_BINS,
) -> DataFrame:
    """Compute ``bin_counts`` of each group's finite confidence scores, omitting groups that have none."""
    finite_df = scored.filter(is_finite("confidence")).withColumnRenamed(
        "confidence", "value"
    )
    return bin_counts(finite_df, keys, bins, distribute_by)
