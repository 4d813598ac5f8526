"""Query the prediction log and join it to the scored flow records.

The log may contain exact duplicates of a prediction. A record may also be scored many times, which skews the
join key. When only counts are needed, the log is pre-aggregated per record before the join. Joins that must
preserve every prediction salt the hot keys to distribute them across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowlens.functions.probabilities import REVIEW_THRESHOLD, needs_review
from flowlens.functions.sql import to_aliased_columns, quoted
from flowlens.functions.text import BENIGN_LABEL, is_benign
from flowlens.operators.columns import (
    select_labelled_rows,
    require_columns,
    resolve_column,
)
from flowlens.operators.joins import HotKeys, join_lookup
from flowlens.operators.metrics import confusion_counts
from flowlens.schema import LABEL_COLUMN
from flowlens.workspace import checkpoint_dataframe

_LATEST_COLUMNS = (
    "prediction_id",
    "batch_id",
    "model_name",
    "scored_at",
    "prediction_label",
    "confidence",
)


def deduplicate_predictions(log: DataFrame, *columns: str) -> DataFrame:
    """Select ``prediction_id`` and the requested columns, dropping duplicate rows."""
    require_columns(log, ["prediction_id", *columns])
    return log.select("prediction_id", *columns).distinct()


def join_flow_records(
    predictions_df: DataFrame,
    flows_df: DataFrame,
    columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Enrich each prediction with ``columns`` from its flow record."""
    require_columns(flows_df, ["record_id", *columns])
    records_df = flows_df.selectExpr("record_id", *map(quoted, columns))
    return HotKeys.of(predictions_df, ["record_id"], "prediction_id").join(
        predictions_df, records_df, how
    )


def compute_confusion_counts(
    predictions_df: DataFrame, flows_df: DataFrame, label_column: str = LABEL_COLUMN
) -> DataFrame:
    """Compute each model's confusion counts from already deduplicated predictions that match a labelled record."""
    label_pairs_df = count_per_record(predictions_df).join(
        true_labels(flows_df, label_column), "record_id"
    )
    return confusion_counts(label_pairs_df, ["model_name"], weight="count")


def true_labels(flows_df: DataFrame, label_column: str = LABEL_COLUMN) -> DataFrame:
    return select_labelled_rows(
        flows_df, label_column, ["record_id"]
    ).withColumnRenamed("label", "true_label")


def count_per_record(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.groupBy("record_id", "model_name", "prediction_label").count()


def check_alignment(
    log: DataFrame, flows_df: DataFrame, label_column: str = LABEL_COLUMN
) -> DataFrame:
    """Check that each model's predictions map one-to-one to labelled records, counting mismatches by type."""
    records_df = flows_df.selectExpr(
        "record_id",
        f"{quoted(resolve_column(flows_df, label_column))} IS NULL AS unlabelled",
    )
    per_prediction_df = log.groupBy("model_name", "record_id", "prediction_id").count()
    per_record_df = per_prediction_df.groupBy("model_name", "record_id").agg(
        *to_aliased_columns(scored="count(1)", logged="sum(count)")
    )
    grouped_by_model = per_record_df.join(records_df, "record_id", "left").groupBy(
        "model_name"
    )
    return grouped_by_model.agg(
        *to_aliased_columns(
            n_predictions="sum(scored)",
            n_repeated_rows="sum(logged - scored)",
            n_records="count(1)",
            n_rescored="count_if(scored > 1)",
            n_unknown="count_if(unlabelled IS NULL)",
            n_unlabelled="count_if(unlabelled)",
            n_unscored=f"{flows_df.count()} - count(unlabelled)",
        )
    ).selectExpr(
        "*", "n_rescored + n_unknown + n_unlabelled + n_unscored = 0 AS aligned"
    )


def select_low_confidence_predictions(
    log: DataFrame, flows_df: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return low-confidence predictions with their flow addresses and the low-confidence count for their batch."""
    prediction_columns = [
        "batch_id",
        "record_id",
        "model_name",
        "prediction_label",
        "confidence",
    ]
    address_columns = ["source_ip", "destination_ip", "destination_port"]
    low_confidence_df = deduplicate_predictions(
        log.filter(needs_review("confidence", threshold)), *prediction_columns
    )
    batch_counts_df = checkpoint_dataframe(
        low_confidence_df.groupBy("batch_id").agg(
            *to_aliased_columns(n_in_batch="count(1)")
        )
    )
    enriched_df = join_lookup(
        join_flow_records(low_confidence_df, flows_df, address_columns, "left"),
        batch_counts_df,
        ["batch_id"],
        "prediction_id",
    )
    return enriched_df.select(
        "prediction_id", *prediction_columns, *address_columns, "n_in_batch"
    )


def host_breakdown(
    log: DataFrame,
    flows_df: DataFrame,
    benign_label: str = BENIGN_LABEL,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Summarise predictions per destination host, including the malicious rate and most frequent attack label."""
    per_record_df = (
        deduplicate_predictions(log, "record_id", "prediction_label", "confidence")
        .groupBy("record_id", "prediction_label")
        .agg(
            *to_aliased_columns(
                n="count(1)",
                unsure=f"count_if({needs_review('confidence', threshold)})",
            )
        )
    )
    per_label_df = (
        per_record_df.join(flows_df.select("record_id", "destination_ip"), "record_id")
        .groupBy("destination_ip", "prediction_label")
        .agg(*to_aliased_columns(n="sum(n)", unsure="sum(unsure)"))
    )
    is_malicious = f"NOT {is_benign('prediction_label', benign_label)}"
    return per_label_df.groupBy("destination_ip").agg(
        *to_aliased_columns(
            n_predictions="sum(n)",
            n_malicious=f"sum(if({is_malicious}, n, 0))",
            malicious_rate=f"sum(if({is_malicious}, n, 0)) / sum(n)",
            top_attack=f"min_by(prediction_label, (-n, prediction_label)) FILTER (WHERE {is_malicious})",
            n_low_confidence="sum(unsure)",
        )
    )


def latest_predictions(log: DataFrame) -> DataFrame:
    """Return the latest prediction for each record, breaking ties by the highest ``prediction_id``."""
    latest_expr = f"max_by(({', '.join(_LATEST_COLUMNS)}), (scored_at, prediction_id))"
    return (
        log.groupBy("record_id")
        .agg(*to_aliased_columns(latest=latest_expr))
        .select("record_id", "latest.*")
    )
