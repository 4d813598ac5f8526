"""Encode, weight, split and scale flows for training."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs.preprocessing import preprocess
from flowlens.operators import labels, splits
from flowlens.operators.cleaning import get_retained_records
from flowlens.operators.columns import select_labelled_rows
from flowlens.operators.scaling import Scaler
from flowlens.plans.inputs import resolve_output_folder, read_flows, read_live_events
from flowlens.schema import LABEL_COLUMN, RECORD_KEY
from flowlens.sources.storage import StoragePath
from flowlens.sources.tables import read_table, create_small_dataframe
from flowlens.workspace import checkpoint_dataframe


def encode_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each labelled record's class as an integer and save the classes in code order to ``labels.json``."""
    labelled_df = _read_labelled_records(spark, data_dir)
    classes = list(labels.class_counts(labelled_df))
    (
        StoragePath(spark, resolve_output_folder(spark, out_dir)) / "labels.json"
    ).write_json(classes)
    return labels.encode_labels(labelled_df, classes)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights so that benign traffic does not dominate training."""
    counts = labels.class_counts(_read_labelled_records(spark, data_dir))
    weights = [
        (label, counts[label], weight)
        for label, weight in labels.balanced_weights(counts).items()
    ]
    return create_small_dataframe(
        spark, weights, "label string, n_rows bigint, weight double"
    )


def stratified_split(
    spark: SparkSession, data_dir: str, test_fraction: float = splits.TEST_FRACTION
) -> DataFrame:
    """Split the labelled records into train and test sets of exact size, preserving class proportions."""
    return splits.stratified_split(
        _read_labelled_records(spark, data_dir), RECORD_KEY, test_fraction
    )


def random_split(
    spark: SparkSession, data_dir: str, test_fraction: float = splits.TEST_FRACTION
) -> DataFrame:
    """Split all records into train and test sets of exact size, without stratification."""
    return splits.random_split(
        read_table(spark, data_dir, "flows").select(RECORD_KEY),
        RECORD_KEY,
        test_fraction,
    )


def train_validation_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned records into train, validation and test sets for model selection and final evaluation."""
    flows_df, layout = read_flows(spark, data_dir)
    return splits.train_validation_test_split(
        checkpoint_dataframe(get_retained_records(flows_df, layout)), layout.key
    )


def scale_live_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a scaler on the labelled flows, save it to ``scaler.json`` and apply it to live events without refitting."""
    flows_df, layout = read_flows(spark, data_dir)
    events_df = read_live_events(spark, data_dir, layout.features)
    scaler = Scaler.fit(flows_df, layout.features)
    (
        StoragePath(spark, resolve_output_folder(spark, out_dir)) / "scaler.json"
    ).write_json(scaler.to_document())
    return scaler.transform(events_df)


def preprocess_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, encode, split and scale the flow table, and write the results for downstream training stages."""
    return preprocess(
        *read_flows(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def _read_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_labelled_rows(
        read_table(spark, data_dir, "flows"), LABEL_COLUMN, [RECORD_KEY]
    )
