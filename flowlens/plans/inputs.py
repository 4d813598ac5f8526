"""Input loading and output folder helpers shared by the queries."""

import logging
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from flowlens.models.training_set import TrainingSet
from flowlens.operators.cleaning import clean_flows
from flowlens.operators.columns import require_features
from flowlens.operators.moments import collect_moments
from flowlens.operators.scaling import Scaler
from flowlens.schema import FlowLayout
from flowlens.sources.tables import read_table
from flowlens.workspace import shared_folder

_log = logging.getLogger(__name__)


def read_flows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FlowLayout]:
    """Return the labelled flow table and its column layout."""
    flows_df = read_table(spark, data_dir, "flows")
    return flows_df, FlowLayout.of(flows_df)


def load_cleaned_examples(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingSet, Scaler]:
    """Return the cleaned, unscaled training set and a scaler that applies the same imputation to new records."""
    return build_training_set(*read_flows(spark, data_dir))


def build_training_set(
    flows_df: DataFrame, layout: FlowLayout
) -> tuple[TrainingSet, Scaler]:
    """Build a cleaned, unscaled training set and an imputation-only scaler from the given labelled flows."""
    cleaned = clean_flows(flows_df, layout)
    training_set = TrainingSet(
        cleaned.rows, layout.key, layout.features, cleaned.class_counts
    )
    return training_set, Scaler.filling_only(cleaned.medians)


def load_standardised_examples(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingSet, Scaler]:
    """Return the cleaned flows, standardised as in preprocessing, and the scaler to impute and scale new records."""
    training_set, imputer = load_cleaned_examples(spark, data_dir)
    scaler = Scaler.of(
        collect_moments(training_set.rows, training_set.features), imputer.medians
    )
    return replace(training_set, rows=scaler.transform(training_set.rows)), scaler


def read_live_events(
    spark: SparkSession, data_dir: str, features: tuple[str, ...]
) -> DataFrame:
    """Read live events with the given features, deduplicated by ``event_id``."""
    events_df = read_table(spark, data_dir, "live_flows")
    require_features(events_df, features)
    return events_df.select("event_id", *features).dropDuplicates(["event_id"])


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path under the shared folder."""
    folder = out_dir or f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"
    _log.info("Results go to %s.", folder)
    return folder
