"""Inspect uploaded files, stored column types and training run metadata."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.models.deployed import load_feature_headers
from flowlens.operators.narrowing import apply_downcasts, plan_downcasts
from flowlens.plans.inputs import resolve_output_folder, read_flows
from flowlens.sources.csv_tables import infer_columns, preview
from flowlens.sources.run_metadata import model_snapshots
from flowlens.sources.tables import (
    read_table,
    create_small_dataframe,
    repartition_if_small,
    write_table,
)
from flowlens.sources.uploads import validate_uploads, parse_uploads


def infer_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each uploaded file to identify columns usable as numeric features."""
    return infer_columns(
        repartition_if_small(read_table(spark, data_dir, "upload_csv"), "line_id")
    )


def validate_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the deployed model can score each uploaded file, with the reason for any rejection."""
    required_headers = list(load_feature_headers(spark, data_dir).values())
    return validate_uploads(
        *parse_uploads(
            repartition_if_small(read_table(spark, data_dir, "upload_csv"), "line_id"),
            required_headers,
        )
    )


def preview_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records and the total record count of each uploaded file."""
    return preview(read_table(spark, data_dir, "upload_csv"))


def narrow_column_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Downcast each feature to the smallest safe type, write ``narrow_flows`` and report the bytes saved."""
    flows_df, layout = read_flows(spark, data_dir)
    downcast_plan = plan_downcasts(flows_df, layout.features)
    write_table(
        apply_downcasts(flows_df, downcast_plan),
        resolve_output_folder(spark, out_dir),
        "narrow_flows",
    )
    schema = "feature string, source_type string, narrow_type string, bytes_before bigint, bytes_after bigint"
    return create_small_dataframe(spark, downcast_plan, schema)


def model_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training run's model name, validation metrics and timestamp, tolerating malformed metadata."""
    return model_snapshots(
        read_table(spark, data_dir, "training_runs").select("run_id", "metadata_json")
    )
