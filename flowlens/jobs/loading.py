"""Load raw labelled flows from capture files or a Parquet table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.columns import clean_column_names
from flowlens.schema import IDENTIFIER_COLUMNS, LABEL_COLUMN, RECORD_KEY, FlowLayout
from flowlens.sources.captures import (
    CAPTURE_SUFFIX,
    SENSOR_LAYOUT,
    infer_layout,
    parse_captures,
)
from flowlens.sources.csv_files import read_lines
from flowlens.sources.storage import StoragePath
from flowlens.sources.tables import TABLE_SUFFIX, read_parquet, write_table
from flowlens.workspace import stored


def load_captures(
    lines: DataFrame, data_dir: str, layout: FlowLayout = SENSOR_LAYOUT
) -> DataFrame:
    """Parse capture file lines, write them to the typed table ``captured_flows`` and return it.

    An existing table is overwritten only after all files pass validation.
    """
    return write_table(parse_captures(lines, layout), data_dir, "captured_flows")


def open_flows(
    spark: SparkSession,
    path: str,
    label: str = LABEL_COLUMN,
    identifiers: Sequence[str] = IDENTIFIER_COLUMNS,
) -> tuple[DataFrame, FlowLayout]:
    """Read ``<name>.parquet``, ingested captures, or a CSV file or directory, and infer the column layout."""
    for table_dir in (StoragePath(spark, path), StoragePath(spark, path) / "table"):
        if (table_dir / "load_no=0").exists():
            flows = read_parquet(spark, str(table_dir)).drop(
                "file_name", "line_no", "load_no"
            )
            return flows, FlowLayout.of(flows, SENSOR_LAYOUT.key, "label", identifiers)
    if path.rstrip("/").endswith(TABLE_SUFFIX):
        flows = clean_column_names(read_parquet(spark, path)).drop(
            "file_name", "line_no"
        )
        key = SENSOR_LAYOUT.key if SENSOR_LAYOUT.key in flows.columns else RECORD_KEY
        return flows, FlowLayout.of(flows, key, label, identifiers)
    lines = read_lines(spark, path, CAPTURE_SUFFIX)
    layout = infer_layout(lines, label, identifiers)
    return stored(parse_captures(lines, layout).drop("file_name", "line_no")), layout
