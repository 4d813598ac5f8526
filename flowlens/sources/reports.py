"""CSV reports and exports. Each write overwrites any existing output with the same name."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowlens.functions.sql import literal
from flowlens.session import run_concurrently
from flowlens.sources.storage import escape_glob

# Use standard CSV quoting and override the Spark defaults that trim whitespace or drop microseconds.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
# Multiline CSV files are not splittable on read, so cap their size.
_ROWS_PER_FILE = 500_000


def write_csv(rows: DataFrame, folder: str, name: str) -> str:
    """Write ``<folder>/<name>`` as CSV files with a header. Nulls become empty cells; empty strings are quoted."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").options(
        **_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back exactly what ``write_csv`` wrote."""
    # Spark reads an unquoted empty cell as nullValue. Use a random sentinel so empty strings do not become null too.
    reader = spark.read.options(
        **_LOSSLESS_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    )
    return reader.schema(schema).csv(escape_glob(path))


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str
) -> None:
    run_concurrently(
        spark,
        [partial(write_csv, rows, folder, name) for name, rows in reports.items()],
    )


def write_confusion_csv(rows: DataFrame, labels: Sequence[str], folder: str) -> None:
    """Write ``confusion_rows`` to ``confusion_matrix``, with one file per model.

    Rows are true classes and columns are predicted classes. The header is written as a data row, because
    labels that differ only in case would collide as column names.
    """
    body = rows.selectExpr(
        "model_name",
        "label_code",
        "array_prepend(cast(predicted_counts AS array<string>), true_label) AS cells",
    )
    headers = body.filter("label_code = 0").selectExpr(
        "model_name", "-1", literal(["true_label", *labels])
    )
    sorted_df = (
        body.union(headers)
        .repartition("model_name")
        .sortWithinPartitions("model_name", "label_code")
    )
    wide_df = sorted_df.selectExpr(
        "model_name", *(f"cells[{index}]" for index in range(len(labels) + 1))
    )
    options = _LOSSLESS_CSV_OPTIONS | {
        "header": False,
        "partitionOverwriteMode": "static",
    }
    wide_df.write.mode("overwrite").partitionBy("model_name").options(**options).csv(
        f"{folder}/confusion_matrix"
    )
