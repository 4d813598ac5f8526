"""Ingest capture files from a landing directory into a flow table. Files must be delivered atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowlens.errors import DataError
from flowlens.functions.numbers import finite_or_default
from flowlens.functions.sql import quoted, quote_identifiers
from flowlens.functions.text import trim_whitespace
from flowlens.schema import FlowLayout
from flowlens.sources.captures import CAPTURE_SUFFIX, SENSOR_LAYOUT, parse_captures
from flowlens.sources.csv_files import (
    UNREADABLE_FILE_GLOB,
    list_files,
    number_lines,
    require_readable,
    scan_lines,
)
from flowlens.sources.storage import StoragePath
from flowlens.streaming.feeds import FILES_PER_BATCH
from flowlens.streaming.sinks import start, table_folder
from flowlens.workspace import scratch_scope

_LINE_BITS = 38


def ingest_captures(
    spark: SparkSession,
    landing_dir: str,
    job_dir: str,
    layout: FlowLayout = SENSOR_LAYOUT,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each new file's records to the table, trimming labels and setting invalid feature values to null.

    Each micro-batch overwrites its own ``load_no`` partition, so replaying it after a restart is idempotent. A
    record's ``line_id`` is stable, derived from the batch ID and its position in the batch. The stream fails if a
    file is unparsable or has a name that prevents Spark from opening it.
    """
    landing_path = StoragePath(spark, landing_dir)
    if not landing_path.is_folder():
        raise DataError(f"The landing folder does not exist: {landing_dir}")
    require_readable(list_files(landing_path, CAPTURE_SUFFIX, UNREADABLE_FILE_GLOB))

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        require_readable(list_files(landing_path, CAPTURE_SUFFIX, UNREADABLE_FILE_GLOB))
        with scratch_scope():
            records = parse_captures(
                number_lines(batch_df), layout, require_labels=False
            ).selectExpr(
                f"{batch_id << _LINE_BITS} + line_id AS line_id",
                "file_name",
                "line_no",
                *quote_identifiers(layout.attributes),
                f"{trim_whitespace(quoted(layout.label))} AS label",
                *(
                    f"{finite_or_default(name)} AS {name}"
                    for name in quote_identifiers(layout.features)
                ),
            )
            records.write.mode("overwrite").parquet(
                f"{table_folder(job_dir)}/load_no={batch_id}"
            )

    lines = scan_lines(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch),
        landing_dir,
        CAPTURE_SUFFIX,
    )
    return start(spark, lines.writeStream.foreachBatch(load_batch), job_dir, interval)
