"""Exactly-once streaming sinks that append to or merge into a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowlens.session import WIDE_ROW_SETTINGS, default_settings
from flowlens.sources.merged_table import MergedTable
from flowlens.workspace import scratch_scope

# Deduplication state is unbounded and would outgrow the heap, so keep it in RocksDB with changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def table_folder(job_dir: str) -> str:
    return f"{job_dir}/table"


def start(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. '1 minute'), or else processes available data and stops."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(spark, _ROCKSDB_STATE_SETTINGS | WIDE_ROW_SETTINGS):
        return writer.option("checkpointLocation", f"{job_dir}/checkpoint").start()


def append_to_table(
    rows: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("path", table_folder(job_dir))
    return start(rows.sparkSession, writer, job_dir, interval)


class RunningSummary:
    """A stored stream aggregate. ``summarise`` aggregates a micro-batch; ``combine`` merges partial aggregates."""

    def __init__(
        self,
        rows: DataFrame,
        job_dir: str,
        summarise: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
        present: Callable[[DataFrame], DataFrame] = lambda summary: summary,
    ):
        self._rows = rows
        self._folder = job_dir
        self._summarise = summarise
        self._present = present
        self._table = MergedTable(rows.sparkSession, table_folder(job_dir), combine)

    def start(self, interval: str | None = None) -> StreamingQuery:
        return start(
            self._rows.sparkSession,
            self._rows.writeStream.foreachBatch(self._merge),
            self._folder,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the aggregate of all batches merged so far, transformed by ``present``."""
        summary = self._table.read()
        if summary is None:
            summary = self._summarise(
                self._rows.sparkSession.createDataFrame([], self._rows.schema)
            )
        return self._present(summary)

    @scratch_scope()
    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.last_merge_id() == str(batch_id):
            # A replayed batch that was already merged must still be executed for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.merge(self._summarise(batch_df), merge_id=str(batch_id))
