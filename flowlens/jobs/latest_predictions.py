"""A persistent table of the latest prediction for each record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from flowlens.operators.prediction_log import latest_predictions
from flowlens.sources.merged_table import MergedTable
from flowlens.sources.storage import StoragePath
from flowlens.workspace import scratch_folder


class LatestPredictionsTable:
    """Keeps the latest prediction per record, so merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._spark = spark
        self._table = MergedTable(spark, table_dir, latest_predictions)

    def merge(self, log_df: DataFrame) -> None:
        """Upsert the latest predictions from a subset of the prediction log."""
        self._table.merge(latest_predictions(log_df))

    def merge_by_day(self, log_df: DataFrame) -> None:
        """Backfill from a large log with one merge per ``scored_at`` date. The log is read only once."""
        staging_dir = (
            StoragePath(self._spark, scratch_folder(self._spark, "days")) / "log"
        )
        log_df.withColumn("day", to_date("scored_at")).write.partitionBy("day").parquet(
            str(staging_dir)
        )
        for partition in staging_dir.names():
            if partition.startswith("day="):
                self.merge(
                    self._spark.read.schema(log_df.schema).parquet(
                        str(staging_dir / partition)
                    )
                )

    def read(self) -> DataFrame | None:
        """Return one row per record, or ``None`` before the first merge."""
        return self._table.read()
