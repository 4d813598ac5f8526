"""A large, static lookup table for repeated joins with small batches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from flowlens.operators.joins import join_lookup
from flowlens.sources.storage import escape_glob
from flowlens.workspace import scratch_folder

BUCKET_ROWS = 2_000_000


class LookupTable:
    """A table with a unique ``key``, written once and partitioned into buckets by key hash.

    Joins use partition pruning to read only the buckets that the batch's keys hash to.
    """

    def __init__(self, rows: DataFrame, key: str, bucket_rows: int = BUCKET_ROWS):
        n_buckets = max(1, math.ceil(rows.count() / bucket_rows))
        self._key = key
        self._bucket = pmod(
            xxhash64(col(key).try_cast(rows.schema[key].dataType)), lit(n_buckets)
        )
        bucketed_df = rows.withColumn("bucket", self._bucket)
        path = f"{scratch_folder(rows.sparkSession, 'lookup')}/rows"
        bucketed_df.repartition("bucket").write.partitionBy("bucket").parquet(path)
        self._rows = rows.sparkSession.read.schema(bucketed_df.schema).parquet(
            escape_glob(path)
        )

    def join(self, batch_df: DataFrame) -> DataFrame:
        """Inner join with a checkpointed batch that has few rows per key. Small batches are broadcast to avoid a shuffle."""
        bucket_ids = [
            bucket for (bucket,) in batch_df.select(self._bucket).distinct().collect()
        ]
        return join_lookup(
            self._rows.filter(col("bucket").isin(bucket_ids)).drop("bucket"),
            batch_df,
            [self._key],
        )
