"""Read incoming files as a stream and deduplicate redelivered rows."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    format_string,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from flowlens.errors import DataError
from flowlens.functions.sql import quoted, quote_identifiers
from flowlens.functions.text import decode_uri_path
from flowlens.sources.storage import StoragePath, escape_glob
from flowlens.sources.tables import read_parquet

FILES_PER_BATCH = 10_000

# Default for a required feature missing from a file. No sensor emits it, and it is exactly representable as a double.
_MISSING_COLUMN_SENTINEL = -0x7ABC_DEF0_1234_0000
_MAX_REPORTED_FILES = 10


def read_feed(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    features: Sequence[str] = (),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a directory of Parquet files, or a single file, with the schema ``schema_ddl``.

    Spark would silently read a missing column as null, so every file is checked for the numeric ``features``.
    A file that lacks any raises an error naming it: at startup if it already exists, otherwise in the micro-batch
    that reads it. Other columns missing from the first existing file are dropped from the schema, so a job that
    needs them fails before it starts.
    """
    location, schema = StoragePath(spark, path), StructType.fromDDL(schema_ddl)
    if not location.exists():
        raise DataError(f"The feed does not exist: {path}")
    if undeclared := [name for name in features if name not in schema.names]:
        raise DataError(f"The feed has no columns {undeclared}.")
    for name in features:
        schema[name].metadata = {
            "EXISTS_DEFAULT": f"CAST({_MISSING_COLUMN_SENTINEL} AS {schema[name].dataType.simpleString()})"
        }
    try:
        columns_to_read = {*read_parquet(spark, path).columns, *features}
    except DataError:
        columns_to_read = set(schema.names)
    schema = StructType([field for field in schema if field.name in columns_to_read])

    is_incomplete = expr(
        " OR ".join(
            [
                "false",
                *(f"{quoted(name)} = {_MISSING_COLUMN_SENTINEL}" for name in features),
            ]
        )
    )
    # Parquet statistics exclude the sentinel, so predicate pushdown reads only the footers of valid files.
    incomplete_df = (
        spark.read.schema(schema).parquet(escape_glob(path)).filter(is_incomplete)
    )
    if (
        errors := incomplete_df.select(_missing_features_message(features))
        .distinct()
        .take(_MAX_REPORTED_FILES)
    ):
        raise DataError(" ".join(sorted(message for (message,) in errors)))
    # The file source accepts only directories and globs, so pass a single file as a glob that matches only that file.
    pattern = (
        escape_glob(path)
        if location.is_folder()
        else f"{escape_glob(path[:-1])}[{escape_glob(path[-1])}]"
    )
    feed = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
    # Avoid a plain filter: constraint propagation would copy it for every combination of downstream column aliases.
    completeness_check = when(
        is_incomplete, raise_error(_missing_features_message(features))
    ).otherwise(True)
    return feed.withColumn("_complete", explode(array(completeness_check))).select(
        *quote_identifiers(schema.names)
    )


def _missing_features_message(features: Sequence[str]) -> Column:
    missing = concat_ws(
        ", ",
        *(
            when(col(quoted(name)) == _MISSING_COLUMN_SENTINEL, repr(name))
            for name in features
        ),
    )
    file_name = expr(decode_uri_path("_metadata.file_name"))
    return format_string(
        "The feed's file '%s' lacks the features [%s].", file_name, missing
    )


def deduplicate_stream(feed: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``. No watermark is used because duplicates can arrive arbitrarily late.

    Spark shuffles all rows with the same key to one task. Deduplicating each Arrow batch first limits the
    skew when a sensor keeps resending the same row.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[key].to_numpy(zero_copy_only=False), return_index=True)[
                    1
                ]
            )

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates([key])
