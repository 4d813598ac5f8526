"""Parquet table I/O, and helpers for creating and collecting small DataFrames on the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowlens.errors import DataError
from flowlens.sources.storage import escape_glob

TABLE_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}{TABLE_SUFFIX}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or a directory of Parquet files."""
    try:
        return spark.read.parquet(escape_glob(path))
    except AnalysisException as error:
        raise DataError(
            f"The table is absent or has no readable files: {path}"
        ) from error


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before expensive per-row work, only if the partitions use at most half the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, key)
        if df.select().rdd.getNumPartitions() <= cores // 2
        else df
    )


def write_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads the written files."""
    path = table_path(data_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows, such as fitted statistics.

    Passing them as Arrow gives Spark a size estimate and avoids Python workers.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame. Raise ``DataError`` above ``limit`` rows to protect driver memory."""
    return [
        Row(**record)
        for record in _collect_bounded_arrow(df, limit, description).to_pylist()
    ]


def materialise_bounded(df: DataFrame, limit: int, description: str) -> DataFrame:
    """Like ``collect_bounded``, but return a DataFrame. Use it for an aggregate that several queries reuse."""
    return df.sparkSession.createDataFrame(
        _collect_bounded_arrow(df, limit, description), df.schema
    )


def _collect_bounded_arrow(df: DataFrame, limit: int, description: str) -> pa.Table:
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise DataError(f"Expected at most {limit:,} {description}.")
    return table
