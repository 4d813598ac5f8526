"""Checkpointing and scratch storage for intermediate results that must survive executor loss.

All data is written to the shared directory set by ``spark.checkpoint.dir``. The setting is optional only in
local mode, where the driver and executors share one disk.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flowlens.errors import SettingError
from flowlens.sources.storage import StoragePath

# Dictionary encoding would take a third of the write time just to shrink temporary files. Small row groups
# let downstream reads split the data evenly, even if only a few tasks wrote it.
_SCRATCH_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
}

_scoped_scratch_paths: ContextVar[list[StoragePath] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, setting it if needed."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            StoragePath(spark, configured_dir).qualified + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise SettingError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="flowlens-")
        StoragePath(spark, temp_dir).remove_on_exit()
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory on shared storage. It is deleted when the application exits."""
    path = StoragePath(spark, shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    path.make_folder()
    path.remove_on_exit()
    if (scoped_paths := _scoped_scratch_paths.get()) is not None:
        scoped_paths.append(path)
    return str(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. Its results must not depend on them."""
    scoped_paths: list[StoragePath] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scoped_paths:
            path.remove()


def stored(rows: DataFrame) -> DataFrame:
    """Materialise a large or wide DataFrame as Parquet so that later reads benefit from column pruning."""
    path = f"{scratch_folder(rows.sparkSession, 'stored')}/rows"
    rows.write.options(**_SCRATCH_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Materialise a small or narrow DataFrame and truncate its lineage.

    Inside a ``scratch_scope``, the data is deleted when the scope exits.
    """
    if _scoped_scratch_paths.get() is not None:
        return stored(rows)
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for a block that runs several actions on it, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
