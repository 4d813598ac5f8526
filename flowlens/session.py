"""Spark session creation, configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

# Whole-stage codegen fuses a stage into one method. With fifty columns, that method is too large for the
# JVM's JIT compiler and runs three to ten times slower than the unfused operators.
WIDE_ROW_SETTINGS = {
    "spark.sql.codegen.maxFields": "24",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    app_name: str = "flowlens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session for headless jobs, with the Spark UI disabled. Cluster sizing is left to the caller."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    headless_settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = builder.config(map={**headless_settings, **(settings or {})}).getOrCreate()
    set_defaults(spark, {"spark.sql.session.timeZone": "UTC", **WIDE_ROW_SETTINGS})
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the SQL settings that the user has not already set, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``set_defaults`` temporarily, unsetting the applied keys on exit."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(_in_job_group(spark, action)) for action in actions]
        return [future.result() for future in futures]


def _in_job_group(spark: SparkSession, action: Callable[[], Any]) -> Callable[[], Any]:
    """Propagate the caller's job group and tags to a worker thread, so cancellation also applies to its jobs."""
    return inheritable_thread_target(spark)(action)
