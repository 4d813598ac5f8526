"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowlens.plans import (
    analytics,
    cleaning,
    evaluation,
    inspection,
    preparation,
    profiling,
    scoring,
    streams,
    training,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        inspection,
        cleaning,
        preparation,
        profiling,
        training,
        scoring,
        evaluation,
        analytics,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str, out_dir: str) -> DataFrame:
    """Run the named query, passing ``out_dir`` if it accepts one."""
    query = QUERIES[name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    return (
        query(spark, data_dir, out_dir=out_dir)
        if accepts_out_dir
        else query(spark, data_dir)
    )
