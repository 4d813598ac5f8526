"""Test data builders and readers for job output. All records are synthetic."""

import csv
import json
import math
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowlens.sources.tables import create_small_dataframe

NAN, INF = math.nan, math.inf
SYNTHETIC_FEATURES = ("size", "rate", "noise", "constant")


def make_dataframe(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from columns, keeping NaN distinct from null."""
    return spark.createDataFrame(pa.table(columns))


def make_csv_lines(
    spark: SparkSession, files: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Create a DataFrame with one row per line of the given files."""
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    numbered_rows = [(line_id, *row) for line_id, row in enumerate(rows, 1)]
    return create_small_dataframe(
        spark,
        numbered_rows,
        "line_id bigint, file_name string, line_no bigint, line_text string",
    )


def make_synthetic_columns(n_rows: int = 600, seed: int = 1) -> dict[str, np.ndarray]:
    """Generate three imbalanced classes. Only ``size`` (high for DoS) and ``rate`` (high for scans) are predictive."""
    rng = np.random.default_rng(seed)
    label = rng.choice(["BENIGN", "DoS", "Scan"], n_rows, p=[0.7, 0.2, 0.1])
    return {
        "record_id": np.arange(n_rows) * 7,
        "label": label,
        "size": rng.normal(100, 10, n_rows) + 80 * (label == "DoS"),
        "rate": rng.integers(0, 50, n_rows) + 60 * (label == "Scan"),
        "noise": rng.normal(size=n_rows),
        "constant": np.full(n_rows, 0.1),
    }


def make_edge_case_columns(n_rows: int = 400, seed: int = 2) -> dict[str, np.ndarray]:
    """Generate tied, long-tailed, large-offset, constant and mostly missing features, with NaN and infinities."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=n_rows)
    columns = {
        "plain": base,
        "tail": np.exp(4 * base + rng.normal(size=n_rows)),
        "tied": np.round(base / 2 + rng.normal(size=n_rows) / 4),
        "offset": 1e9 - base + rng.normal(size=n_rows),
        "constant": np.full(n_rows, 0.1),
    }
    dirty_columns = {
        name: np.where(
            rng.random(n_rows) < 0.1, rng.choice([NAN, INF, -INF], n_rows), values
        )
        for name, values in columns.items()
    }
    # "spike" is non-zero only in the last row, where "plain" is missing.
    dirty_columns["plain"][-1] = NAN
    spike = np.append(np.zeros(n_rows - 1), 1e12)
    single = np.append(5.0, np.full(n_rows - 1, NAN))
    return dirty_columns | {
        "spike": spike,
        "single": single,
        "empty": np.full(n_rows, NAN),
    }


def filter_finite(values: np.ndarray) -> np.ndarray:
    return values[np.isfinite(values)]


def read_report(report_dir: str | Path) -> list[dict[str, str]]:
    """Read the rows of all CSV part files under a directory."""
    rows = []
    for path in sorted(Path(report_dir).rglob("part-*")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def read_json(path: str | Path):
    return json.loads(Path(path).read_text(encoding="utf-8"))
