"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-memory DuckDB database, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatches = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert not mismatches, f"{mismatches} differ:\n{actual_row}\n{expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    def sort_key(row: dict) -> str:
        return repr(
            [
                value
                for value in row.values()
                if value is not None and not isinstance(value, float | list)
            ]
        )

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual, expected, strict=True)
        )
    return type(actual) is type(expected) and actual == expected
