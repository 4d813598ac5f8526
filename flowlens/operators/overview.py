"""Profile a table's size and completeness. Null and NaN count as missing; infinite values do not."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, expr

from flowlens.errors import DataError
from flowlens.functions.sql import array, to_aliased_columns, quote_identifiers
from flowlens.operators.columns import numeric_columns
from flowlens.operators.duplicates import (
    FINGERPRINT,
    normalise_missing_values,
    with_fingerprints,
)
from flowlens.sources.tables import create_small_dataframe

OVERVIEW_SCHEMA = (
    "n_rows bigint, n_columns int, numeric_columns int, non_numeric_columns int, "
    "n_missing_values bigint, n_duplicate_rows bigint"
)


class Overview(NamedTuple):
    n_rows: int
    n_columns: int
    numeric_columns: int
    non_numeric_columns: int
    n_missing_values: int
    n_duplicate_rows: int


def count_missing(df: DataFrame) -> dict[str, int]:
    """Return missing value counts per column in descending order, omitting columns with none."""
    count_rows = (
        _with_missing_indices(df)
        .selectExpr("explode_outer(_gaps) AS place")
        .groupBy("place")
        .count()
        .collect()
    )
    return _sort_by_missing_count(
        {df.columns[index]: count for index, count in count_rows if index is not None}
    )


def missing_value_ranking(
    spark: SparkSession, missing_counts: dict[str, int]
) -> DataFrame:
    """Convert ``count_missing`` output to a DataFrame with a ``rank_no`` column."""
    ranked_rows = [
        (name, count, rank_no)
        for rank_no, (name, count) in enumerate(missing_counts.items(), 1)
    ]
    return create_small_dataframe(
        spark, ranked_rows, "column_name string, n_missing bigint, rank_no int"
    )


def describe_table(df: DataFrame) -> tuple[Overview, dict[str, int]]:
    """Compute the table overview and per-column missing value counts (as in ``count_missing``) in a single scan."""
    columns, total_sentinel = df.columns, -1
    distinct_df = (
        with_fingerprints(_with_missing_indices(df), columns, ["_gaps"])
        .groupBy("_gaps", *FINGERPRINT)
        .count()
    )
    # Count each group of identical rows once under the sentinel index and once per column with a missing value.
    grouped_by_index = distinct_df.selectExpr(
        f"explode_outer(array_append(_gaps, {total_sentinel})) AS place", "count"
    ).groupBy("place")
    totals = {
        row.place: row
        for row in grouped_by_index.agg(
            *to_aliased_columns(n_rows="sum(count)", n_sets="count(1)")
        ).collect()
    }
    if not totals:
        raise DataError("There are no rows in the table.")
    _, n_rows, n_distinct = totals.pop(total_sentinel)
    missing_counts = _sort_by_missing_count(
        {columns[index]: total.n_rows for index, total in totals.items()}
    )
    n_numeric = len(numeric_columns(df))
    shape = (n_rows, len(columns), n_numeric, len(columns) - n_numeric)
    return (
        Overview(*shape, sum(missing_counts.values()), n_rows - n_distinct),
        missing_counts,
    )


def _with_missing_indices(df: DataFrame) -> DataFrame:
    """Add ``_gaps``, the 0-based column indices of each row's missing values."""
    indices_expr = array(
        f"if({name} IS NULL, {index}, -1)"
        for index, name in enumerate(quote_identifiers(df.columns))
    )
    return normalise_missing_values(df, df.columns).withColumn(
        "_gaps", array_remove(expr(indices_expr), -1)
    )


def _sort_by_missing_count(missing_counts: dict[str, int]) -> dict[str, int]:
    return dict(sorted(missing_counts.items(), key=lambda item: (-item[1], item[0])))
