"""Parse the files that analysts upload for scoring. Each file is validated independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.errors import ArtifactError
from flowlens.functions.sql import literal, to_aliased_columns
from flowlens.functions.text import column_name
from flowlens.sources.csv_fields import with_fields
from flowlens.sources.csv_tables import file_headers, lines_with_column_positions
from flowlens.workspace import checkpoint_dataframe


def parse_uploads(
    lines: DataFrame, required: Sequence[str], exact: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the file headers with their ``missing_features``, and the parsed data rows.

    Each row has the required columns' values in ``numbers``, plus ``unparsable`` and ``non_numeric`` flags.
    If ``exact`` is false, headers are normalised to column names before matching.
    """
    if not required:
        raise ArtifactError("The feature list is empty.")
    required_sql = literal(list(required))
    names_sql = (
        "header"
        if exact
        else f"transform(header, header_cell -> {column_name('header_cell')})"
    )
    headers = checkpoint_dataframe(
        file_headers(lines)
        .withColumn("names", expr(names_sql))
        .selectExpr(
            "*",
            f"transform({required_sql}, name -> array_position(names, name)) AS places",
            f"filter({required_sql}, name -> NOT array_contains(names, name)) AS missing_features",
        )
    )
    return headers, with_fields(lines_with_column_positions(lines, headers))


def validate_uploads(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Return each file's row and column counts and its ``status``: 'ok' or the first validation failure."""
    file_stats = records.groupBy("file_name").agg(
        *to_aliased_columns(
            n_rows="count(1)",
            unparsable="bool_or(unparsable)",
            non_numeric="bool_or(non_numeric)",
        )
    )
    return headers.join(file_stats, "file_name", "left").selectExpr(
        "file_name",
        """CASE WHEN unreadable THEN 'unreadable_name'
                WHEN open_header OR unparsable THEN 'unparsable'
                WHEN n_rows IS NULL THEN 'no_rows'
                WHEN size(missing_features) > 0 THEN 'missing_features'
                WHEN non_numeric THEN 'non_numeric'
                ELSE 'ok' END AS status""",
        "size(header) AS n_columns",
        "coalesce(n_rows, 0) AS n_rows",
        "missing_features",
    )
