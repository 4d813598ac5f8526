"""Header and cell parsing, type inference and previews for many CSV files at once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.functions.csv_cells import (
    null_if_missing,
    count_cells,
    has_unclosed_quote,
    is_number,
    is_integer,
    clean_line,
    split_cells,
)
from flowlens.functions.sql import to_aliased_columns, over
from flowlens.functions.text import trim_whitespace
from flowlens.operators.joins import join_lookup

PREVIEW_ROWS = 10


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_text``, parsed ``header``, and flags ``unreadable`` and ``open_header`` (unclosed quote)."""
    header_lines = lines.filter("line_no = 1").selectExpr(
        "file_name",
        "line_text IS NULL AS unreadable",
        f"{_line_content_sql()} AS header_text",
    )
    return header_lines.selectExpr(
        "*",
        f"{split_cells('header_text')} AS header",
        f"{has_unclosed_quote('header_text')} AS open_header",
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines after the header, with their ``content`` and parsed ``cells``."""
    body_lines = lines.filter("line_no > 1").selectExpr(
        "line_id", "file_name", "line_no", f"{_line_content_sql()} AS content"
    )
    return body_lines.filter("content != ''").withColumn(
        "cells", expr(split_cells("content"))
    )


def _line_content_sql() -> str:
    return clean_line("coalesce(line_text, '')")


def lines_with_column_positions(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return ``data_lines`` with their file's ``places`` and ``n_columns``, and an ``unparsable`` flag.

    ``headers`` is ``file_headers`` plus ``places``: 1-based column positions, with 0 for a column not in the file.
    """
    layouts = headers.selectExpr(
        "file_name", "size(header) AS n_columns", "cast(places AS array<int>) AS places"
    )
    unparsable_expr = (
        f"{count_cells('content')} > n_columns OR {has_unclosed_quote('content')}"
    )
    return join_lookup(data_lines(lines), layouts, ["file_name"], "line_no").withColumn(
        "unparsable", expr(unparsable_expr)
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Return the name, narrowest type (bigint, double or string) and missing value count of each column per file."""
    cells = data_lines(lines).selectExpr(
        "file_name", "posexplode_outer(cells) AS (place, cell)"
    )
    cell_counts = cells.groupBy("file_name", "place").agg(
        *to_aliased_columns(
            n_cells="count(1)",
            n_present=f"count({null_if_missing('cell')})",
            n_numbers=f"count_if({is_number('cell')})",
            n_whole=f"count_if({is_integer('cell')})",
        )
    )
    header_columns = file_headers(lines).selectExpr(
        "file_name", "posexplode(header) AS (place, header_cell)"
    )
    # Every data line has a first cell, so the highest cell count of any column is the file's row count.
    column_stats = header_columns.join(
        cell_counts, ["file_name", "place"], "left"
    ).fillna(0)
    column_stats = column_stats.selectExpr(
        "*", f"max(n_cells) {over(['file_name'])} AS n_rows"
    )
    return column_stats.selectExpr(
        "file_name",
        "place + 1 AS column_no",
        f"{trim_whitespace('header_cell')} AS column_name",
        "CASE WHEN n_rows = 0 OR n_numbers < n_present THEN 'string'"
        " WHEN n_whole = n_rows THEN 'bigint' ELSE 'double' END AS inferred_type",
        "n_rows",
        "n_rows - n_present AS n_missing",
    )


def preview(lines: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return each file's first ``n_rows`` rows, truncated or padded to the header width, with its total row count."""
    records = data_lines(lines)
    # Spark applies this limit in every task before the shuffle, so even a huge file shuffles only a few lines.
    ranked_df = records.drop("cells").selectExpr(
        "*", f"row_number() {over(['file_name'], 'line_no')} AS row_no"
    )
    first_rows = ranked_df.filter(f"row_no <= {n_rows}").withColumn(
        "cells", expr(split_cells("content"))
    )
    row_counts = records.groupBy("file_name").agg(
        *to_aliased_columns(n_rows="count(1)")
    )
    aligned_cells_expr = f"transform(header, (header_cell, place) -> {null_if_missing('get(cells, place)')})"
    preview_df = first_rows.join(row_counts, "file_name").join(
        file_headers(lines), "file_name"
    )
    return preview_df.selectExpr(
        "file_name", "row_no", "line_id", "n_rows", f"{aligned_cells_expr} AS cells"
    )
