"""Parse labelled capture files into one typed flow table, matching columns by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.errors import DataError
from flowlens.functions.sql import literal, to_aliased_columns, quoted
from flowlens.functions.text import column_name, column_name_of
from flowlens.schema import FEATURES, IDENTIFIER_COLUMNS, LABEL_COLUMN, FlowLayout
from flowlens.sources.csv_fields import with_fields
from flowlens.sources.csv_tables import (
    file_headers,
    infer_columns,
    lines_with_column_positions,
)
from flowlens.sources.tables import collect_bounded
from flowlens.workspace import checkpoint_dataframe, stored

CAPTURE_SUFFIX = ".csv"
SENSOR_LAYOUT = FlowLayout("line_id", LABEL_COLUMN, FEATURES, ("protocol",))

_LINE_COLUMNS = ("line_id", "file_name", "line_no")
_MAX_COLUMNS = 10_000


def infer_layout(
    lines: DataFrame,
    label: str = LABEL_COLUMN,
    identifiers: Sequence[str] = IDENTIFIER_COLUMNS,
) -> FlowLayout:
    """Infer the layout of captures from any exporter. An unknown column is a feature if no file has text in it."""
    label = column_name_of(label)
    columns_df = (
        infer_columns(lines)
        .filter("n_rows > 0")
        .groupBy(*to_aliased_columns(name=column_name("column_name")))
        .agg(
            *to_aliased_columns(
                numeric="bool_and(inferred_type != 'string')",
                first_seen="min((file_name, column_no))",
            )
        )
    )
    excluded_names = {"", label, *map(column_name_of, identifiers), *_LINE_COLUMNS}
    columns = collect_bounded(
        columns_df.orderBy("first_seen"), _MAX_COLUMNS, "different columns"
    )
    numeric_names = {column.name for column in columns if column.numeric} | set(
        FEATURES
    )
    candidate_names = [
        column.name for column in columns if column.name not in excluded_names
    ]
    if numeric_names.isdisjoint(candidate_names):
        raise DataError("The capture files have no rows with numeric feature columns.")
    features = tuple(name for name in candidate_names if name in numeric_names)
    return FlowLayout(
        "line_id",
        label,
        features,
        tuple(name for name in candidate_names if name not in numeric_names),
    )


def parse_captures(
    lines: DataFrame, layout: FlowLayout = SENSOR_LAYOUT, require_labels: bool = True
) -> DataFrame:
    """Parse each data line into its source location, the layout's raw string columns, and its features as doubles.

    Columns outside the layout are dropped, and those missing from a file are null. Raises ``DataError`` on an
    unparsable file and, with ``require_labels``, if there are no rows or no file has the label column. Files
    are validated eagerly but parsed lazily, so multi-pass jobs should materialise the result.
    """
    string_columns = [*layout.attributes, layout.label]
    headers = _parse_headers(lines)
    records = _extract_records(lines, headers, [*string_columns, *layout.features])
    _validate_files(
        headers, records, require_labels, layout.label if require_labels else None
    )
    return with_fields(records, len(string_columns)).selectExpr(
        *_LINE_COLUMNS,
        *(
            f"texts[{index}] AS {quoted(name)}"
            for index, name in enumerate(string_columns)
        ),
        *(
            f"numbers[{index}] AS {quoted(name)}"
            for index, name in enumerate(layout.features)
        ),
    )


def parse_with_inferred_schema(
    lines: DataFrame, label: str = LABEL_COLUMN
) -> tuple[DataFrame, FlowLayout]:
    """Parse data lines using the union of all file headers, including identifiers, and infer every column's type.

    A column is a feature if all its values are numeric or missing; otherwise it stays a raw string. Lines are
    parsed only once. Raises ``DataError`` if a file is unparsable or there are no rows.
    """
    headers = _parse_headers(lines)
    header_columns = headers.selectExpr(
        "file_name", "posexplode(names) AS (place, name)"
    )
    distinct_columns = (
        header_columns.groupBy("name")
        .agg(*to_aliased_columns(first_seen="min((file_name, place))"))
        .orderBy("first_seen")
    )
    names = [
        column.name
        for column in collect_bounded(
            distinct_columns, _MAX_COLUMNS, "different columns"
        )
    ]
    parsed_df = with_fields(_extract_records(lines, headers, names * 2), len(names))
    cells = stored(
        parsed_df.select("line_id", "file_name", "unparsable", "texts", "numbers")
    )
    _validate_files(headers, cells, require_rows=True)

    value_pairs = cells.selectExpr(
        "posexplode(arrays_zip(texts, numbers)) AS (place, cell)"
    )
    non_numeric_indices = (
        value_pairs.filter("cell.texts IS NOT NULL AND cell.numbers IS NULL")
        .select("place")
        .distinct()
    )
    string_columns = [
        names[index] for (index,) in sorted(non_numeric_indices.collect())
    ]
    column_exprs = {
        name: f"{'texts' if name in string_columns else 'numbers'}[{index}]"
        for index, name in enumerate(names)
    }
    # Normalised header names never contain a space, so this key cannot collide with them.
    layout = FlowLayout(
        "line id",
        column_name_of(label),
        tuple(name for name in names if name not in string_columns),
        (*string_columns,),
    )
    return (
        cells.select(*to_aliased_columns(**{layout.key: "line_id"}, **column_exprs)),
        layout,
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    names_expr = f"transform(header, header_cell -> {column_name('header_cell')})"
    return checkpoint_dataframe(
        file_headers(lines).withColumn("names", expr(names_expr))
    )


def _extract_records(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    positions_expr = f"transform(cast({literal(list(columns))} AS array<string>), name -> array_position(names, name))"
    return lines_with_column_positions(
        lines, headers.withColumn("places", expr(positions_expr))
    )


def _validate_files(
    headers: DataFrame, records: DataFrame, require_rows: bool, label: str | None = None
) -> None:
    checks_df = records.selectExpr(
        "file_name", "unparsable", "true AS is_row", "false AS has_label"
    ).union(
        headers.selectExpr(
            "file_name",
            "open_header",
            "false",
            f"array_contains(names, string({literal(label)}))",
        )
    )
    unparsable_file, has_rows, has_label = checks_df.selectExpr(
        "min(file_name) FILTER (WHERE unparsable)",
        "bool_or(is_row)",
        "bool_or(has_label)",
    ).first()
    if unparsable_file is not None:
        raise DataError(
            f"'{unparsable_file}' is unparsable: a line has too many cells or leaves a quote open."
        )
    if require_rows and not has_rows:
        raise DataError("There are no rows in the capture files.")
    if label and not has_label:
        raise DataError(f"No capture file has the label column '{label}'.")
