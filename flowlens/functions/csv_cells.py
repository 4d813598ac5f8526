"""SQL expressions for parsing and formatting CSV lines and cells.

Spark's CSV reader maps cells by position using one schema for all files, so it silently misreads a directory
whose files have different column orders. These functions allow each file to be parsed by its own header.
"""

from flowlens.functions.sql import literal

# Strings treated as null in every column.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")
# Matches decimals with an optional sign and exponent, and positive or negative infinity.
NUMBER_PATTERN = (
    r"\A[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|inf|Infinity)\z"
)

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CELL_AFTER_COMMA = literal(rf',((?:"{_INSIDE_QUOTES}"?+)?+[^,]*+)')
_QUOTED_CELL = literal(rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*)')
_UNCLOSED_QUOTE = literal(
    rf'\A(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES}\z'
)
_INTEGER_PATTERN = literal(r"\A[+-]?[0-9]++\z")
_BYTE_ORDER_MARK = literal("\ufeff")


def clean_line(line: str) -> str:
    """Strip a leading byte-order mark and a trailing carriage return."""
    without_bom = (
        f"if(startswith({line}, {_BYTE_ORDER_MARK}), substr({line}, 2), {line})"
    )
    return f"if(endswith({line}, '\\r'), left({without_bom}, length({without_bom}) - 1), {without_bom})"


def has_quotes(line: str) -> str:
    return f"""contains({line}, '"')"""


def split_cells(line: str) -> str:
    """Split a line into cells and unquote them. An unclosed quote extends to the end of the line."""
    unescaped = f"""replace(regexp_extract(raw_cell, {_QUOTED_CELL}, 1), '""', '"')"""
    suffix = f"regexp_extract(raw_cell, {_QUOTED_CELL}, 2)"
    unquote = f"""raw_cell -> if(startswith(raw_cell, '"'), concat({unescaped}, {suffix}), raw_cell)"""
    raw_cells = f"regexp_extract_all(concat(',', {line}), {_CELL_AFTER_COMMA}, 1)"
    return (
        f"if({has_quotes(line)}, transform({raw_cells}, {unquote}), split({line}, ','))"
    )


def count_cells(line: str) -> str:
    """Count the cells that ``split_cells`` would return, without splitting a line that has no quotes."""
    comma_count = f"octet_length({line}) - octet_length(replace({line}, ','))"
    quote_aware_count = f"regexp_count(concat(',', {line}), {_CELL_AFTER_COMMA})"
    return f"if({has_quotes(line)}, {quote_aware_count}, {comma_count} + 1)"


def has_unclosed_quote(line: str) -> str:
    return f"({has_quotes(line)} AND {line} RLIKE {_UNCLOSED_QUOTE})"


def null_if_missing(cell: str) -> str:
    """Return null if the cell is one of ``NULL_MARKERS``, otherwise the cell."""
    return f"if({cell} IN ({', '.join(map(literal, NULL_MARKERS))}), NULL, {cell})"


def is_number(cell: str) -> str:
    """Check whether the cell is numeric. Stricter than a cast, which also accepts '1d', '0x1p3' and 'NAN'."""
    return f"({cell} RLIKE {literal(NUMBER_PATTERN)})"


def is_integer(cell: str) -> str:
    """Check whether the cell is an optionally signed integer that fits in 64 bits."""
    fits_bigint = (
        f"(octet_length({cell}) < 19 OR try_cast({cell} AS bigint) IS NOT NULL)"
    )
    return f"({cell} RLIKE {_INTEGER_PATTERN} AND {fits_bigint})"


def to_csv_cell(text: str) -> str:
    """Format text as a CSV cell, quoting it only when required."""
    special_char_pattern = literal('[",\r\n]')
    return f"""if({text} RLIKE {special_char_pattern}, concat('"', replace({text}, '"', '""'), '"'), {text})"""
