"""Helpers for safely embedding identifiers and literals in SQL strings."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. It may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quoted(name) for name in names]


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal, preserving full float precision."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).lower()
        case int():
            return f"({value}L)"
        case float():
            return (
                f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
            )
        case str():
            # Spark substitutes ${...} even inside string literals, so the dollar sign is escaped too.
            return (
                "'"
                + value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("$", "\\u0024")
                + "'"
            )
        case list() | tuple():
            return array(literal(item) for item in value)
        case dict():
            return f"map_from_arrays({literal(list(value))}, {literal(list(value.values()))})"
    raise TypeError(f"No SQL literal for a {type(value).__name__}.")


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def over(keys: Iterable[str], order_by: str | None = None) -> str:
    """Build a window clause partitioned by ``keys``. With ``order_by``, aggregates are cumulative."""
    columns = ", ".join(quote_identifiers(keys))
    partition_clause = f"PARTITION BY {columns}" if columns else ""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause})"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``select`` or ``agg``, each aliased to its keyword."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
