"""Downcast numeric columns to the smallest type that fits their values."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from flowlens.functions.numbers import finite_or_default
from flowlens.functions.sql import quoted
from flowlens.operators.columns import replace_columns, require_features

FLOAT_TOLERANCE = 0.0005

# Bytes per value, narrowest first.
_INTEGER_WIDTHS = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}
_WIDTHS = _INTEGER_WIDTHS | {"float": 4, "double": 8}


class ColumnDowncast(NamedTuple):
    feature: str
    source_type: str
    narrow_type: str
    bytes_before: int
    bytes_after: int


def plan_downcasts(
    df: DataFrame, features: Sequence[str], tolerance: float = FLOAT_TOLERANCE
) -> list[ColumnDowncast]:
    """Choose a target type for each integer and floating-point feature in a single pass.

    A double is downcast to float if no finite value has a rounding error greater than ``tolerance``.
    """
    require_features(df, features)
    source_types = {
        name: dtype
        for name, dtype in df.dtypes
        if name in features and dtype in _WIDTHS
    }
    target_type_exprs = [
        _narrowest_type(quoted(name), dtype, tolerance)
        for name, dtype in source_types.items()
    ]
    n_rows, *target_types = df.selectExpr("count(1)", *target_type_exprs).first()
    return [
        ColumnDowncast(
            name,
            source_type,
            target_type,
            n_rows * _WIDTHS[source_type],
            n_rows * _WIDTHS[target_type],
        )
        for (name, source_type), target_type in zip(
            source_types.items(), target_types, strict=True
        )
    ]


def apply_downcasts(df: DataFrame, plan: Sequence[ColumnDowncast]) -> DataFrame:
    cast_exprs = {
        downcast.feature: f"cast({quoted(downcast.feature)} AS {downcast.narrow_type})"
        for downcast in plan
    }
    return replace_columns(df, cast_exprs)


def _narrowest_type(column: str, source_type: str, tolerance: float) -> str:
    if source_type not in _INTEGER_WIDTHS:
        rounding_error = f"abs({finite_or_default(column)} - double(float({column})))"
        return f"if(max({rounding_error}) > {tolerance}D, 'double', 'float')"
    when_clauses = [
        f"WHEN min({column}) >= {-(1 << 8 * width - 1)} AND max({column}) < {1 << 8 * width - 1} THEN '{dtype}'"
        for dtype, width in _INTEGER_WIDTHS.items()
    ]
    return f"CASE {' '.join(when_clauses)} ELSE 'tinyint' END"
