"""Helpers for resolving, validating and reshaping columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType

from flowlens.errors import DataError
from flowlens.functions.numbers import is_finite, to_float32
from flowlens.functions.sql import array, literal, quoted, quote_identifiers
from flowlens.functions.text import trim_whitespace


def clean_column_names(rows: DataFrame) -> DataFrame:
    """Strip the whitespace that exporters leave around column names."""
    return rows.toDF(*(name.strip() for name in rows.columns))


def resolve_column(rows: DataFrame, column_name: str) -> str:
    """Return the name of the matching column, ignoring case and surrounding whitespace."""
    if column_name in rows.columns:
        return column_name
    for name in rows.columns:
        if name.strip().casefold() == column_name.strip().casefold():
            return name
    raise DataError(f"Column '{column_name}' is absent; the table has {rows.columns}.")


def numeric_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def get_float_columns(rows: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN and infinities."""
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, FloatType | DoubleType)
    ]


def require_rows(rows: DataFrame, description: str) -> None:
    if rows.isEmpty():
        raise DataError(f"There are no rows in {description}.")


def require_columns(rows: DataFrame, names: Sequence[str]) -> None:
    available = set(rows.columns)
    if missing := [name for name in names if name not in available]:
        raise DataError(f"Required columns are absent: {missing}")


def require_features(rows: DataFrame, features: Sequence[str]) -> None:
    """Raise ``DataError`` unless ``features`` is non-empty and lists only numeric columns of ``rows``."""
    if not features:
        raise DataError("The feature list is empty.")
    require_columns(rows, features)
    numeric = set(numeric_columns(rows))
    if non_numeric := [name for name in features if name not in numeric]:
        raise DataError(f"Feature columns are not numeric: {non_numeric}")


def replace_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace the given columns with SQL expressions, preserving column order."""
    return rows.selectExpr(
        *(
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in rows.columns
        )
    )


def select_labelled_rows(
    rows: DataFrame, label_column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and the trimmed ``label`` from rows with a non-null label."""
    label = quoted(resolve_column(rows, label_column))
    return rows.filter(f"{label} IS NOT NULL").selectExpr(
        *quote_identifiers(keep), f"{trim_whitespace(label)} AS label"
    )


def pack_features(
    rows: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and pack the features into an array of doubles named ``inputs``."""
    require_features(rows, features)
    return rows.selectExpr(
        *quote_identifiers(keep),
        f"{array(f'double({name})' for name in quote_identifiers(features))} AS inputs",
    )


def unpivot_features(
    rows: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    **per_feature: Sequence[float | None],
) -> DataFrame:
    """Unpivot to long format: the ``keep`` columns, ``feature``, a double ``value`` and the ``per_feature`` constants.

    In long format, one short expression aggregates any number of features. Values are partially aggregated
    before the shuffle, and the final aggregation is distributed across many tasks.
    """
    keep_columns = quote_identifiers(keep)
    # With an inner explode, Spark would build every array a second time just to check that it is non-empty.
    exploded = pack_features(rows, features, keep).selectExpr(
        *keep_columns, "posexplode_outer(inputs) AS (feature_no, value)"
    )
    constant_exprs = (
        f"double({literal(list(values))}[feature_no]) AS {name}"
        for name, values in per_feature.items()
    )
    return exploded.selectExpr(
        *keep_columns,
        f"{literal(list(features))}[feature_no] AS feature",
        "value",
        *constant_exprs,
    )


def unpivot_finite_features(
    rows: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    **per_feature: Sequence[float | None],
) -> DataFrame:
    """Apply ``unpivot_features`` and filter out null, NaN and infinite values."""
    return unpivot_features(rows, features, keep, **per_feature).filter(
        is_finite("value")
    )


def align_features(
    rows: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Build model inputs: a float32 ``feature_values`` array in model feature order, plus its null count."""
    require_features(rows, features)
    values = array(to_float32(name) for name in quote_identifiers(features))
    aligned = rows.selectExpr(*quote_identifiers(keep), f"{values} AS feature_values")
    return aligned.selectExpr(
        "*", f"{len(features)} - size(array_compact(feature_values)) AS n_missing"
    )
