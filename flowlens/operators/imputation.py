"""Detect dirty (null, NaN or infinite) feature values and impute them with medians."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from flowlens.functions.numbers import (
    invalid_value_kind,
    finite_or_default,
    is_null_or_non_finite,
)
from flowlens.functions.sql import array, literal, quoted, quote_identifiers
from flowlens.operators.columns import (
    unpivot_features,
    replace_columns,
    require_features,
)
from flowlens.operators.moments import Moments
from flowlens.operators.quantiles import describe_features
from flowlens.session import run_concurrently
from flowlens.sources.tables import create_small_dataframe

Medians = dict[str, float | None]


def fit_medians(
    rows: DataFrame, features: Sequence[str], rank_error: float | None = None
) -> tuple[Medians, list[Moments]]:
    """Return each feature's median (``None`` if it has no finite values) and moments.

    Medians are exact unless ``rank_error`` is set, in which case they are approximated in a single pass.
    """
    feature_stats = describe_features(rows, features, [0.5], rank_error)
    return {moments.feature: median for moments, (median,) in feature_stats}, [
        moments for moments, _ in feature_stats
    ]


def impute_with_medians(
    rows: DataFrame, medians: Mapping[str, float | None]
) -> DataFrame:
    """Cast each feature to double and replace its dirty values with its median."""
    require_features(rows, list(medians))
    impute_exprs = {
        name: finite_or_default(quoted(name), literal(median))
        for name, median in medians.items()
    }
    return replace_columns(rows, impute_exprs)


def dirty_cell_count(features: Sequence[str]) -> str:
    """Build a SQL expression that counts the null or non-finite feature values in a row."""
    dirty_flags = array(
        is_null_or_non_finite(name) for name in quote_identifiers(features)
    )
    return f"size(array_remove({dirty_flags}, false))"


def find_dirty_cells(
    rows: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per dirty value, with the ``keep`` columns, the ``feature`` and the value's kind in ``was``."""
    dirty_df = unpivot_features(rows, features, keep).filter(
        is_null_or_non_finite("value")
    )
    return dirty_df.selectExpr(
        *quote_identifiers(keep), "feature", f"{invalid_value_kind('value')} AS was"
    )


def audit_dirty_cells(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Report each feature's dirty value counts by kind and the median that would be imputed."""
    (medians, moments), count_rows = run_concurrently(
        rows.sparkSession,
        [
            lambda: fit_medians(rows, features),
            find_dirty_cells(rows, features).groupBy("feature", "was").count().collect,
        ],
    )
    dirty_counts = {(name, kind): count for name, kind, count in count_rows}
    audit_rows = []
    for name, stats in zip(features, moments, strict=True):
        counts_by_kind = [
            dirty_counts.get((name, kind), 0) for kind in ("null", "nan", "inf", "-inf")
        ]
        audit_rows.append(
            (name, *counts_by_kind, sum(counts_by_kind), stats.n_values, medians[name])
        )
    return create_small_dataframe(
        rows.sparkSession,
        audit_rows,
        "feature string, n_null bigint, n_nan bigint, n_pos_inf bigint, n_neg_inf bigint, "
        "n_dirty bigint, n_finite bigint, fill_value double",
    )
