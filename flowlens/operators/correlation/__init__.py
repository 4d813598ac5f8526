"""Correlation matrices over pairwise-complete rows, i.e. all rows where both features are finite.

A coefficient is null if the pair has fewer than two such rows or either feature is constant across them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowlens.errors import SettingError
from flowlens.operators.columns import replace_columns
from flowlens.operators.correlation.kendall import kendall
from flowlens.operators.correlation.pearson import pearson
from flowlens.operators.correlation.spearman import spearman
from flowlens.operators.moments import Moments

METHODS = ("pearson", "spearman", "kendall")


def correlation_matrix(
    rows: DataFrame, key: str, features: Sequence[Moments], method: str = "pearson"
) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` for every ordered pair (``feature_a``, ``feature_b``)."""
    n_values = {moments.feature: moments.n_values for moments in features}
    match method:
        case "pearson":
            upper_triangle = pearson(rows, list(n_values))
        case "spearman":
            upper_triangle = spearman(rows, key, n_values)
        case "kendall":
            upper_triangle = kendall(rows, key, n_values)
        case _:
            raise SettingError(
                f"The correlation method must be one of {METHODS}, got '{method}'."
            )
    return symmetrise_pairs(upper_triangle)


def symmetrise_pairs(upper_triangle: DataFrame) -> DataFrame:
    """Build the full symmetric matrix by emitting each off-diagonal pair in both orders."""
    mirrored = upper_triangle.selectExpr(
        "*", "explode(array_distinct(array(feature_a, feature_b))) AS first"
    )
    swap_exprs = {
        "feature_a": "first",
        "feature_b": "if(first = feature_a, feature_b, feature_a)",
    }
    return replace_columns(mirrored, swap_exprs).drop("first")
