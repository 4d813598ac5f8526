"""Compute per-feature moments and select features by variance."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from flowlens.errors import require_positive
from flowlens.functions.numbers import finite_or_default
from flowlens.functions.sql import to_aliased_columns, over
from flowlens.operators.columns import unpivot_features

# Variances within this relative tolerance differ only because of floating-point summation order.
_VARIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """A feature's finite and dirty value counts, and the moments of its finite values."""

    feature: str
    n_values: int = 0
    n_dirty: int = 0
    mean: float | None = None
    squared_deviations: float | None = None
    min_value: float | None = None
    max_value: float | None = None

    @classmethod
    def of(cls, feature: str, finite_values: np.ndarray, n_dirty: int) -> "Moments":
        """Compute the counts, mean and sum of squared deviations for a block of values."""
        if not len(finite_values):
            return cls(feature, 0, n_dirty)
        mean = (
            finite_values[0]
            if finite_values.min() == finite_values.max()
            else finite_values.mean()
        )
        return cls(
            feature,
            len(finite_values),
            n_dirty,
            mean,
            np.square(finite_values - mean).sum(),
        )

    @classmethod
    def merged(
        cls,
        feature: str,
        n_values: np.ndarray,
        n_dirty: np.ndarray,
        means: np.ndarray,
        squared_deviations: np.ndarray,
    ) -> "Moments":
        """Merge the counts, means and sums of squared deviations of several blocks."""
        n_values, means, squared_deviations = (
            column[n_values > 0] for column in (n_values, means, squared_deviations)
        )
        if not len(n_values):
            return cls(feature, 0, n_dirty.sum())
        mean = (
            means[0]
            if means.min() == means.max()
            else np.average(means, weights=n_values)
        )
        return cls(
            feature,
            n_values.sum(),
            n_dirty.sum(),
            mean,
            (squared_deviations + n_values * np.square(means - mean)).sum(),
        )

    @property
    def variance(self) -> float | None:
        return (
            self.squared_deviations / (self.n_values - 1) if self.n_values > 1 else None
        )

    @property
    def std(self) -> float | None:
        return math.sqrt(self.variance) if self.n_values > 1 else None


def feature_moments(
    rows: DataFrame, features: Sequence[str], keys: Sequence[str] = (), **extra: str
) -> DataFrame:
    """Compute the ``Moments`` fields and ``extra`` aggregates of ``value`` per group and feature in a single pass.

    To avoid rounding error, a constant feature gets its exact value as the mean and zero squared deviations.
    """
    unpivoted_df = unpivot_features(rows, features, keys).selectExpr(
        *keys, "feature", f"{finite_or_default('value')} AS value"
    )
    return unpivoted_df.groupBy(*keys, "feature").agg(
        *to_aliased_columns(
            n_values="count(value)",
            n_dirty="count(1) - count(value)",
            mean="if(min(value) = max(value), min(value), avg(value))",
            squared_deviations="if(min(value) = max(value), 0D, var_pop(value) * count(value))",
            min_value="min(value)",
            max_value="max(value)",
            **extra,
        )
    )


def merge_moments(partial: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge a small number of partial ``feature_moments`` results computed over disjoint sets of rows."""
    group_columns = [*keys, "feature"]
    # Centre on the mean of the largest subset to avoid catastrophic cancellation in the subtraction below.
    with_pivot_df = partial.selectExpr(
        "*", f"max_by(mean, n_values) {over(group_columns)} AS pivot"
    )
    deviation_sum_expr = "sum(n_values * (mean - pivot))"
    return with_pivot_df.groupBy(*group_columns).agg(
        *to_aliased_columns(
            n_values="sum(n_values)",
            n_dirty="sum(n_dirty)",
            mean=f"max(pivot) + try_divide({deviation_sum_expr}, sum(n_values))",
            squared_deviations=(
                "sum(squared_deviations + n_values * pow(mean - pivot, 2))"
                f" - try_divide(pow({deviation_sum_expr}, 2), sum(n_values))"
            ),
            min_value="min(min_value)",
            max_value="max(max_value)",
        )
    )


def collect_moments(rows: DataFrame, features: Sequence[str]) -> list[Moments]:
    """Collect each feature's moments over the whole table, in the order of ``features``."""
    moments_by_feature = {
        row.feature: Moments(*row) for row in feature_moments(rows, features).collect()
    }
    return [moments_by_feature.get(name, Moments(name)) for name in features]


def select_top_variance_features(
    rows: DataFrame, features: Sequence[str], top_n: int
) -> list[Moments]:
    """Return the moments of the ``top_n`` highest-variance features, as ranked by ``by_variance``."""
    require_positive(top_n, "features")
    return by_variance(collect_moments(rows, features))[:top_n]


def by_variance(moments: Sequence[Moments]) -> list[Moments]:
    """Sort by descending sample variance, breaking ties by feature name and placing undefined variances last."""
    canonical_variances = {None: -1.0}
    tie_group_variance = math.inf
    for variance in sorted({m.variance for m in moments} - {None}, reverse=True):
        if not math.isclose(variance, tie_group_variance, rel_tol=_VARIANCE_TOLERANCE):
            tie_group_variance = variance
        canonical_variances[variance] = tie_group_variance
    return sorted(
        moments, key=lambda m: (-canonical_variances.get(m.variance, -1.0), m.feature)
    )
