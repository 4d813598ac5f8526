"""Feature imputation and standardisation using statistics that are fitted once and reused."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from flowlens.functions.numbers import finite_or_default
from flowlens.functions.sql import literal, quoted
from flowlens.operators.columns import replace_columns, require_features
from flowlens.operators.imputation import fit_medians
from flowlens.operators.moments import Moments


@dataclass(frozen=True)
class FeatureScale:
    """Scaling parameters: impute null and non-finite values with ``median``, then apply ``(x - mean) / deviation``."""

    median: float | None
    mean: float | None = 0.0
    deviation: float | None = 1.0

    @classmethod
    def of_filled_column(cls, moments: Moments, median: float | None) -> "FeatureScale":
        """Derive the post-imputation mean and population standard deviation from the finite values' moments."""
        if median is None:
            return cls(None, None, None)
        if not moments.n_values:
            return cls(median, median)
        n_rows = moments.n_values + moments.n_dirty
        delta = median - moments.mean
        imputed_fraction = moments.n_dirty / n_rows
        squared_deviations = (
            moments.squared_deviations
            + delta * imputed_fraction * delta * moments.n_values
        )
        return cls(
            median,
            moments.mean + delta * imputed_fraction,
            math.sqrt(squared_deviations / n_rows) or 1.0,
        )

    def applied_to(self, expr: str) -> str:
        return f"({finite_or_default(expr, literal(self.median))} - {literal(self.mean)}) / {literal(self.deviation)}"


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding the fitted parameters of each feature.

    Spark ML's ``StandardScaler`` divides by the sample standard deviation and works on vectors. This one uses the
    population standard deviation, divides constant features by 1 and keeps features as plain columns.
    """

    scales: dict[str, FeatureScale]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit medians, means and standard deviations on the same DataFrame."""
        medians, moments = fit_medians(df, features)
        return cls.of(moments, medians)

    @classmethod
    def of(
        cls, moments: Iterable[Moments], medians: Mapping[str, float | None]
    ) -> "Scaler":
        return cls(
            {
                m.feature: FeatureScale.of_filled_column(m, medians[m.feature])
                for m in moments
            }
        )

    @classmethod
    def filling_only(cls, medians: Mapping[str, float | None]) -> "Scaler":
        """Create a scaler that imputes null and non-finite values and leaves finite values unchanged."""
        return cls({name: FeatureScale(median) for name, median in medians.items()})

    @property
    def medians(self) -> dict[str, float | None]:
        return {name: scale.median for name, scale in self.scales.items()}

    def restricted_to(self, features: Sequence[str]) -> "Scaler":
        return Scaler({name: self.scales[name] for name in features})

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute and scale the features, matched by name; other columns pass through."""
        require_features(df, list(self.scales))
        scaled_exprs = {
            name: scale.applied_to(quoted(name)) for name, scale in self.scales.items()
        }
        return replace_columns(df, scaled_exprs)

    def to_document(self) -> dict:
        return {name: asdict(scale) for name, scale in self.scales.items()}

    @classmethod
    def from_document(cls, document: Mapping) -> "Scaler":
        return cls({name: FeatureScale(**scale) for name, scale in document.items()})
