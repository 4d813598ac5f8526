"""A tree ensemble bundled with the preprocessing and label mapping needed to score raw records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowlens.functions.probabilities import (
    to_probability_map,
    confidence,
    argmax_label,
)
from flowlens.functions.sql import array, quoted, quote_identifiers
from flowlens.operators.columns import require_features
from flowlens.operators.scaling import Scaler
from flowlens.sources.tables import create_small_dataframe


class Ensemble(Protocol):
    name: ClassVar[str]

    def with_probabilities(self, df: DataFrame, features_col: Column) -> DataFrame:
        """Add ``probabilities`` in label-code order, given an array column of preprocessed features."""


@dataclass(frozen=True)
class Encoding:
    """A model's feature preprocessing and its class ``labels``, indexed by label code."""

    labels: tuple[str, ...]
    scaler: Scaler

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.scaler.scales)

    def restricted_to(self, features: Sequence[str]) -> "Encoding":
        return Encoding(self.labels, self.scaler.restricted_to(features))


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier. Scoring is stateless and shuffle-free, so it supports both batch and streaming."""

    ensemble: Ensemble
    encoding: Encoding
    metadata: dict = field(default_factory=dict)

    @property
    def labels(self) -> tuple[str, ...]:
        return self.encoding.labels

    @property
    def features(self) -> tuple[str, ...]:
        return self.encoding.features

    def score(self, df: DataFrame, prepared: bool = False) -> DataFrame:
        """Add ``probabilities``, ``prediction_label``, ``confidence`` and ``class_probabilities``.

        Features are matched by name and other columns pass through. Unless ``prepared`` is True,
        features are imputed and scaled using the training statistics before prediction.
        """
        require_features(df, self.features)
        features_sql = array(
            f"double({quoted(name)})" if prepared else scale.applied_to(quoted(name))
            for name, scale in self.encoding.scaler.scales.items()
        )
        return self.ensemble.with_probabilities(df, expr(features_sql)).withColumns(
            {
                "prediction_label": expr(argmax_label("probabilities", self.labels)),
                "confidence": expr(confidence("probabilities")),
                "class_probabilities": expr(
                    to_probability_map("probabilities", self.labels)
                ),
            }
        )

    def score_record(
        self, spark: SparkSession, record: Mapping[str, float | None]
    ) -> dict:
        """Return ``prediction_label``, ``confidence`` and ``class_probabilities`` for a single record."""
        provided_features = [name for name in self.features if name in record]
        schema = ", ".join(
            [
                "record_no int",
                *(f"{name} double" for name in quote_identifiers(provided_features)),
            ]
        )
        scored_df = self.score(
            create_small_dataframe(
                spark, [(0, *(record[name] for name in provided_features))], schema
            )
        )
        return (
            scored_df.select("prediction_label", "confidence", "class_probabilities")
            .first()
            .asDict()
        )
