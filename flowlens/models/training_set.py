"""Labelled datasets for model training."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from flowlens.errors import DataError
from flowlens.functions.numbers import to_float32_saturating
from flowlens.functions.sql import array, quoted, quote_identifiers
from flowlens.operators.columns import require_columns, require_features
from flowlens.operators.labels import class_counts, encode_labels
from flowlens.operators.splits import (
    SEED,
    class_quotas,
    stratified_sample,
    stratified_split,
)

MAX_PARTITION_ROWS = 1_000_000
MAX_TRAINING_ROWS = 50_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Training ``rows`` with a unique ``key``, a ``label`` and finite ``features``.

    ``counts`` holds the row count per class, in label-code order.
    """

    rows: DataFrame
    key: str
    features: tuple[str, ...]
    counts: dict[str, int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        labels: Sequence[str] = (),
    ) -> "TrainingSet":
        """Validate ``df`` and build a training set. All ``labels`` are assigned a code, even those with no rows."""
        require_columns(df, [key, "label"])
        require_features(df, features)
        counts = class_counts(df)
        if not counts:
            raise DataError("There are no rows to train on.")
        return cls(
            df,
            key,
            tuple(features),
            dict(sorted((dict.fromkeys(labels, 0) | counts).items())),
        )

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(self.counts)

    @property
    def n_rows(self) -> int:
        return sum(self.counts.values())

    def split(self, fraction: float, holdout_name: str, seed: int = SEED) -> "Split":
        """Hold out a stratified ``fraction`` of the rows as a split named ``holdout_name``."""
        nonzero_counts = {label: count for label, count in self.counts.items() if count}
        split_df = stratified_split(
            self.rows, self.key, fraction, seed, holdout_name, nonzero_counts
        )
        holdout_counts = dict.fromkeys(self.counts, 0) | class_quotas(
            nonzero_counts, fraction
        )
        train_counts = {
            label: count - holdout_counts[label] for label, count in self.counts.items()
        }
        training_set = replace(
            self, rows=split_df.filter("split = 'train'"), counts=train_counts
        )
        return Split(
            split_df,
            training_set,
            replace(
                self, rows=split_df.filter("split != 'train'"), counts=holdout_counts
            ),
        )

    def at_most(self, max_rows: int, seed: int = SEED) -> "TrainingSet":
        """Downsample to ``max_rows`` if needed, using a stratified sample that retains every class."""
        if self.n_rows <= max_rows:
            return self
        nonzero_counts = {label: count for label, count in self.counts.items() if count}
        sample_df, sample_counts = stratified_sample(
            self.rows, self.key, nonzero_counts, max_rows, seed
        )
        return replace(
            self, rows=sample_df, counts=dict.fromkeys(self.counts, 0) | sample_counts
        )

    def encoded(self, n_partitions: int | None = None) -> DataFrame:
        """Return ``key``, ``label``, ``label_code`` and the feature array ``inputs``.

        Rows are repartitioned by key if ``n_partitions`` is set. Features are cast to float32, which halves
        their size and rounds away floating-point noise from a fitted scaler. That noise depends on summation
        order and could otherwise move rows across split thresholds.
        """
        features_sql = array(
            to_float32_saturating(name) for name in quote_identifiers(self.features)
        )
        df = self.rows.selectExpr(
            f"{quoted(self.key)} AS key", "label", f"{features_sql} AS inputs"
        )
        return encode_labels(
            df.repartition(n_partitions, "key") if n_partitions else df, self.labels
        )


class Split(NamedTuple):
    """All ``rows`` tagged with a ``split`` column, plus the training and holdout sets."""

    rows: DataFrame
    training: TrainingSet
    held_out: TrainingSet
