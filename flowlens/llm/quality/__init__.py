"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

A line's label depends on its own features and on the features and labels of adjacent lines. A document's score is
the length-weighted mean of its lines' probabilities of being good.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from flowlens.llm.quality.crf import SequenceBatch, Field
from flowlens.llm.quality.lines import N_FEATURES, Lines
from flowlens.llm.samples import sample_labelled_docs
from flowlens.llm.texts import to_list_array, safe_ratio, with_computed_columns
from flowlens.workspace import scratch_scope, stored

MIN_QUALITY = 0.3

_L2_PENALTY = 0.3
_SPLICE_EVERY = 10


@dataclass(frozen=True)
class QualityModel:
    """A CRF-based quality scorer. If ``field`` is None, as after fitting on no lines, every line is labelled good."""

    field: Field | None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a quality ``score`` from 0 to 1 and ``bad_lines``, the 0-based numbers of the low-quality lines.

        Blank lines are ignored. Null, empty or blank text scores 0.
        """
        return with_computed_columns(
            docs, self._score, "score double, bad_lines array<bigint>"
        )

    def keep_good(self, docs: DataFrame, min_quality: float = MIN_QUALITY) -> DataFrame:
        """Return the rows that score at least ``min_quality``, with their columns unchanged."""
        nested_df = docs.select("text", struct("*").alias("row"))
        return self.score(nested_df).filter(col("score") >= min_quality).select("row.*")

    def _score(self, texts: pa.Array) -> tuple:
        lines = Lines.of(texts)
        good_probs = (
            self.field.marginals(SequenceBatch(lines.features, lines.owners))
            if self.field
            else np.ones(len(lines.owners))
        )
        expected_good_length = np.bincount(
            lines.owners, good_probs * lines.lengths, len(texts)
        )
        is_bad = good_probs < 0.5
        return (
            safe_ratio(
                expected_good_length,
                np.bincount(lines.owners, lines.lengths, len(texts)),
            ),
            to_list_array(
                lines.numbers[is_bad],
                np.bincount(lines.owners[is_bad], minlength=len(texts)),
            ),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 10_000,
    max_training_lines: int = 150_000,
) -> QualityModel:
    """Fit the CRF on whole documents from ``sample_labelled_docs``, subject to the document and line limits.

    Lines inherit their document's label, where 1 means good. Every tenth document is concatenated with the previous
    one so that the CRF also sees label transitions within a sequence.
    """
    sample_df = sample_labelled_docs(docs, labels, max_training_docs)
    features_df = with_computed_columns(
        sample_df, _extract_line_features, "n_lines bigint, features array<double>"
    ).drop("text")
    with scratch_scope():
        training_data = _take_docs_within_line_limit(
            stored(features_df), max_training_lines
        )
    if not training_data.num_rows:
        return QualityModel(None)
    n_lines = training_data["n_lines"].to_numpy()
    sequence_ids = np.cumsum(np.arange(len(n_lines)) % _SPLICE_EVERY != 1)
    features = (
        training_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    batch = SequenceBatch(features, np.repeat(sequence_ids, n_lines))
    return QualityModel(
        Field.fit(
            batch, np.repeat(training_data["label"].to_numpy(), n_lines), _L2_PENALTY
        )
    )


def _extract_line_features(texts: pa.Array) -> tuple:
    lines = Lines.of(texts)
    n_lines = np.bincount(lines.owners, minlength=len(texts))
    return n_lines, to_list_array(lines.features.ravel(), n_lines * N_FEATURES)


def _take_docs_within_line_limit(features_df: DataFrame, max_lines: int) -> pa.Table:
    """Collect whole documents in ``draw`` order, up to a total of ``max_lines`` lines."""
    eligible_df = features_df.filter(col("n_lines").between(1, max_lines))
    line_counts = eligible_df.select("draw", "n_lines").toArrow().sort_by("draw")
    draws_over_limit = line_counts["draw"].to_numpy()[
        np.cumsum(line_counts["n_lines"].to_numpy()) > max_lines
    ]
    selected_df = (
        eligible_df.filter(col("draw") < int(draws_over_limit[0]))
        if len(draws_over_limit)
        else eligible_df
    )
    return selected_df.toArrow().sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    )
