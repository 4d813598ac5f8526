"""PII detection and redaction using weak supervision.

Permissive patterns generate candidate spans, and regex, gazetteer and context labelers vote on them.
Expectation-maximisation estimates each labeler's accuracy from their agreement across the corpus. The resulting
probabilistic labels train the final span classifier. Well-formed e-mail addresses, IPv4 addresses, card numbers and
international phone numbers are always treated as PII.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, inline, xxhash64

from flowlens.errors import require_positive
from flowlens.functions.sql import quoted
from flowlens.llm.numerics import sigmoid
from flowlens.llm.pii.labelers import LABELERS, N_HASHED_FEATURES, Mention
from flowlens.llm.pii.spans import (
    Span,
    find_candidate_spans,
    find_high_confidence_spans,
    in_text_order,
)
from flowlens.llm.pii.weak_supervision import SpanClassifier, estimate_accuracies
from flowlens.llm.texts import apply_text_function, with_computed_columns
from flowlens.workspace import scratch_scope, stored

MIN_PROBABILITY = 0.7


@dataclass(frozen=True)
class PersonalDataModel:
    """A trained span classifier and the estimated ``accuracies`` used to train it, keyed by labeler name."""

    accuracies: dict[str, float]
    classifier: SpanClassifier
    min_probability: float = MIN_PROBABILITY

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column of detected PII: ``kind``, ``start``, ``end`` and a high-confidence flag, ``certain``.

        Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then kind, and may overlap.
        Null or empty text has no spans.
        """

        def find_spans(text: str) -> list[tuple]:
            return [
                (*span, is_certain) for span, is_certain in self._spans(text).items()
            ]

        schema = "spans array<struct<kind: string, start: bigint, end: bigint, certain: boolean>>"
        return with_computed_columns(
            docs, lambda texts: [list(map(find_spans, texts.to_pylist()))], schema
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

        Overlapping spans are merged and use the first span's kind. All rows and columns are preserved, and text
        without PII, including null, is unchanged.
        """

        def redact_text(text: str) -> str | None:
            parts, cursor = [], 0
            for span in self._spans(text):
                if span.start >= cursor:
                    parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
                cursor = max(cursor, span.end)
            return "".join(parts) + text[cursor:] if parts else None

        redacted = apply_text_function(
            lambda texts: [list(map(redact_text, texts.to_pylist()))], "text string"
        )["text"]
        return docs.withColumn("text", coalesce(redacted, quoted("text")))

    def _spans(self, text: str) -> dict[Span, bool]:
        high_confidence = set(find_high_confidence_spans(text))
        predicted = {
            span
            for span in set(find_candidate_spans(text)) - high_confidence
            if self._accepts(Mention(text, span))
        }
        selected, max_end = [], 0
        for span in sorted(
            high_confidence | predicted,
            key=lambda span: (span.start, -span.end, span in predicted, span.kind),
        ):
            if span in high_confidence or span.end > max_end:
                selected.append(span)
            max_end = max(max_end, span.end)
        return {
            span: span in high_confidence
            for span in sorted(selected, key=in_text_order)
        }

    def _accepts(self, mention: Mention) -> bool:
        log_odds = self.classifier.log_odds(
            np.array(mention.votes()), np.array(mention.traits())
        )
        return sigmoid(log_odds) >= self.min_probability


def fit_pii_model(
    docs: DataFrame, max_training_spans: int = 100_000
) -> PersonalDataModel:
    """Estimate labeler accuracies on the full corpus and train the classifier on at most ``max_training_spans`` spans.

    Only the vote pattern counts (at most 3 ** 9 rows) and a hash-based sample of distinct examples are collected to
    the driver. If the corpus has no spans, every labeler keeps its prior accuracy.
    """
    require_positive(max_training_spans, "training spans")
    examples = apply_text_function(
        _examples, "examples array<struct<votes: array<int>, traits: array<int>>>"
    )["examples"]
    with scratch_scope():
        examples_df = stored(docs.select(inline(examples)))
        pattern_counts = examples_df.groupBy("votes").count().toArrow()
        sample = (
            examples_df.distinct()
            .orderBy(xxhash64("votes", "traits"))
            .limit(max_training_spans)
            .toArrow()
        )
    accuracies = estimate_accuracies(
        _to_matrix(pattern_counts["votes"], len(LABELERS)),
        pattern_counts["count"].to_numpy(),
    )
    votes = _to_matrix(sample["votes"], len(LABELERS))
    features = _to_matrix(sample["traits"], 1)
    accuracy_by_labeler = {
        labeler.__name__: float(accuracy)
        for labeler, accuracy in zip(LABELERS, accuracies, strict=True)
    }
    return PersonalDataModel(
        accuracy_by_labeler,
        SpanClassifier.fit(votes, features, accuracies, N_HASHED_FEATURES),
    )


def _examples(texts: pa.Array) -> list:
    """Return the votes and hashed features of each span that at least one labeler votes on."""

    def extract_examples(text: str) -> list[tuple]:
        mentions = (
            Mention(text, span)
            for span in sorted(
                {*find_high_confidence_spans(text), *find_candidate_spans(text)}
            )
        )
        return [
            (votes, mention.traits())
            for mention in mentions
            if any(votes := mention.votes())
        ]

    return [list(map(extract_examples, texts.to_pylist()))]


def _to_matrix(list_column: pa.ChunkedArray, width_if_empty: int) -> np.ndarray:
    return (
        np.stack(list_column.to_numpy())
        if len(list_column)
        else np.zeros((0, width_if_empty), int)
    )
