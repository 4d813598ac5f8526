"""Language identification using unigram models of subword pieces, marginalised over all segmentations.

The vocabulary is fixed, and each language has its own probabilities for the pieces. They are fitted by
expectation-maximisation on the word counts of all training documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowlens.llm.language.lattice import Lattice, Pieces
from flowlens.llm.texts import (
    Tokens,
    iter_block_slices,
    iter_text_blocks,
    sanitise_text,
    with_computed_columns,
)
from flowlens.sources.tables import collect_bounded
from flowlens.workspace import scratch_scope, stored

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
# Longer runs of letters, as in scripts without spaces, are split into words of at most this length.
MAX_WORD_LETTERS = 64

_MAX_LATTICE_CELLS = 2_000_000
_SMOOTHING_WEIGHT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has shape ``(len(pieces), len(languages))``."""

    pieces: Pieces
    languages: list[str]
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language as ``lang_pred`` and its probability under a uniform prior as ``score``.

        Ties are broken alphabetically by language. The result is ``und`` with a score of 0 if the text is null
        or has no letters, or if the model has no languages.
        """
        return with_computed_columns(
            docs, self._identify, "lang_pred string, score double"
        )

    def _identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        tokens, words = _extract_tokens_and_words(texts)
        word_scores = np.zeros((len(words.distinct), len(self.languages)))
        cell_counts = (pc.binary_length(words.distinct).to_numpy() + 2) * len(
            self.languages
        )
        for rows in iter_block_slices(cell_counts, _MAX_LATTICE_CELLS):
            word_scores[rows] = Lattice(
                words.distinct[rows], self.pieces
            ).log_likelihoods(self.log_probabilities)
        text_scores = np.array(
            [
                tokens.total(words.total(column[words.codes])[tokens.codes])
                for column in word_scores.T
            ]
        )
        confidence = 1 / np.exp(text_scores - text_scores.max(axis=0)).sum(axis=0)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return (
            np.where(
                has_letters,
                np.take(self.languages, text_scores.argmax(axis=0)),
                UNDETERMINED,
            ),
            confidence * has_letters,
        )


def fit_language_model(
    docs: DataFrame, pieces: Pieces, iterations: int = 3
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with no language or no letters.

    Texts are read once. Each iteration then scans the distinct words and collects one sum per piece and
    language.
    """
    labelled_docs = docs.select(
        col("lang").cast("string"), sanitise_text().alias("text")
    ).filter("lang IS NOT NULL")
    block_counts = labelled_docs.mapInArrow(
        _count_words, "lang string, word string, n double"
    )
    with scratch_scope():
        word_counts = stored(
            block_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        )
        language_rows = collect_bounded(
            word_counts.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
        uniform_log_probs = np.full(
            (len(pieces), len(language_rows)), -np.log(len(pieces))
        )
        model = LanguageModel(
            pieces, sorted(row.lang for row in language_rows), uniform_log_probs
        )
        for _ in range(iterations if language_rows else 0):
            model = replace(
                model,
                log_probabilities=_compute_smoothed_log_probs(
                    _compute_expected_counts(model, word_counts)
                ),
            )
    return model


def _compute_expected_counts(
    model: LanguageModel, word_counts: DataFrame
) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(model.log_probabilities)
        for language, batch in _split_by_language(batches):
            column = model.languages.index(language)
            lattice = Lattice(batch["word"], model.pieces)
            counts[:, column] += lattice.expected_counts(
                model.log_probabilities[:, column], batch["n"].to_numpy()
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})

    sums = (
        word_counts.mapInArrow(count_partition, "cell bigint, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros_like(model.log_probabilities)
    counts.flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return counts


def _compute_smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return log probabilities smoothed across languages, so that a piece unseen in training favours no language."""
    language_probs = counts / counts.sum(axis=0)
    pooled_probs = (language_probs.mean(axis=1, keepdims=True) + 1 / len(counts)) / 2
    return np.log(
        (1 - _SMOOTHING_WEIGHT) * language_probs + _SMOOTHING_WEIGHT * pooled_probs
    )


def _extract_tokens_and_words(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the tokens of the texts and the lowercased words (runs of letters) in each distinct token."""
    tokens = Tokens(texts)
    letters = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct), r"[^\pL\pM]+", " "
    )
    is_long = pc.greater(pc.binary_length(letters), MAX_WORD_LETTERS)
    chunked = pc.replace_substring_regex(
        letters.filter(is_long), f"([^ ]{{{MAX_WORD_LETTERS}}})", r"\1 "
    )
    return tokens, Tokens(pc.replace_with_mask(letters, is_long, chunked))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(iter_text_blocks(batches)):
        tokens, words = _extract_tokens_and_words(batch["text"])
        token_counts = np.bincount(tokens.codes, minlength=len(tokens.distinct))
        counts = np.bincount(words.codes, token_counts[words.owners]).astype(float)
        word_indices = np.flatnonzero(counts)
        columns = [
            pa.repeat(language, len(word_indices)),
            words.distinct.take(word_indices),
            counts[word_indices],
        ]
        yield pa.record_batch(columns, ["lang", "word", "n"])


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))
