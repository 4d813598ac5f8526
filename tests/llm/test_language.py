import math
import random

import numpy as np
import pyarrow as pa
import pytest

from flowlens.llm.language import Pieces, fit_language_model
from flowlens.llm.language.lattice import Lattice
from flowlens.llm.tokenizer_files import SENTENCEPIECE_FILE, resolve_tokenizer_path
from flowlens.sources.tables import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    prose,
    add_conflicting_columns,
    words,
)

SMALL_VOCABULARY = Pieces(["ab", "aba", "ba", " a", " ab", "é", "bé"])
WORDS = ["a", "abab", "baba", "abébaz", "中"]


def enumerate_segmentations(remaining):
    if not remaining:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in enumerate_segmentations(remaining[len(piece) :])
            )


def training(spark, rows):
    return create_small_dataframe(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (language, prose(rng, language=language))
        for language in ["xa"] * 60 + ["xb", "xc"] * 10
    ]
    invalid_rows = [(None, prose(rng)), ("xd", None), ("xd", "123"), ("xa", "")]
    docs = add_conflicting_columns(training(spark, rows + invalid_rows), "word", "n")
    return fit_language_model(
        docs, Pieces.load(resolve_tokenizer_path(SENTENCEPIECE_FILE))
    )


def test_forward_algorithm_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).random((len(SMALL_VOCABULARY), 2))
    expected = [
        sum(
            probabilities[piece_ids].prod(axis=0)
            for piece_ids in enumerate_segmentations(f" {word}".encode())
        )
        for word in WORDS
    ]
    actual = Lattice(pa.array(WORDS), SMALL_VOCABULARY).log_likelihoods(
        np.log(probabilities)
    )
    assert actual == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_posterior():
    probabilities = np.random.default_rng(0).random(len(SMALL_VOCABULARY))
    expected = np.zeros(len(SMALL_VOCABULARY))
    for count, word in enumerate(WORDS, 1):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        for piece_ids in segmentations:
            np.add.at(
                expected,
                piece_ids,
                count
                * probabilities[piece_ids].prod()
                / sum(probabilities[ids].prod() for ids in segmentations),
            )
    actual = Lattice(pa.array(WORDS), SMALL_VOCABULARY).expected_counts(
        np.log(probabilities), np.arange(1, 6)
    )
    assert actual == pytest.approx(expected)


def test_more_iterations_increase_likelihood(spark):
    docs = training(spark, [("xa", " ".join(WORDS))])
    lattice = Lattice(pa.array(WORDS), SMALL_VOCABULARY)
    models = [
        fit_language_model(docs, SMALL_VOCABULARY, iterations) for iterations in (1, 3)
    ]
    first, later = (
        lattice.log_likelihoods(model.log_probabilities).sum() for model in models
    )
    assert first < later
    assert math.fsum(np.exp(models[1].log_probabilities[:, 0])) == pytest.approx(1)


def test_identifies_short_unseen_texts(spark, model, rng):
    true_labels = list(SYLLABLES) * 50
    predictions = model.identify(
        create_documents_df(
            spark, [" ".join(words(rng, 4, language)) for language in true_labels]
        )
    )
    assert model.languages == list(SYLLABLES)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in predictions.collect()]
        )
        >= 0.98
    )


def test_prediction_uses_full_text(spark, model, rng):
    text = f"{prose(rng, 1_000, 'xa')} {prose(rng, 2_500, 'xc')}"
    assert model.identify(create_documents_df(spark, [text])).first().lang_pred == "xc"


def test_texts_without_letters_are_undetermined(spark, model):
    docs = add_conflicting_columns(
        create_documents_df(
            spark, EDGE_CASE_TEXTS * 2, list(range(len(EDGE_CASE_TEXTS))) * 2
        ),
        "score",
        "lang",
    )
    predictions = collect_sorted_rows(
        model.identify(docs), "doc_id", "lang_pred", "score"
    )
    assert [row[1:] for row in predictions[:8]] == [("und", 0)] * 8
    assert all(
        language in SYLLABLES and 1 / 3 <= score <= 1
        for _, language, score in predictions[8:]
    )
    assert model.identify(docs.limit(0)).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    identical_docs = training(spark, [("xb", "abab"), ("xa", "abab")])
    for docs, expected in [
        (identical_docs, ("xa", 0.5)),
        (identical_docs.limit(0), ("und", 0)),
    ]:
        model = fit_language_model(docs, SMALL_VOCABULARY, iterations=1)
        assert collect_sorted_rows(
            model.identify(create_documents_df(spark, ["ba"])), "lang_pred", "score"
        ) == [expected]
