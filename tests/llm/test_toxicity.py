"""The abusive words and texts in these tests are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from flowlens.llm.toxicity import fit_toxicity_model
from flowlens.llm.toxicity.features import extract_features
from flowlens.llm.toxicity.lexicon import Lexicon
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    labels,
    add_conflicting_columns,
    words,
)

SLURS = ["blorg", "snarfle", "grumpix"]


def make_labelled_corpus(rng, n_docs):
    true_labels = [int(rng.random() < 0.25) for _ in range(n_docs)]
    texts = [
        words(rng, 60) + rng.choices(SLURS, k=3 * is_toxic) for is_toxic in true_labels
    ]
    return [" ".join(rng.sample(tokens, len(tokens))) for tokens in texts], true_labels


@pytest.fixture(scope="module")
def model(spark):
    texts, true_labels = make_labelled_corpus(random.Random(1), 400)
    return fit_toxicity_model(
        create_documents_df(spark, texts), labels(spark, true_labels), n_trees=5
    )


def test_extract_features_returns_expected_rates():
    lexicon = Lexicon(pa.array(["blorg", "snar-"]), np.array([1.0, 0.5]))
    features = extract_features(
        pa.array(
            [
                "YOU are an 1d10t!",
                "a b c d Snarfles, b.l.o.r.g",
                "blorg a b c d you",
                "",
            ]
        ),
        lexicon,
    )
    assert features["listed_density"].tolist() == [1 / 4, 0, 0, 0]
    assert features["stem_density"].tolist() == [0, 0.5 / 6, 0, 0]
    assert features["abuse_density"].tolist() == [1 / 4, 1.5 / 6, 1 / 6, 0]
    assert features["addressed_abuse_density"].tolist() == [1 / 4, 0, 0, 0]
    assert features["obfuscation_rate"].tolist() == [1 / 4, 1 / 6, 0, 0]
    assert (features["capital_rate"][0], features["emphasis_rate"][0]) == (
        3 / 10,
        1 / 17,
    )


def test_learns_lexicon_from_labels(model):
    assert model.lexicon.weigh(pa.array([*SLURS, "snarf-", "th"])).round(
        2
    ).tolist() == [1, 1, 1, 1, 0]


def test_classifies_unseen_documents_despite_obfuscation(spark, model, rng):
    texts, true_labels = make_labelled_corpus(rng, 200)
    obfuscated_texts = [
        text.replace("blorg", "BL0RG!").replace("snarfle", "snaaarfle")
        for text in texts
    ]
    for corpus in (texts, obfuscated_texts):
        assert [
            score >= 0.5
            for _, score in collect_sorted_rows(
                model.score(create_documents_df(spark, corpus)), "doc_id", "score"
            )
        ] == true_labels


def test_scores_are_calibrated_under_noisy_labels(spark, rng):
    texts, true_labels = make_labelled_corpus(rng, 4_000)
    noisy_labels = [
        int(rng.random() < (0.9 if is_toxic else 0.1)) for is_toxic in true_labels
    ]
    docs = create_documents_df(spark, texts)
    scored = fit_toxicity_model(docs, labels(spark, noisy_labels), n_trees=3).score(
        docs
    )
    scores = np.array(
        [score for _, score in collect_sorted_rows(scored, "doc_id", "score")]
    )
    assert [
        scores[np.array(true_labels) == label].mean() for label in (0, 1)
    ] == pytest.approx([0.1, 0.9], abs=0.05)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, "x"], [*range(len(EDGE_CASE_TEXTS)), None]
    )
    docs = add_conflicting_columns(
        docs.union(docs), "score", "features", "prediction", "probability", "row"
    )
    scored = model.score(docs)
    assert collect_sorted_rows(scored.drop("score")) == collect_sorted_rows(
        docs.drop("score")
    )
    assert all(0 <= score < 0.5 for (score,) in collect_sorted_rows(scored, "score"))
    assert model.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("given", "score"), [([], 0), ([None, None], 0), ([0, 0], 0), ([1, 1], 1)]
)
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, given, score):
    docs = create_documents_df(spark, ["a", None])
    assert (
        collect_sorted_rows(
            fit_toxicity_model(docs, labels(spark, given)).score(docs), "score"
        )
        == [(score,)] * 2
    )
