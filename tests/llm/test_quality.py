import random
from itertools import pairwise, product

import numpy as np
import pytest

from flowlens.llm.quality import fit_quality_model
from flowlens.llm.quality.crf import SequenceBatch, Field
from flowlens.llm.samples import sample_labelled_docs
from flowlens.sources.tables import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    labels,
    prose,
    add_conflicting_columns,
    words,
)

DOC_INDICES = np.array([0, 0, 0, 0, 1, 3, 3])
CHAINS = SequenceBatch(np.random.default_rng(0).normal(size=(7, 2)), DOC_INDICES)
WEIGHTS = np.random.default_rng(1).normal(size=10)


def junk(rng, n_lines=4):
    """Generate low-quality text: navigation menus, all-caps exclamations or repeated words."""
    corrupt_line = rng.choice(
        [
            " | ".join,
            lambda line: "!! ".join(line).upper(),
            lambda line: " ".join(line[:1] * len(line)),
        ]
    )
    return "\n".join(
        corrupt_line(words(rng, rng.randint(8, 25))) for _ in range(n_lines)
    )


def make_labelled_corpus(spark, rng, n_docs=120):
    true_labels = [int(i % 4 > 0) for i in range(n_docs)]
    return (
        create_documents_df(
            spark,
            [
                (prose if is_good else junk)(rng, rng.randint(1, 6))
                for is_good in true_labels
            ],
        ),
        true_labels,
    )


@pytest.fixture(scope="module")
def model(spark):
    docs, true_labels = make_labelled_corpus(spark, random.Random(1), 300)
    return fit_quality_model(docs, labels(spark, true_labels))


def test_crf_marginals_and_likelihood_match_brute_force():
    crf = Field.from_vector(WEIGHTS)
    labellings = np.array(list(product([0, 1], repeat=7)))
    agreements = sum(
        labellings[:, a] == labellings[:, b]
        for a, b in pairwise(range(7))
        if DOC_INDICES[a] == DOC_INDICES[b]
    )
    potentials = np.exp(labellings @ crf.emissions(CHAINS) + crf.coupling * agreements)
    assert crf.marginals(CHAINS) == pytest.approx(
        potentials @ labellings / potentials.sum()
    )
    assert crf.loss(CHAINS, labellings[37])[0] == pytest.approx(
        -np.log(potentials[37] / potentials.sum())
    )


def test_gradient_matches_finite_differences():
    def loss(weights):
        return Field.from_vector(weights).loss(CHAINS, np.array([1, 1, 0, 1, 0, 0, 0]))

    numerical_gradient = [
        (loss(WEIGHTS + step)[0] - loss(WEIGHTS - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(10)
    ]
    assert loss(WEIGHTS)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_fit_converges_to_minimum():
    observed = np.array([1, 1, 0, 1, 0, 0, 0])
    crf = Field.fit(CHAINS, observed, penalty=0.5)
    assert crf.loss(CHAINS, observed)[1] == pytest.approx(
        -0.5 * np.hstack(crf), abs=1e-3
    )


def test_neighbour_features_do_not_cross_sequence_boundaries():
    crf = Field(np.zeros(1), np.ones(1), np.full(1, 10.0), 0, 0, 0, 0)
    assert crf.emissions(
        SequenceBatch(np.arange(1.0, 8)[:, None], DOC_INDICES)
    ).tolist() == [20, 31, 42, 3, 0, 70, 6]


def test_classifies_unseen_documents(spark, model, rng):
    docs, true_labels = make_labelled_corpus(spark, rng)
    assert collect_sorted_rows(model.keep_good(docs), "doc_id") == [
        (doc_id,) for doc_id, is_good in enumerate(true_labels) if is_good
    ]


def test_mixed_document_score_matches_fraction_of_good_text(spark, model, rng):
    good_text = prose(rng, 10)
    bad_text = junk(rng, 20)
    scored = model.score(
        create_documents_df(spark, [f"{good_text}\n\n{bad_text}"])
    ).first()
    assert scored.score == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.06
    )
    assert set(range(12, 31)) <= set(scored.bad_lines) <= {9, *range(11, 31)}


def test_scores_edge_case_rows_and_leaves_retained_rows_unchanged(spark, model, rng):
    scores = [
        score
        for _, score in collect_sorted_rows(
            model.score(create_documents_df(spark, EDGE_CASE_TEXTS)), "doc_id", "score"
        )
    ]
    assert scores[:3] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores)
    docs = add_conflicting_columns(
        create_documents_df(spark, [prose(rng)] * 3, [1, 1, None]),
        "score",
        "row",
        "bad_lines",
    )
    assert collect_sorted_rows(model.keep_good(docs)) == collect_sorted_rows(docs)
    assert model.score(docs).columns == ["doc_id", "text", "row", "score", "bad_lines"]
    assert model.keep_good(docs.limit(0)).collect() == []


def test_fit_on_capped_sample_is_independent_of_partitioning(spark, rng):
    docs, true_labels = make_labelled_corpus(spark, rng)
    first, second = (
        fit_quality_model(df, labels(spark, true_labels), 80, 150)
        for df in (docs, docs.repartition(5))
    )
    assert np.hstack(first.field).tolist() == np.hstack(second.field).tolist()


def test_all_lines_default_to_good_without_labels(spark, rng):
    docs = create_documents_df(spark, [junk(rng), None])
    assert collect_sorted_rows(
        fit_quality_model(docs, labels(spark, [None, 1])).score(docs), "score"
    ) == [(0,), (1,)]


def test_sample_excludes_invalid_labels_and_respects_size_limit(spark):
    docs = create_documents_df(spark, ["a", "a", None, "c", "d", "e"])
    raw_labels = [
        (0, 1),
        (1, 1),
        (2, 0),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (9, 1),
        (None, 1),
    ]
    raw_labels = create_small_dataframe(spark, raw_labels, "doc_id bigint, label int")
    assert collect_sorted_rows(
        sample_labelled_docs(docs, raw_labels, 10), "text", "label"
    ) == [("", 0), ("a", 1)]
    assert sample_labelled_docs(docs, raw_labels, 1).count() == 1
