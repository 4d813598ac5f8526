"""All names, numbers and credentials in these tests are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens.llm.numerics import sigmoid
from flowlens.llm.pii import fit_pii_model
from flowlens.llm.pii.spans import find_candidate_spans, find_high_confidence_spans
from flowlens.llm.pii.weak_supervision import SpanClassifier, estimate_accuracies
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import find_well_formed_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_conflicting_columns,
)

FRAGMENTS = [
    "a",
    "_",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "\n",
    "é",
    "+",
    "(",
    "1",
    "255",
    "256",
    "1.2.3",
    "4111111111111111",
]
MASKING_CASES = {
    "Write to 🙂 jane.doe@example.org or jane [at] gmail [dot] com.": "Write to 🙂 <EMAIL> or <EMAIL>.",
    "From 10.0.0.7 4539 1488 0343 6467, client 2001:db8::8a2e:370": "From <IP> <CARD>, client <IP>",
    "Call (202) 555-0147 or +44 20 7946 0958": "Call <PHONE> or <PHONE>",
    "Dear Maria Schmidt, Dr. Okafor lives at 12 Elm Street": "Dear <NAME>, Dr. <NAME> lives at <ADDRESS>",
    "SSN 219-09-9998, born 1984-03-07": "SSN <NATIONAL_ID>, born <BIRTH_DATE>",
    "IBAN DE89 3704 0044 0532 0130 00": "IBAN <ACCOUNT>",
    'api_key = "q7Vd93kLmZ20xPw81nBt55Ra"': 'api_key = "<SECRET>"',
}
NON_PII_TEXTS = [
    "Released 2021-04-05 as commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
    "Order 4539148803436468 came to 12 Red Boxes for the John Carroll University",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        create_documents_df(spark, [*MASKING_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS])
    )


@settings(max_examples=2_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_high_confidence_spans_match_reference_patterns(text):
    assert find_high_confidence_spans(text) == find_well_formed_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1", "a:", "Ab ", "(at)", "A1", "-"]
)
def test_long_repetitive_input_avoids_quadratic_runtime(unit):
    text = unit * 150_000 + "7"
    assert all(
        span.end <= len(text)
        for span in [*find_high_confidence_spans(text), *find_candidate_spans(text)]
    )


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6, 0.5])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.6)
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_classifier_uses_features_when_all_labelers_abstain():
    votes = np.repeat([[1, 1], [-1, 0]], 200, axis=0)
    features = np.repeat([[0], [1]], 200, axis=0)
    classifier = SpanClassifier.fit(votes, features, np.array([0.9, 0.9]), n_traits=3)
    pii_score, non_pii_score, unseen_score = sigmoid(
        classifier.log_odds(np.zeros((3, 2)), np.array([[0], [1], [2]]))
    )
    assert pii_score > 0.7 > unseen_score == 0.5 > non_pii_score


def test_redacts_pii_without_false_positives(spark, model):
    masked = collect_sorted_rows(
        model.redact(create_documents_df(spark, [*MASKING_CASES, *NON_PII_TEXTS]))
    )
    assert [text for _, text in masked] == [*MASKING_CASES.values(), *NON_PII_TEXTS]


def test_spans_use_code_point_offsets_and_redaction_merges_overlaps(spark, model):
    docs = create_documents_df(spark, ["🙂 +378282246310005 root@10.0.0.1"])
    spans = [
        ("phone", 2, 18, True),
        ("card", 3, 18, True),
        ("email", 19, 32, True),
        ("ip", 24, 32, True),
    ]
    assert model.find(docs).first().spans == spans
    assert model.redact(docs).first().text == "🙂 <PHONE> <EMAIL>"


def test_edge_case_rows_are_unchanged(spark, model):
    docs = add_conflicting_columns(
        create_documents_df(
            spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)
        ),
        "spans",
        "examples",
    )
    assert collect_sorted_rows(model.redact(docs)) == collect_sorted_rows(docs)
    assert collect_sorted_rows(model.find(docs), "spans") == [([],)] * docs.count()


def test_empty_corpus_yields_uniform_labeler_accuracies(spark):
    model = fit_pii_model(create_documents_df(spark, []))
    assert set(model.accuracies.values()) == {0.85}
    assert (
        model.redact(create_documents_df(spark, ["a@b.co (202) 555-0147"])).first().text
        == "<EMAIL> <PHONE>"
    )
    assert model.find(create_documents_df(spark, [])).collect() == []
