import re

import pytest

from flowlens.llm.licenses import find_license_blocks, scan_licenses
from flowlens.llm.licenses.templates import TEMPLATES
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import license_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    prose,
    runs_python,
    add_conflicting_columns,
)


def enumerate_blocks(text, stride):
    for sentence_no, sentence in enumerate(
        re.split(r"[.!?]\s", text) if stride <= 16 else [text]
    ):
        tokens = license_words(sentence)
        for start in range(0, max(1, len(tokens) - stride), stride):
            yield sentence_no, start, set(tokens[start : start + 2 * stride])


@pytest.mark.parametrize("percent", [60, 90])
def test_find_license_blocks_matches_brute_force(spark, rng, percent):
    def sample_zipf_words(count):
        return rng.choices(
            [f"w{rank}" for rank in range(60)],
            [1 / (rank + 1) for rank in range(60)],
            k=count,
        )

    templates = [sample_zipf_words(size) for size in (1, 3, 7, 16, 17, 40)]
    passages = [
        apply_random_edits(rng, rng.choice(templates[2:]), rng.randint(0, 4))
        for _ in range(60)
    ]
    texts = [
        ". ".join(
            " ".join(tokens)
            for tokens in (
                sample_zipf_words(30),
                sample_zipf_words(rng.randrange(70)) + passage,
            )
        )
        for passage in passages
    ]
    expected = [
        (
            doc_id,
            template_no,
            sentence_no,
            start,
            len(block & set(template)) / len(set(template)),
        )
        for doc_id, text in enumerate(texts)
        for template_no, template in enumerate(templates)
        for sentence_no, start, block in enumerate_blocks(
            text, 1 << (len(template) - 1).bit_length()
        )
        if 100 * len(block & set(template)) >= percent * len(set(template))
    ]
    actual = find_license_blocks(
        create_documents_df(spark, texts),
        {"any": [" ".join(tokens) for tokens in templates]},
        percent / 100,
    )
    assert (
        collect_sorted_rows(
            actual, "doc_id", "template_no", "sentence_no", "start", "containment"
        )
        == expected
    )
    assert {row[1] for row in expected} == set(range(len(templates)))


def test_labels_reworded_and_line_wrapped_notices(spark, rng):
    reworded = (
        TEMPLATES["mit"][-1].replace("obtaining", "who gets").replace("\n", "\n * ")
    )
    cases = {
        reworded: ["mit"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "See the GNU Lesser\nGeneral Public License. All rights reserved.": [
            "all-rights-reserved",
            "gpl",
            "lgpl",
        ],
        "He was released under the terms of his license. Mit uns.": [],
    }
    result = scan_licenses(
        create_documents_df(spark, [f"{prose(rng, 300)}\n{notice}" for notice in cases])
    )
    rows = collect_sorted_rows(result, "doc_id", "labels", "score")
    assert [labels for _, labels, _ in rows] == list(cases.values())
    assert 0.9 <= rows[0][2] < 1 and [score for *_, score in rows[1:]] == [1, 1, 0]
    assert not runs_python(result)


def test_reports_mention_offsets_and_case_folds_ascii_only(spark):
    texts = [
        "é MIT-License, mit\nlicense apache license",
        "mit licenses émit license MİT license general public",
    ]
    rows = collect_sorted_rows(
        scan_licenses(create_documents_df(spark, texts), templates={}),
        "doc_id",
        "n_words",
        "mentions",
        "labels",
    )
    assert rows == [
        (0, 7, [(1, "mit"), (3, "mit"), (5, "apache")], ["apache", "mit"]),
        (1, 8, [], []),
    ]


def test_returns_one_result_per_input_row(spark):
    texts = [*EDGE_CASE_TEXTS, *["All rights reserved"] * 3, "no notice"]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts, [*range(9), None, 9, 9, 9]),
        "words",
        "labels",
        "row_key",
        "stride",
    )
    expected = [
        (len(license_words(text)), ["all-rights-reserved"] * (text == texts[9]))
        for text in texts
    ]
    assert collect_sorted_rows(scan_licenses(docs), "n_words", "labels") == sorted(
        expected
    )
    assert scan_licenses(docs.limit(0)).collect() == []
