import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowlens.errors import SettingError
from flowlens.llm.winnowing import (
    RollingHash,
    fingerprint,
    matches,
    resemblance,
    rightmost_minima,
    with_fingerprints,
)
from flowlens.sources.tables import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    add_conflicting_columns,
)


def compare_fingerprints(spark, pairs, compare_fn, **fingerprint_kwargs):
    texts = create_small_dataframe(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "no int, a string, b string",
    )
    fingerprints = texts.select(
        "no",
        *(fingerprint(column, **fingerprint_kwargs).alias(column) for column in "ab"),
    )
    return [
        result
        for _, result in collect_sorted_rows(
            fingerprints.select("no", compare_fn(fingerprints.a, fingerprints.b))
        )
    ]


@given(st.lists(st.integers(-2, 2), max_size=60), st.integers(1, 20))
def test_selects_rightmost_minimum_per_window(hashes, window_size):
    starts = range(max(len(hashes) - window_size + 1, bool(hashes)))
    windows = [range(start, min(start + window_size, len(hashes))) for start in starts]
    expected = {min(positions, key=lambda i: (hashes[i], -i)) for positions in windows}
    assert rightmost_minima(np.array(hashes), window_size).tolist() == sorted(expected)


@given(st.lists(st.integers(1, 0x110000), min_size=4, max_size=30))
def test_rolling_hash_matches_hashing_each_ngram_separately(symbols):
    hasher, symbols = RollingHash(4, 30), np.array(symbols)
    assert hasher.of(symbols).tolist() == [
        hasher.of(symbols[i : i + 4])[0] for i in range(len(symbols) - 3)
    ]


def test_passages_of_guaranteed_length_match_at_correct_offsets(spark, rng):
    passages = ["".join(rng.choices("abcdefgh🙂", k=5 + 8 - 1)) for _ in range(200)]
    pairs = [
        (
            "x" * rng.randrange(40) + passage + "x",
            "y y " * rng.randrange(20) + passage.upper(),
        )
        for passage in passages
    ]
    for (a, b), match_offsets in zip(
        pairs,
        compare_fingerprints(spark, pairs, matches, gram=5, window=8),
        strict=True,
    ):
        assert match_offsets
        assert all(
            a[left : left + 5] == b[right : right + 5].lower()
            for left, right in match_offsets
        )


def test_resemblance_approximates_fraction_of_shared_text(spark, rng):
    first, second, third = (prose(rng, 40) for _ in range(3))
    pairs = [
        (first, f" {first.upper()}\n"),
        (first + second, first + third),
        (first, second),
        (None, " "),
        ("", "a"),
    ]
    assert compare_fingerprints(spark, pairs, resemblance) == [
        1,
        pytest.approx(1 / 3, abs=0.07),
        0,
        1,
        0,
    ]


def test_edge_case_rows_are_preserved_and_fingerprinted_independently(spark):
    docs = add_conflicting_columns(
        create_documents_df(
            spark, EDGE_CASE_TEXTS * 2, [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
        ),
        "fingerprint",
        "hashes",
    )
    rows = collect_sorted_rows(with_fingerprints(docs.coalesce(1)))
    assert rows[::2] == rows[1::2]
    assert [len(row[2].hashes) for row in rows[:10:2]] == [0, 0, 0, 1, 1]
    assert max(rows[-1][2].positions) > len(EDGE_CASE_TEXTS[-1]) - 70
    assert with_fingerprints(docs.limit(0)).collect() == []


def test_sizes_must_be_positive():
    with pytest.raises(SettingError):
        fingerprint("text", gram=0)
