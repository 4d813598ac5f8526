import sys

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens.errors import ArtifactError
from flowlens.llm.bpe import (
    Vocabulary,
    decode_token_ids,
    with_token_counts,
    with_token_ids,
)
from flowlens.llm.bpe.perfect_hash import PerfectHashTable
from flowlens.llm.bpe.pre_tokens import SPLIT_PATTERN, pre_tokenize
from flowlens.sources.tables import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    add_conflicting_columns,
)

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_tiktoken_encoder(vocabulary)


@given(st.sets(st.binary(max_size=4), min_size=1, max_size=300), st.binary(min_size=5))
def test_perfect_hash_is_minimal_and_collision_free(keys, unknown_key):
    table = PerfectHashTable({key: len(key) for key in keys})
    assert sorted(map(table.slot, keys)) == list(range(len(keys)))
    assert all(table.get(key) == len(key) for key in keys)
    assert table.get(unknown_key) is None


@settings(max_examples=500)
@given(
    text=st.text(st.characters(exclude_categories=["Cs"]))
    | st.text("ab 's\n\t\x1c\x85\xa01é.<|>")
)
def test_token_ids_match_tiktoken(vocabulary, expected_ids, text):
    assert vocabulary.encode(text).tolist() == expected_ids(text)


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=BYTE_VOCABULARY, special_tokens={}
    )
    assert set(pre_tokenize(regex.compile(kind), text)) == set(
        bytes(encoding.encode_ordinary(text)).decode()
    )


@pytest.mark.parametrize(
    "text", ["\u088f's", "it's \U000323b0\U000323b1'll do", "12\U00011de0'd!"]
)
def test_letters_and_digits_unknown_to_tiktoken_are_treated_as_symbols(
    vocabulary, expected_ids, text
):
    assert vocabulary.encode(text).tolist() == expected_ids(text)


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_ties_and_unreachable_tokens_match_tiktoken_for_arbitrary_ranks(tokens, text):
    vocabulary = Vocabulary(
        BYTE_VOCABULARY
        | {token.encode(): rank for rank, token in enumerate(tokens, 256)},
        "made-up",
    )
    assert vocabulary.encode(text).tolist() == build_tiktoken_encoder(vocabulary)(text)


def test_encode_decode_round_trip(spark, vocabulary, expected_ids, rng):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", prose(rng, language="xb")]
    encoded = with_token_ids(create_documents_df(spark, texts), vocabulary).withColumn(
        "bytes", decode_token_ids("token_ids", vocabulary)
    )
    for row in encoded.collect():
        assert row.token_ids == expected_ids(row.text or "")
        assert (row.n_tokens, row.bytes) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    ids_df = create_small_dataframe(
        spark,
        enumerate([[], [0], None, [0, None], [-1], [50_256]]),
        "no int, ids array<int>",
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            ids_df.select("no", decode_token_ids("ids", vocabulary))
        )
    ] == [b"", b"!", *[None] * 4]


def test_preserves_rows_and_unrelated_columns(spark, vocabulary):
    docs = add_conflicting_columns(
        create_documents_df(spark, ["a", "a", "b c"], [1, 1, None]), "N_TOKENS", "a.b"
    )
    result = with_token_counts(docs, vocabulary)
    assert collect_sorted_rows(result) == [
        (None, "b c", "extra", 2),
        (1, "a", "extra", 1),
        (1, "a", "extra", 1),
    ]
    assert with_token_ids(docs.limit(0), vocabulary).collect() == []


def test_invalid_utf8_is_read_as_replacement_characters(
    spark, vocabulary, expected_ids
):
    invalid_df = spark.sql("SELECT 1 AS doc_id, cast(x'61ff62' AS string) AS text")
    assert with_token_ids(invalid_df, vocabulary).select("token_ids").first()[
        0
    ] == expected_ids("a�b")


def test_vocabulary_requires_all_bytes_and_is_versioned_by_content():
    with pytest.raises(ArtifactError):
        Vocabulary({b"a": 0}, "made-up")
    assert (
        Vocabulary(BYTE_VOCABULARY, "v").version
        != Vocabulary(BYTE_VOCABULARY | {b"ab": 256}, "v").version
    )
