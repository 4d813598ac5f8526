from collections import Counter

import pytest
from pyspark.errors import PySparkException

from flowlens.llm.token_ledger import TokenLedger, count_tokens
from flowlens.sources.tables import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_conflicting_columns,
)

TOKEN_COUNTS_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
)


def test_incremental_totals_match_full_recount_after_each_batch(spark, folder, rng):
    ledger, expected_state = TokenLedger(spark, folder), {}
    for batch_id in range(4):
        deleted_ids = rng.sample(range(40), 8)
        keys = rng.sample(
            [(doc_id, version) for doc_id in range(30) for version in ("v1", "v2")], 25
        )
        upserts = {
            key: (
                rng.choice(["web", None]),
                rng.choice(["en", "de"]),
                rng.randrange(100),
            )
            for key in keys
        }
        expected_state = {
            key: entry
            for key, entry in expected_state.items()
            if key[0] not in deleted_ids
        } | upserts
        rows = [
            (doc_id, source, lang, version, n)
            for (doc_id, version), (source, lang, n) in upserts.items()
        ]
        assert ledger.commit(
            batch_id,
            create_small_dataframe(spark, rows, TOKEN_COUNTS_SCHEMA),
            create_documents_df(spark, [None] * 8, deleted_ids),
        )
        if batch_id == 1:
            ledger.compact()

        n_docs, n_tokens = Counter(), Counter()
        for (_, version), (source, lang, n) in expected_state.items():
            n_docs[source, lang, version] += 1
            n_tokens[source, lang, version] += n
        assert set(collect_sorted_rows(ledger.totals())) == {
            (*group, n_docs[group], n_tokens[group]) for group in n_docs
        }


def test_commit_is_idempotent_and_atomic(spark, folder):
    def make_batch(n_tokens_expr):
        return spark.range(1).selectExpr(
            "id AS doc_id", "'web' source", "'en' lang", "'v' tokenizer", n_tokens_expr
        )

    ledger = TokenLedger(spark, folder)
    ledger.commit("first", make_batch("5 AS n_tokens"))
    with pytest.raises(PySparkException):
        ledger.commit(
            "second", make_batch("if(id = 0, raise_error('stop'), 0) AS n_tokens")
        )
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "v", 1, 5)]
    assert ledger.commit("second", make_batch("7 AS n_tokens"))
    assert not TokenLedger(spark, folder).commit("first", make_batch("5 AS n_tokens"))
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "v", 1, 7)]
    ledger.commit("last", deleted=make_batch("0 AS n_tokens"))
    assert ledger.totals().isEmpty()


def test_commit_handles_duplicates_nulls_and_empty_batches(spark, folder):
    ledger = TokenLedger(spark, folder)
    assert ledger.totals().isEmpty()
    assert ledger.commit("empty")
    rows = [
        (1, "a", None, "v", 3),
        (1, "a", None, "v", 3),
        (1, "b", None, "v", 2),
        (2, "a", None, "v", None),
    ]
    counts = create_small_dataframe(
        spark,
        [*rows, (None, "a", None, "v", 9), (3, None, None, None, 1)],
        TOKEN_COUNTS_SCHEMA,
    )
    ledger.commit("odd", add_conflicting_columns(counts, "n_docs", "entry", "gone"))
    assert collect_sorted_rows(ledger.totals()) == [
        (None, None, "", 1, 1),
        ("a", None, "v", 2, 3),
    ]


def test_counts_tokens_without_truncation(spark, vocabulary):
    counts = count_tokens(
        add_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_TEXTS), "source", "lang", "tokenizer"
        ),
        vocabulary,
    )
    expected = [
        (doc_id, vocabulary.version, len(vocabulary.encode(text or "")))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted_rows(counts, "doc_id", "tokenizer", "n_tokens") == expected
