"""Test the built-in corpus queries against the sample tables."""

import hashlib
import zlib

import pandas as pd
import pytest

from flowlens.llm import queries, queries_sql
from flowlens.llm.licenses.templates import PHRASES
from tests.comparison import assert_same_table, run_duckdb_query
from tests.llm.brute_force import license_words, find_well_formed_spans


def run_query_with_inputs(query, spark, data_dir):
    """Run a query, assert it returns one row per document, and join the result to the documents and labels."""
    docs, labels = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    result = query(spark, data_dir).toArrow().to_pandas()
    assert sorted(result.doc_id) == sorted(docs.doc_id)
    return result.merge(docs, on="doc_id").merge(labels, on="doc_id", how="left")


def compute_hash_buckets(ids, n_buckets):
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_buckets)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_flags_only_documents_containing_benchmark_items(spark, medium_tables):
    result = run_query_with_inputs(queries.flag_contamination, spark, medium_tables)
    benchmark = pd.read_parquet(f"{medium_tables}/benchmark.parquet")
    assert result.contaminated.any()
    assert result.contaminated.tolist() == [
        any(item in text for item in benchmark.text) for text in result.text
    ]


def test_identifies_languages_of_held_out_documents(spark, medium_tables):
    result = run_query_with_inputs(queries.identify_languages, spark, medium_tables)
    assert result.held_out.equals(compute_hash_buckets(result.doc_id, 3) == 1)
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.99


@pytest.mark.parametrize(
    ("query", "label", "threshold", "accuracy"),
    [
        (queries.score_toxicity, "toxic", 0.5, 0.93),
        (queries.score_quality, "quality", 0.3, 0.97),
    ],
)
def test_predicts_held_out_labels(
    spark, medium_tables, query, label, threshold, accuracy
):
    result = run_query_with_inputs(query, spark, medium_tables)
    assert result.held_out.equals(compute_hash_buckets(result.doc_id, 5) == 0)
    assert result.predicted.tolist() == (result.score >= threshold).tolist()
    assert (result.predicted == result[label])[
        result.held_out & result[label].notna()
    ].mean() >= accuracy


def test_near_duplicates_match_reference_sql(spark, small_tables):
    expected = run_duckdb_query(small_tables, queries_sql.SHINGLE_COMPONENTS)
    assert_same_table(queries.group_near_duplicates(spark, small_tables), expected)


def test_digests_match_token_ids_and_original_text(spark, small_tables, vocabulary):
    for row in run_query_with_inputs(
        queries.encode_and_decode, spark, small_tables
    ).itertuples():
        token_ids = vocabulary.encode(row.text)
        assert (row.n_tokens, row.ids_sha256) == (
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
        )
        assert row.decoded_sha256 == sha256(row.text)


def test_counts_and_reports_explicit_license_mentions(spark, medium_tables):
    result = run_query_with_inputs(queries.label_licenses, spark, medium_tables).fillna(
        -1
    )
    for row in result.itertuples():
        tokens = license_words(row.text)
        ngrams = (
            (offset, " ".join(tokens[offset : offset + n]))
            for n in (2, 3)
            for offset in range(len(tokens) - n + 1)
        )
        mentions = {
            offset: PHRASES[ngram] for offset, ngram in ngrams if ngram in PHRASES
        }
        assert (row.n_words, row.n_base) == (len(tokens), len(mentions))
        assert (row.first_word, row.last_word) == (
            min(mentions, default=-1),
            max(mentions, default=-1),
        )
        assert row.base_labels == ",".join(sorted(set(mentions.values())))
        assert set(mentions.values()) <= set(row.labels.split(","))
    assert (result.labels != result.base_labels).any()


def test_counts_and_reports_high_confidence_pii(spark, medium_tables):
    result = run_query_with_inputs(queries.locate_personal_data, spark, medium_tables)
    for row in result.itertuples():
        spans = find_well_formed_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kinds = [kind for kind, *_ in spans]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            *map(kinds.count, ["email", "ip", "card", "phone"])
        ]
        assert row.base_sha256 == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert result.spans.str.contains("secret").equals(
        result.text.str.contains('"[0-9a-fA-F]{40}"')
    )
