"""Pipeline tests on a synthetic corpus that contains data for each stage to remove."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flowlens.llm.bpe import decode_token_ids
from flowlens.llm.texts import BLOCK_BYTES, ARROW_BATCH_CONF
from flowlens.sources.tables import read_table
from tests.llm.corpus import create_documents_df, prose, words

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
        "score": pa.string(),
    }
)
(BATCH_LIMIT,) = ARROW_BATCH_CONF


@pytest.fixture(autouse=True)
def restored_batch_limit(spark):
    yield
    spark.conf.unset(BATCH_LIMIT)


@pytest.fixture
def write_tables(tmp_path):
    def write(docs, quality_by_id, benchmark_text):
        rows = [
            {"doc_id": doc_id, "text": text, "score": "extra"} for doc_id, text in docs
        ]
        labels = pa.table(
            {"doc_id": list(quality_by_id), "quality": list(quality_by_id.values())}
        )
        pq.write_table(
            pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
        )
        pq.write_table(labels, tmp_path / "labels.parquet")
        pq.write_table(
            pa.table({"item_id": [1], "text": [benchmark_text]}),
            tmp_path / "benchmark.parquet",
        )

    return write


def test_applies_all_stages_and_keeps_clean_documents(
    spark, rng, folder, write_tables, vocabulary
):
    benchmark_text = prose(rng, 2)
    clean_docs = {doc_id: prose(rng, 8) for doc_id in range(40)}
    low_quality_docs = {
        doc_id: " | ".join(words(rng, 50)) for doc_id in range(100, 120)
    }
    dirty_docs = [
        (1, clean_docs[1]),
        (200, clean_docs[2]),
        (201, f"{clean_docs[3]} Ha."),
        (202, f"{prose(rng)}\n{benchmark_text}"),
        (203, None),
        (204, f"{(base_text := prose(rng, 8))} Or ann@example.org."),
    ]
    write_tables(
        [*clean_docs.items(), *low_quality_docs.items(), *dirty_docs],
        dict.fromkeys(clean_docs, 1) | dict.fromkeys(low_quality_docs, 0),
        benchmark_text,
    )
    result = corpus_pipeline.run(spark, folder)
    assert spark.conf.get(BATCH_LIMIT, None) is None
    assert result.columns == [*DOCUMENTS_SCHEMA.names, "token_ids", "n_tokens"]
    rows = sorted(
        result.withColumn("bytes", decode_token_ids("token_ids", vocabulary)).collect()
    )
    assert [(row.doc_id, row.text) for row in rows] == [
        *clean_docs.items(),
        (204, f"{base_text} Or <EMAIL>."),
    ]
    assert all(
        (row.bytes.decode(), row.n_chars, row.score)
        == (row.text, len(row.text), "extra")
        for row in rows
    )


def test_stages_preserve_schema_of_empty_corpus(spark, rng, folder, write_tables):
    write_tables([], {1: 1}, prose(rng))
    docs = read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert (result.dtypes, result.collect()) == (docs.dtypes, [])


def test_arrow_batch_limit_applies_when_single_stage_result_is_evaluated(spark, folder):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    docs = spark.range(0, 4000, 1, 1).selectExpr(
        "id AS doc_id", "concat(id, repeat(' word', 1000)) AS text"
    )
    encoded = corpus_pipeline.encode(spark, docs, folder)
    assert (
        max(
            size
            for (size,) in encoded.select("text")
            .mapInArrow(get_batch_sizes, "bytes long")
            .collect()
        )
        < 2 * BLOCK_BYTES
    )


def test_stage_does_not_override_session_batch_limit(spark, folder):
    spark.conf.set(BATCH_LIMIT, "1000")
    corpus_pipeline.encode(spark, create_documents_df(spark, ["a"]), folder)
    assert spark.conf.get(BATCH_LIMIT) == "1000"
