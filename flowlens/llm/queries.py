"""Predefined corpus queries over a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, crc32, sha2

from flowlens.llm.bpe import Vocabulary, decode_token_ids, with_token_ids
from flowlens.llm.decontamination import find_leaks
from flowlens.llm.jaccard import index_documents
from flowlens.llm.language import Pieces, fit_language_model
from flowlens.llm.licenses import scan_licenses
from flowlens.llm.pii import fit_pii_model
from flowlens.llm.pii.spans import HIGH_CONFIDENCE_KINDS
from flowlens.llm.quality import MIN_QUALITY, fit_quality_model
from flowlens.llm.tokenizer_files import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    resolve_tokenizer_path,
)
from flowlens.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from flowlens.sources.tables import read_table


def flag_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest passage similarity."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        collect_set("item_id").alias("items"), F.max("similarity").alias("best")
    )
    joined_df = docs.select("doc_id").join(leaks_by_doc, "doc_id", "left")
    return joined_df.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(best, 0D) AS similarity",
        "concat_ws(',', cast(sort_array(items) AS array<string>)) AS items",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one third of the documents (``held_out``) from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = fit_language_model(
        docs.filter("NOT held_out"),
        Pieces.load(resolve_tokenizer_path(SENTENCEPIECE_FILE)),
    )
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, excluding one fifth (``held_out``) from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, _load_training_labels(spark, data_dir, "toxic"))
    return _to_predictions(model.score(docs), TOXICITY_THRESHOLD)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and near-duplicate cluster (Jaccard similarity of at least 0.8)."""
    return index_documents(read_table(spark, data_dir, "documents")).components()


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding one fifth of the documents (``held_out``) from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, _load_training_labels(spark, data_dir, "quality"))
    return _to_predictions(model.score(docs), MIN_QUALITY)


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(BYTE_BPE_FILE))
    return with_token_ids(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(decode_token_ids("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def label_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's explicitly named licenses (``base_labels``) and all detected licenses (``labels``)."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus counts and a digest of the high-confidence spans."""
    docs = read_table(spark, data_dir, "documents")
    format_spans_sql = "array_join(transform({}, span -> concat(span.kind, ':', span.start, ':', span.end)), ',')".format
    spans_df = (
        fit_pii_model(docs)
        .find(docs)
        .withColumn("base", F.filter("spans", lambda span: span.certain))
    )
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_in_fold(0, of=5))
        .select("doc_id", col(label_col).alias("label"))
    )


def _to_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
