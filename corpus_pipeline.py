"""Pipeline that turns raw documents into training-ready token ids.

Each stage takes a session, the previous stage's output and the input table directory. Its result is written as Parquet
to the shared checkpoint directory and read back, so losing an executor never recomputes an earlier stage.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from flowlens.llm.bpe import Vocabulary, with_token_ids
from flowlens.llm.decontamination import drop_contaminated
from flowlens.llm.jaccard import drop_near_duplicates
from flowlens.llm.pii import fit_pii_model
from flowlens.llm.quality import fit_quality_model
from flowlens.llm.texts import ARROW_BATCH_CONF
from flowlens.llm.tokenizer_files import BYTE_BPE_FILE, resolve_tokenizer_path
from flowlens.session import default_settings, set_defaults
from flowlens.sources.tables import read_table, write_table
from flowlens.workspace import scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_batch_limit(stage: Stage) -> Stage:
    """Decorate a stage to limit the Arrow batch size, unless the session already sets a limit.

    A stage's result is evaluated lazily when the caller writes it, so the limit stays set on return. ``run`` resets it.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        set_defaults(spark, ARROW_BATCH_CONF)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_batch_limit
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels.quality``. Null and blank texts are dropped too."""
    labels = read_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    return fit_quality_model(docs, labels).keep_good(docs)


@_with_batch_limit
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_batch_limit
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute ``n_chars``."""
    return (
        fit_pii_model(docs)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("bigint"))
    )


@_with_batch_limit
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, adding ``token_ids`` and ``n_tokens``."""
    return with_token_ids(docs, Vocabulary.load(resolve_tokenizer_path(BYTE_BPE_FILE)))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's temporary data is deleted once its output is written."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(), default_settings(spark, ARROW_BATCH_CONF):
            docs = write_table(stage(spark, docs, sf_dir), checkpoint_dir, name)
    return docs
