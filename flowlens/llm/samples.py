"""Sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from flowlens.errors import require_positive
from flowlens.llm.texts import sanitise_text


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` documents by id hash, returning ``text``, ``label`` and a pseudo-random ``draw``.

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1, ids with conflicting labels and
    ids with no matching document are dropped. Rows are deduplicated on text and label. Only sampled texts are shuffled.
    """
    require_positive(max_docs, "training documents")
    valid_labels = labels.select(
        "doc_id", col("label").try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled_labels = (
        consistent_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return (
        sampled_docs.select(sanitise_text().alias("text"), "label")
        .distinct()
        .withColumn("draw", xxhash64("text"))
    )
