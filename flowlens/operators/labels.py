"""Count, encode and weight traffic classes. Input rows must have a non-null, trimmed ``label``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowlens.errors import DataError
from flowlens.functions.sql import literal
from flowlens.sources.tables import collect_bounded, create_small_dataframe

MAX_CLASSES = 100_000


def class_counts(df: DataFrame) -> dict[str, int]:
    """Return the row count per label, sorted by label in code-point order to match the label encoding."""
    counts = collect_bounded(df.groupBy("label").count(), MAX_CLASSES, "classes")
    if any(label is None for label, _ in counts):
        raise DataError("Some rows have no label.")
    return dict(sorted((label, count) for label, count in counts))


def class_distribution(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Return each label's ``n_rows``, ``share`` of rows and ``rank_no`` from ``class_counts``, most frequent first."""
    total = sum(counts.values())
    labels_by_frequency = sorted(counts, key=lambda label: -counts[label])
    ranked_rows = [
        (label, counts[label], counts[label] / total, rank)
        for rank, label in enumerate(labels_by_frequency, 1)
    ]
    return create_small_dataframe(
        spark, ranked_rows, "label string, n_rows bigint, share double, rank_no int"
    )


def encode_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add ``label_code``, the label's 0-based index in ``labels``, or null for unknown labels."""
    return df.withColumn(
        "label_code",
        expr(f"int(nullif(array_position({_label_array(labels)}, label), 0)) - 1"),
    )


def decode_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add the ``label`` for each ``label_code``, or null for unknown codes."""
    return df.withColumn("label", expr(f"get({_label_array(labels)}, int(label_code))"))


def _label_array(labels: Sequence[str]) -> str:
    return f"cast({literal(list(labels))} AS array<string>)"


def balanced_weights(counts: Mapping[str, int]) -> dict[str, float]:
    """Compute class weights so that every class has equal total weight and row weights sum to the row count."""
    if len(counts) < 2:
        raise DataError(
            f"Balancing needs labelled rows of at least two classes, found {list(counts)}."
        )
    total = sum(counts.values())
    return {label: total / (len(counts) * count) for label, count in counts.items()}


def with_weights(df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add each row's class ``weight``."""
    return df.withColumn("weight", expr(f"{literal(dict(weights))}[label]"))
