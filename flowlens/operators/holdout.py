"""Convert stored class ``probabilities`` vectors into predictions and scores for evaluation curves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowlens.errors import DataError
from flowlens.functions.probabilities import (
    to_probability_map,
    confidence,
    is_valid_probability_vector,
    argmax_label,
)
from flowlens.functions.sql import literal, to_aliased_columns
from flowlens.functions.text import BENIGN_LABEL


def decode_probabilities(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add ``prediction_label``, ``confidence`` and ``class_probabilities``, all null if the vector is invalid."""
    column_exprs = {
        "prediction_label": argmax_label("probabilities", labels),
        "confidence": confidence("probabilities"),
        "class_probabilities": to_probability_map("probabilities", labels),
    }
    is_valid = is_valid_probability_vector("probabilities", len(labels))
    return df.select(
        "*",
        *to_aliased_columns(
            **{
                name: f"if({is_valid}, {expr}, NULL)"
                for name, expr in column_exprs.items()
            }
        ),
    )


def filter_evaluable_rows(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the rows with a non-null ``true_label`` and a valid probability vector."""
    return df.filter(
        f"true_label IS NOT NULL AND {is_valid_probability_vector('probabilities', len(labels))}"
    )


def attack_scores(
    df: DataFrame, labels: Sequence[str], benign_label: str = BENIGN_LABEL
) -> DataFrame:
    """Compute binary attack detection scores, treating every non-benign class as positive."""
    if benign_label not in labels:
        raise DataError(f"The classes {list(labels)} do not include '{benign_label}'.")
    return filter_evaluable_rows(df, labels).selectExpr(
        "*",
        f"1 - get(probabilities, {labels.index(benign_label)}) AS score",
        f"true_label != {literal(benign_label)} AS is_positive",
    )


def one_vs_rest_scores(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return one row per sample and class ``label``, with that class's probability as the score."""
    exploded_df = filter_evaluable_rows(df, labels).selectExpr(
        "*", "posexplode(probabilities) AS (label_code, score)"
    )
    labelled_df = exploded_df.selectExpr(
        "*", f"{literal(list(labels))}[label_code] AS label"
    )
    return labelled_df.selectExpr("*", "true_label = label AS is_positive")
