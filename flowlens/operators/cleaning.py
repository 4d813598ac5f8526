"""Clean flow records for profiling and training.

Step order affects the result: values are imputed first, then incomplete rows and duplicates are dropped,
and labels are trimmed last. Records that differ only in the type of missing value are therefore
deduplicated, while records that differ only in whitespace around the label are both retained.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from flowlens.errors import DataError
from flowlens.functions.sql import to_aliased_columns, quoted, quote_identifiers
from flowlens.functions.text import trim_whitespace
from flowlens.operators.duplicates import (
    FINGERPRINT,
    remove_duplicates,
    with_fingerprints,
)
from flowlens.operators.imputation import (
    Medians,
    dirty_cell_count,
    impute_with_medians,
    fit_medians,
)
from flowlens.operators.labels import MAX_CLASSES
from flowlens.operators.moments import Moments
from flowlens.schema import FlowLayout
from flowlens.sources.tables import collect_bounded
from flowlens.workspace import stored


class CleaningSummary(NamedTuple):
    n_raw_rows: int
    n_dirty_cells: int
    n_incomplete_rows: int
    n_duplicate_rows: int
    n_kept_rows: int


@dataclass(frozen=True)
class CleanedFlows:
    """Cleaning result. ``rows`` contains the key, attributes, ``label`` and features. All features are finite."""

    rows: DataFrame
    medians: Medians
    class_counts: dict[str, int]
    summary: CleaningSummary


def clean_flows(
    flows: DataFrame,
    layout: FlowLayout,
    drop_duplicates: bool = True,
    write: Callable[[DataFrame], DataFrame] = stored,
) -> CleanedFlows:
    """Drop identifiers, impute null and non-finite values with exact medians, and drop incomplete and duplicate rows.

    The result is materialised once by ``write``, which must persist the rows and return the persisted DataFrame.
    """
    medians, moments = _compute_validated_medians(flows, layout)
    n_raw = moments[0].n_values + moments[0].n_dirty
    n_dirty = sum(feature.n_dirty for feature in moments)
    complete = impute_with_medians(flows.filter(_is_complete(layout)), medians)
    if drop_duplicates:
        retained = remove_duplicates(complete, layout.key, layout.measurements)
    else:
        retained = complete.withColumn("n_copies", lit(1).cast("bigint"))
    cleaned = write(
        retained.selectExpr(
            *quote_identifiers([layout.key, *layout.attributes]),
            f"{trim_whitespace(quoted(layout.label))} AS label",
            *quote_identifiers(layout.features),
            "n_copies",
        )
    )
    counts_df = cleaned.groupBy("label").agg(
        *to_aliased_columns(n_kept="count(1)", n_complete="sum(n_copies)")
    )
    class_counts = sorted(collect_bounded(counts_df, MAX_CLASSES, "classes"))
    if not class_counts:
        raise DataError(
            "Cleaning left no rows: every record lacks its label or another text column."
        )
    n_kept = sum(row.n_kept for row in class_counts)
    n_complete = sum(row.n_complete for row in class_counts)
    summary = CleaningSummary(
        n_raw, n_dirty, n_raw - n_complete, n_complete - n_kept, n_kept
    )
    return CleanedFlows(
        cleaned.drop("n_copies"),
        medians,
        {row.label: row.n_kept for row in class_counts},
        summary,
    )


def get_retained_records(flows: DataFrame, layout: FlowLayout) -> DataFrame:
    """Return the key and ``label`` of the records ``clean_flows`` retains, without shuffling feature columns."""
    medians, _ = _compute_validated_medians(flows, layout)
    complete = flows.filter(_is_complete(layout)).withColumn(
        "_label", expr(trim_whitespace(quoted(layout.label)))
    )
    hashed = with_fingerprints(
        impute_with_medians(complete, medians),
        layout.measurements,
        [layout.key, "_label"],
    )
    deduplicated = hashed.groupBy("_label", *FINGERPRINT).agg(
        F.min(quoted(layout.key)).alias(layout.key)
    )
    return deduplicated.selectExpr(quoted(layout.key), "_label AS label")


def count_cleaning_outcomes(flows: DataFrame, layout: FlowLayout) -> DataFrame:
    """Count the imputed, incomplete, duplicate and retained records for each label."""
    medians, _ = fit_medians(flows, layout.features)
    flagged = flows.selectExpr(
        "*",
        f"{trim_whitespace(quoted(layout.label))} AS _label",
        f"{dirty_cell_count(layout.features)} > 0 AS _repaired",
        f"{_is_complete(layout)} AS _complete",
    )
    imputed = impute_with_medians(flagged, medians)
    fingerprint_counts = (
        with_fingerprints(
            imputed, layout.measurements, keep=["_label", "_repaired", "_complete"]
        )
        .groupBy("_label", "_complete", *FINGERPRINT)
        .agg(*to_aliased_columns(copies="count(1)", repaired="count_if(_repaired)"))
    )
    return fingerprint_counts.groupBy(*to_aliased_columns(label="_label")).agg(
        *to_aliased_columns(
            n_raw="sum(copies)",
            n_repaired="sum(repaired)",
            n_incomplete="sum(if(_complete, 0, copies))",
            n_duplicate="sum(if(_complete, copies - 1, 0))",
            n_kept="count_if(_complete)",
        )
    )


def _compute_validated_medians(
    flows: DataFrame, layout: FlowLayout
) -> tuple[Medians, list[Moments]]:
    medians, moments = fit_medians(flows, layout.features)
    if not any(feature.n_values or feature.n_dirty for feature in moments):
        raise DataError("There are no rows in the flow table.")
    if features_without_median := [
        name for name, median in medians.items() if median is None
    ]:
        raise DataError(
            f"Features without any finite value cannot be filled: {features_without_median}"
        )
    return medians, moments


def _is_complete(layout: FlowLayout) -> str:
    return " AND ".join(
        f"{name} IS NOT NULL"
        for name in quote_identifiers([*layout.attributes, layout.label])
    )
