"""Summary statistics for all features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowlens.operators.quantiles import QUARTILES, describe_features
from flowlens.sources.tables import create_small_dataframe

_SUMMARY_SCHEMA = (
    "feature string, n_values bigint, mean double, std double, min_value double, "
    "q1 double, median double, q3 double, max_value double"
)


def summary_statistics(
    rows: DataFrame, features: Sequence[str], rank_error: float | None = None
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles of each feature's finite values.

    Quartiles are exact unless ``rank_error`` is set, in which case the values are scanned only once.
    """
    summary = [
        (
            moments.feature,
            moments.n_values,
            moments.mean,
            moments.std,
            moments.min_value,
            *quartiles,
            moments.max_value,
        )
        for moments, quartiles in describe_features(
            rows, features, QUARTILES, rank_error
        )
    ]
    return create_small_dataframe(rows.sparkSession, summary, _SUMMARY_SCHEMA)
