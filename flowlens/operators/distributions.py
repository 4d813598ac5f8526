"""Compute the data for histograms, density curves and box plots."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from flowlens.errors import SettingError, require_positive
from flowlens.functions.numbers import bin_index
from flowlens.functions.sql import to_aliased_columns
from flowlens.operators.blocks import summarise_columns
from flowlens.operators.columns import unpivot_finite_features
from flowlens.operators.joins import join_lookup
from flowlens.operators.moments import Moments
from flowlens.operators.quantiles import QUARTILES, describe_groups
from flowlens.sources.tables import create_small_dataframe
from flowlens.workspace import checkpoint_dataframe

# Beyond nine bandwidths, the kernel's contribution is negligible even when summed over a trillion values.
_KERNEL_CUTOFF = 9
# Values in the same cluster are replaced by their mean, which changes the density by less than 0.3%.
_CLUSTERS_PER_BANDWIDTH = 64


def bin_counts(
    df: DataFrame, keys: Sequence[str], bins: int, spread_by: str
) -> DataFrame:
    """Return each group's finite ``value`` range (``low``, ``high``) and equal-width bin ``counts``."""
    ranges_df = df.groupBy(*keys).agg(
        *to_aliased_columns(low="min(value)", high="max(value)")
    )
    return _count_in_ranges(
        join_lookup(df, checkpoint_dataframe(ranges_df), keys, spread_by), keys, bins
    )


def _count_in_ranges(df: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    require_positive(bins, "bins")
    group_columns = [*keys, "low", "high"]
    non_empty_bins_df = df.groupBy(
        *group_columns,
        *to_aliased_columns(bin_no=bin_index("value", "low", "high", bins)),
    ).count()
    per_group_df = non_empty_bins_df.groupBy(*group_columns).agg(
        *to_aliased_columns(filled="map_from_entries(collect_list((bin_no, count)))")
    )
    return per_group_df.selectExpr(
        *group_columns,
        f"transform(sequence(0, {bins - 1}), i -> coalesce(filled[i], 0)) AS counts",
    )


def histogram_rows(counts_df: DataFrame) -> DataFrame:
    """Explode ``bin_counts`` output into one row per bin, with bin edges. A constant group has only bin 0."""
    group_columns = [name for name in counts_df.columns if name != "counts"]
    bins_df = counts_df.selectExpr(
        *group_columns,
        "size(counts) AS bins",
        "posexplode(counts) AS (bin_no, n_values)",
    )
    return bins_df.filter("bin_no = 0 OR low < high").selectExpr(
        *group_columns,
        "bin_no",
        "low + (high - low) * bin_no / bins AS bin_low",
        "low + (high - low) * (bin_no + 1) / bins AS bin_high",
        "n_values",
    )


def feature_bin_counts(
    df: DataFrame, features: Sequence[Moments], bins: int = 50
) -> DataFrame:
    """Compute ``bin_counts`` in a single pass, using precomputed feature ranges."""
    min_values = [m.min_value for m in features]
    max_values = [m.max_value for m in features]
    return _count_in_ranges(
        unpivot_finite_features(
            df, [m.feature for m in features], low=min_values, high=max_values
        ),
        ["feature"],
        bins,
    )


def feature_histograms(
    df: DataFrame, features: Sequence[Moments], bins: int = 50
) -> DataFrame:
    """Return ``feature_bin_counts`` as one row per bin."""
    return histogram_rows(feature_bin_counts(df, features, bins)).drop("low", "high")


def density_curves(
    df: DataFrame, features: Sequence[Moments], n_points: int = 200
) -> DataFrame:
    """Estimate Gaussian kernel densities with Scott's bandwidth on a uniform grid over each feature's range.

    Nearby values are pre-aggregated before the shuffle and each cluster is evaluated only at nearby grid points,
    so the cost beyond one scan is almost independent of the row count. Constant features are omitted.
    """
    if n_points < 2:
        raise SettingError(f"A curve needs at least two points, got {n_points}.")
    last_index = n_points - 1
    bandwidths = [m.std * m.n_values**-0.2 if m.std else None for m in features]
    kernel_params_df = create_small_dataframe(
        df.sparkSession,
        [
            (m.feature, m.n_values, m.min_value, m.max_value, bandwidth)
            for m, bandwidth in zip(features, bandwidths, strict=True)
        ],
        "feature string, n_values bigint, low double, high double, bandwidth double",
    ).dropna()
    clusters_df = (
        unpivot_finite_features(
            df,
            [m.feature for m in features],
            low=[m.min_value for m in features],
            bandwidth=bandwidths,
        )
        .groupBy(
            "feature",
            *to_aliased_columns(
                cluster=f"floor((value - low) / bandwidth * {_CLUSTERS_PER_BANDWIDTH})"
            ),
        )
        .agg(*to_aliased_columns(n="count(1)", offset="avg(value - low)"))
        .join(broadcast(kernel_params_df), "feature")
        .drop("cluster")
    )
    first_point = f"greatest(0, floor((offset - {_KERNEL_CUTOFF} * bandwidth) / (high - low) * {last_index}))"
    last_point = f"least({last_index}, ceil((offset + {_KERNEL_CUTOFF} * bandwidth) / (high - low) * {last_index}))"
    cluster_points_df = clusters_df.selectExpr(
        "*", f"explode(sequence(int({first_point}), int({last_point}))) AS point_no"
    )
    grid_df = kernel_params_df.selectExpr(
        "*",
        "0L AS n",
        "0D AS offset",
        f"explode(sequence(0, {last_index})) AS point_no",
    )

    grid_offset = f"(high - low) * point_no / {last_index}"
    kernel_expr = f"exp(-0.5D * pow(({grid_offset} - offset) / bandwidth, 2)) / (bandwidth * {math.sqrt(math.tau)}D)"
    return (
        cluster_points_df.unionByName(grid_df)
        .groupBy(
            "feature",
            "point_no",
            *to_aliased_columns(x=f"low + {grid_offset}"),
            "bandwidth",
        )
        .agg(*to_aliased_columns(density=f"sum(n / n_values * {kernel_expr})"))
    )


def class_boxplots(
    df: DataFrame, features: Sequence[str], rank_error: float | None = None
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of each feature's finite values per ``label``.

    Whiskers extend to the most extreme values within 1.5 interquartile ranges of the box. Quartiles are exact
    unless ``rank_error`` is set; whiskers are always exact for the quartiles returned.
    """
    group_stats = describe_groups(df, features, "label", QUARTILES, rank_error)
    quartiles_by_group = {
        key: quartiles
        for key, (moments, quartiles) in group_stats.items()
        if moments.n_values
    }

    def compute_block_stats(
        label: str, feature: str, values: np.ndarray
    ) -> dict | None:
        if (label, feature) not in quartiles_by_group:
            return None
        q1, median, q3 = quartiles_by_group[label, feature]
        finite_values = values[np.isfinite(values)]
        inliers = finite_values[
            (finite_values >= q1 - 1.5 * (q3 - q1))
            & (finite_values <= q3 + 1.5 * (q3 - q1))
        ]
        whiskers = {"low": inliers.min(), "high": inliers.max()} if len(inliers) else {}
        return {
            "q1": q1,
            "median": median,
            "q3": q3,
            "n_values": len(finite_values),
            "n_inside": len(inliers),
            **whiskers,
        }

    schema = "q1 double, median double, q3 double, n_values bigint, n_inside bigint, low double, high double"
    block_stats_df = summarise_columns(
        df, features, "label", compute_block_stats, schema
    ).withColumnRenamed("group", "label")
    return block_stats_df.groupBy("feature", "label").agg(
        *to_aliased_columns(
            n_values="sum(n_values)",
            q1="first(q1)",
            median="first(median)",
            q3="first(q3)",
            whisker_low="min(low)",
            whisker_high="max(high)",
            n_outliers="sum(n_values - n_inside)",
        )
    )
