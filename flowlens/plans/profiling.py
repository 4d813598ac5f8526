"""Profile the flow table: shape, class balance, feature distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.jobs import exploration
from flowlens.operators import distributions, labels, overview, statistics
from flowlens.operators.columns import select_labelled_rows
from flowlens.operators.correlation import correlation_matrix, symmetrise_pairs
from flowlens.operators.correlation.pearson import pearson_of_most_variable
from flowlens.operators.moments import Moments, select_top_variance_features
from flowlens.plans.inputs import resolve_output_folder, read_flows
from flowlens.schema import LABEL_COLUMN, RECORD_KEY
from flowlens.sources.tables import read_table, create_small_dataframe

SUMMARY_RANK_ERROR = 0.001
BOXPLOT_RANK_ERROR = 0.005

_CHART_SETTINGS = exploration.ExplorationSettings()


def eda_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full exploratory data analysis report and return its key metrics."""
    return exploration.explore(
        *read_flows(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flow table's size, column counts by type, missing values and duplicate rows."""
    summary, _ = overview.describe_table(
        read_table(spark, data_dir, "flows").drop(RECORD_KEY)
    )
    return create_small_dataframe(spark, [summary], overview.OVERVIEW_SCHEMA)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per traffic class to show class imbalance."""
    labelled_df = select_labelled_rows(
        read_table(spark, data_dir, "flows"), LABEL_COLUMN
    )
    return labels.class_distribution(spark, labels.class_counts(labelled_df))


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with null or NaN values, ranked by descending missing count."""
    missing_counts = overview.count_missing(read_table(spark, data_dir, "flows"))
    return overview.missing_value_ranking(spark, missing_counts)


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each feature."""
    flows_df, layout = read_flows(spark, data_dir)
    return statistics.summary_statistics(flows_df, layout.features)


def approx_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact moments and approximate quartiles (bounded rank error) in a single pass."""
    flows_df, layout = read_flows(spark, data_dir)
    return statistics.summary_statistics(flows_df, layout.features, SUMMARY_RANK_ERROR)


def top_variance_features(
    spark: SparkSession, data_dir: str, count: int = _CHART_SETTINGS.n_correlated
) -> DataFrame:
    """Rank the top ``count`` features by variance. The charts select their features from this ranking."""
    flows_df, layout = read_flows(spark, data_dir)
    top_moments = select_top_variance_features(flows_df, layout.features, count)
    ranked = [
        (stats.feature, rank_no, stats.n_values, stats.variance)
        for rank_no, stats in enumerate(top_moments, 1)
    ]
    return create_small_dataframe(
        spark, ranked, "feature string, rank_no int, n_values bigint, variance double"
    )


def correlation_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the 40 highest-variance features."""
    flows_df, layout = read_flows(spark, data_dir)
    return symmetrise_pairs(
        pearson_of_most_variable(
            flows_df, layout.features, _CHART_SETTINGS.n_correlated
        )
    )


def correlation_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation matrix (robust to long tails) of the 40 highest-variance features."""
    return _compute_correlations(spark, data_dir, "spearman")


def correlation_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kendall's tau-b to within 0.02 for all pairs of the 40 highest-variance features."""
    return _compute_correlations(spark, data_dir, "kendall")


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms (50 equal-width bins) of the 12 highest-variance features to show skew and outliers."""
    return distributions.feature_histograms(
        *_load_top_variance_features(spark, data_dir, _CHART_SETTINGS.n_histograms)
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves for the 12 highest-variance features, to overlay on their histograms."""
    return distributions.density_curves(
        *_load_top_variance_features(spark, data_dir, _CHART_SETTINGS.n_histograms)
    )


def class_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class box plot statistics for the six highest-variance features."""
    flows_df, top_moments = _load_top_variance_features(
        spark, data_dir, _CHART_SETTINGS.n_boxplots
    )
    features = [stats.feature for stats in top_moments]
    return distributions.class_boxplots(
        select_labelled_rows(flows_df, LABEL_COLUMN, features), features
    )


def approx_class_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class box plot statistics for all features, using approximate quartiles (bounded rank error)."""
    flows_df, layout = read_flows(spark, data_dir)
    labelled_df = select_labelled_rows(flows_df, layout.label, layout.features)
    return distributions.class_boxplots(
        labelled_df, layout.features, BOXPLOT_RANK_ERROR
    ).drop("n_outliers")


def _load_top_variance_features(
    spark: SparkSession, data_dir: str, count: int
) -> tuple[DataFrame, list[Moments]]:
    flows_df, layout = read_flows(spark, data_dir)
    return flows_df, select_top_variance_features(flows_df, layout.features, count)


def _compute_correlations(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    flows_df, top_moments = _load_top_variance_features(
        spark, data_dir, _CHART_SETTINGS.n_correlated
    )
    return correlation_matrix(flows_df, RECORD_KEY, top_moments, method)
