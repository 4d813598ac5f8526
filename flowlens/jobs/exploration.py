"""Exploratory report for a flow table, with each chart's data written to its own CSV directory."""

from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowlens.functions.sql import quoted
from flowlens.operators.columns import select_labelled_rows
from flowlens.operators.correlation import correlation_matrix
from flowlens.operators.distributions import (
    class_boxplots,
    density_curves,
    feature_bin_counts,
    histogram_rows,
)
from flowlens.operators.labels import class_counts, class_distribution
from flowlens.operators.moments import Moments, by_variance, collect_moments
from flowlens.operators.overview import (
    OVERVIEW_SCHEMA,
    Overview,
    describe_table,
    missing_value_ranking,
)
from flowlens.schema import LABEL_COLUMN, FlowLayout
from flowlens.session import run_concurrently
from flowlens.sources.captures import CAPTURE_SUFFIX, parse_with_inferred_schema
from flowlens.sources.csv_files import read_lines
from flowlens.sources.reports import write_csv
from flowlens.sources.tables import materialise_bounded, create_small_dataframe

_PROFILE_SCHEMA = (
    "column_name string, is_numeric boolean, n_missing bigint, variance double, histogram array<bigint>, "
    "class_counts map<string, bigint>, n_rows bigint, n_duplicate_rows bigint"
)


@dataclass(frozen=True)
class ExplorationSettings:
    """The number of highest-variance features shown in each chart type, and the correlation method."""

    n_correlated: int = 40
    n_histograms: int = 12
    n_boxplots: int = 6
    correlation_method: str = "pearson"


class _ExplorationResults(NamedTuple):
    overview: Overview
    missing: dict[str, int]
    class_counts: dict[str, int]
    by_variance: list[Moments]
    histograms: dict[str, list[int]]


def explore(
    flows: DataFrame,
    layout: FlowLayout,
    report_dir: str,
    settings: ExplorationSettings = ExplorationSettings(),
) -> DataFrame:
    """Write the report and return its summary metrics as ``section``, ``item`` and ``value`` columns."""
    results = _write_report(flows, layout, report_dir, settings)
    top_moments = results.by_variance[: settings.n_correlated]
    metrics = {
        "overview": results.overview._asdict(),
        "class": results.class_counts,
        "missing": results.missing,
        "variance": {
            moments.feature: moments.variance
            for moments in top_moments
            if moments.variance is not None
        },
    }
    rows = [
        (section, item, float(value))
        for section, items in metrics.items()
        for item, value in items.items()
    ]
    return create_small_dataframe(
        flows.sparkSession, rows, "section string, item string, value double"
    )


def profile_captures(
    spark: SparkSession,
    path: str,
    report_dir: str,
    label: str = LABEL_COLUMN,
    settings: ExplorationSettings = ExplorationSettings(),
) -> DataFrame:
    """Write the report directly from a CSV file or directory, and return one profile row per column.

    The label column's row has ``class_counts`` for the raw, untrimmed labels. Class charts are empty if there is
    no label column, and feature charts are skipped if there are no numeric columns.
    """
    flows, layout = parse_with_inferred_schema(
        read_lines(spark, path, CAPTURE_SUFFIX), label
    )
    results = _write_report(flows, layout, report_dir, settings)
    variances = {moments.feature: moments.variance for moments in results.by_variance}

    def count_raw_labels(name: str) -> dict[str, int]:
        return class_counts(
            flows.selectExpr(f"string({quoted(name)}) AS label").dropna()
        )

    rows = [
        (
            name,
            name in layout.features,
            results.missing.get(name, 0),
            variances.get(name),
            None if variances.get(name) is None else results.histograms.get(name),
            count_raw_labels(name) if name == layout.label else None,
            results.overview.n_rows,
            results.overview.n_duplicate_rows,
        )
        for name in flows.drop(layout.key).columns
    ]
    return create_small_dataframe(spark, rows, _PROFILE_SCHEMA)


def _write_report(
    flows: DataFrame, layout: FlowLayout, report_dir: str, settings: ExplorationSettings
) -> _ExplorationResults:
    spark = flows.sparkSession
    labelled_df = (
        flows
        if layout.label in flows.columns
        else flows.withColumn(layout.label, lit(None))
    )
    (overview, missing_counts), label_counts, ranked_moments = run_concurrently(
        spark,
        [
            lambda: describe_table(flows.drop(layout.key)),
            lambda: class_counts(select_labelled_rows(labelled_df, layout.label)),
            lambda: (
                by_variance(collect_moments(flows, layout.features))
                if layout.features
                else []
            ),
        ],
    )
    corr_moments = ranked_moments[: settings.n_correlated]
    hist_moments = ranked_moments[: settings.n_histograms]
    boxplot_cols = [
        moments.feature for moments in ranked_moments[: settings.n_boxplots]
    ]
    get_bin_counts = cache(
        lambda: materialise_bounded(
            feature_bin_counts(flows, hist_moments), len(hist_moments), "histograms"
        )
    )
    sections = {
        "overview": lambda: create_small_dataframe(spark, [overview], OVERVIEW_SCHEMA),
        "class_distribution": lambda: class_distribution(spark, label_counts),
        "missing_values": lambda: missing_value_ranking(spark, missing_counts),
    }
    feature_charts = {
        "correlations": lambda: correlation_matrix(
            flows, layout.key, corr_moments, settings.correlation_method
        ),
        "histograms": lambda: histogram_rows(get_bin_counts()).drop("low", "high"),
        "density_curves": lambda: density_curves(flows, hist_moments),
        "boxplots": lambda: class_boxplots(
            select_labelled_rows(labelled_df, layout.label, boxplot_cols), boxplot_cols
        ),
    }
    sections |= feature_charts if ranked_moments else {}

    def write_section(name: str) -> None:
        write_csv(sections[name](), report_dir, name)

    run_concurrently(spark, [partial(write_section, name) for name in sections])
    histograms = (
        dict(get_bin_counts().select("feature", "counts").collect())
        if ranked_moments
        else {}
    )
    return _ExplorationResults(
        overview, missing_counts, label_counts, ranked_moments, histograms
    )
