"""Check the documented error bounds of approximate queries against brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest

from flowlens.operators.distributions import density_curves, feature_histograms
from flowlens.operators.duplicates import estimate_duplicates
from flowlens.operators.moments import collect_moments
from flowlens.plans import evaluation, profiling
from flowlens.schema import FEATURES
from tests.builders import make_edge_case_columns, filter_finite, make_dataframe
from tests.comparison import assert_same_table, collect_sorted_rows


@pytest.fixture(scope="module")
def flows(medium_tables):
    flows_pdf = pd.read_parquet(f"{medium_tables}/flows.parquet")
    return flows_pdf.assign(label=flows_pdf.attack_type.str.strip())


def assert_rank_within(estimate, values, probability, error):
    sorted_values = np.sort(values)
    n_values = len(values)
    min_rank = math.floor((probability - error) * n_values)
    max_rank = math.ceil((probability + error) * n_values) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n_values) - 1]
    )


def assert_densities(curves_df, columns):
    for feature, curve in (
        curves_df.toPandas().sort_values("point_no").groupby("feature")
    ):
        values = filter_finite(np.asarray(columns[feature], float))
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min(), values.max(), 200)
        expected = (
            np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(axis=1)
            / bandwidth
            / math.sqrt(math.tau)
        )
        assert curve.x.tolist() == pytest.approx(grid)
        assert curve.bandwidth.tolist() == pytest.approx([bandwidth] * 200)
        assert np.abs(curve.density - expected).max() <= 0.005 * expected.max()


def test_summary_quartiles_are_within_rank_error(spark, medium_tables, flows):
    summary = profiling.approx_summary_statistics(spark, medium_tables).collect()
    assert [row.feature for row in summary] == list(FEATURES)
    for row in summary:
        values = filter_finite(flows[row.feature])
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert (row.mean, row.std) == pytest.approx((values.mean(), values.std()))
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert_rank_within(estimate, values, probability, 0.001)


def test_boxplots_are_within_rank_error_including_rare_classes(
    spark, medium_tables, flows
):
    boxes = profiling.approx_class_boxplots(spark, medium_tables).collect()
    assert len(boxes) == len(FEATURES) * flows.label.nunique()
    for box in boxes:
        values = filter_finite(flows[box.feature][flows.label == box.label])
        fence_offset = 1.5 * (box.q3 - box.q1)
        for estimate, probability in (
            (box.q1, 0.25),
            (box.median, 0.5),
            (box.q3, 0.75),
        ):
            assert_rank_within(estimate, values, probability, 0.005)
        assert box.whisker_low == values[values >= box.q1 - fence_offset].min()
        assert box.whisker_high == values[values <= box.q3 + fence_offset].max()


def test_distinct_count_estimate_is_accurate_beyond_sketch_size(spark):
    df = spark.range(1_500_000).selectExpr("'all' AS label", "id % 1000000 AS x")
    assert estimate_duplicates(
        df, ["label"], ["x"]
    ).first().n_distinct == pytest.approx(1_000_000, rel=0.02)


def test_approx_roc_auc_is_within_tolerance(spark, medium_tables):
    exact_df = evaluation.curve_areas_by_class(spark, medium_tables).drop("pr_auc")
    assert_same_table(
        evaluation.approx_roc_auc(spark, medium_tables), exact_df, tolerance=0.002
    )


def test_density_curves_match_reference_on_flows(spark, medium_tables, flows):
    curves_df = profiling.density_curves(spark, medium_tables)
    assert curves_df.count() == 12 * 200
    assert_densities(curves_df, flows)


def test_constant_and_empty_features_have_no_density_and_at_most_one_bin(spark):
    columns = make_edge_case_columns()
    df = make_dataframe(spark, **columns)
    moments = collect_moments(df, list(columns))
    curves_df = density_curves(df, moments)
    assert {row.feature for row in curves_df.collect()} == {
        "plain",
        "tail",
        "tied",
        "offset",
        "spike",
    }
    assert_densities(curves_df, columns)
    n_bins = dict(
        collect_sorted_rows(feature_histograms(df, moments).groupBy("feature").count())
    )
    assert (
        n_bins["plain"],
        n_bins["constant"],
        n_bins["single"],
        n_bins.get("empty"),
    ) == (50, 1, 1, None)
