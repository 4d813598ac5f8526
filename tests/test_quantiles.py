import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens.errors import SettingError
from flowlens.operators import quantiles
from flowlens.operators.moments import (
    collect_moments,
    feature_moments,
    merge_moments,
    select_top_variance_features,
)
from flowlens.operators.quantiles import (
    QUARTILES,
    cut_points,
    describe_features,
    describe_groups,
)
from flowlens.operators.rank_sketch import RankSketch
from tests.builders import INF, make_edge_case_columns, filter_finite, make_dataframe
from tests.comparison import assert_same_table

_VALUES = st.integers(-30, 30).map(float)


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(_VALUES, min_size=1, max_size=60), min_size=1, max_size=4),
    _VALUES,
    st.integers(1, 6),
)
def test_merged_sketches_bound_the_value_at_every_rank(partitions, low, n_points):
    sketches = [
        RankSketch.of(np.array(part)).thinned([(low, low + 25)], n_points).packed()
        for part in partitions
    ]
    sorted_values = np.sort(np.concatenate(partitions))
    lower, upper = (
        RankSketch.merged(sketches)
        .thinned([(-INF, INF)], n_points)
        .enclose(np.arange(len(sorted_values)))
    )
    assert (lower <= sorted_values).all()
    assert (sorted_values <= upper).all()


def test_quantiles_and_moments_are_exact(spark):
    columns = make_edge_case_columns()
    probabilities = [0, 0.1, *QUARTILES, 1]
    for moments, actual in describe_features(
        make_dataframe(spark, **columns).repartition(5), list(columns), probabilities
    ):
        values = filter_finite(columns[moments.feature])
        assert (moments.n_values, moments.n_dirty) == (len(values), 400 - len(values))
        if not len(values):
            assert (actual, moments.mean) == ([None] * 6, None)
            continue
        assert actual == pytest.approx(np.quantile(values, probabilities), rel=1e-14)
        assert moments.mean == pytest.approx(values.mean())
        assert moments.std == (
            pytest.approx(values.std(ddof=1)) if len(values) > 1 else None
        )


def test_coarse_sketches_of_heterogeneous_partitions_are_refined_until_exact(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "TASKS_PER_MERGE", 2)
    values = np.sort(np.random.default_rng(0).lognormal(0, 5, 30_000))
    labels = np.where(np.arange(len(values)) % 100 == 0, "rare", "common")
    stats = describe_groups(
        make_dataframe(spark, x=values, label=labels),
        ["x"],
        "label",
        QUARTILES,
        points=16,
    )
    for label in ("rare", "common"):
        assert stats[label, "x"].quantiles == pytest.approx(
            np.quantile(values[labels == label], QUARTILES), 1e-14
        )


def test_approximate_quantiles_are_within_rank_error(spark):
    df = spark.range(0, 400_000, 1, 7).selectExpr("id AS x")
    ((_, actual),) = describe_features(df, ["x"], QUARTILES, rank_error=0.001)
    assert actual == pytest.approx([100_000, 200_000, 300_000], abs=400)


def test_empty_table_has_null_quantiles(spark):
    ((moments, actual),) = describe_features(spark.range(0), ["id"], [0.5])
    assert (moments.n_values, actual) == (0, [None])


@pytest.mark.parametrize(("probability", "rank_error"), [(1.5, None), (0.5, 0)])
def test_out_of_range_settings_raise(spark, probability, rank_error):
    with pytest.raises(SettingError):
        describe_features(spark.range(3), ["id"], [probability], rank_error)


def test_cut_points_repeat_a_frequent_value(spark):
    assert cut_points(
        make_dataframe(spark, x=[0, 0, 0, 0, 0, 1, 2, 3, 4]), ["x"], 4
    ) == {"x": [0, 0, 2]}


def test_constant_feature_has_exactly_zero_std(spark):
    df = make_dataframe(spark, **make_edge_case_columns()).repartition(3)
    for moments in (
        collect_moments(df, ["constant"])[0],
        describe_features(df, ["constant"], [0.5])[0].moments,
    ):
        assert (moments.mean, moments.std) == (0.1, 0)


def test_merged_partial_moments_match_global_moments(spark):
    columns = make_edge_case_columns()
    df = make_dataframe(spark, part=np.arange(400) % 7, **columns)
    merged_df = merge_moments(feature_moments(df, list(columns), ["part"]))
    assert_same_table(merged_df, feature_moments(df, list(columns)), tolerance=1e-6)


def test_variance_ranking_breaks_ties_by_name_and_sorts_nulls_last(spark):
    values = np.random.default_rng(0).normal(size=400)
    df = make_dataframe(
        spark,
        a=make_edge_case_columns()["single"],
        b=values * 0,
        d=values,
        c=values[::-1],
        e=values * 2,
    )
    assert [
        entry.feature for entry in select_top_variance_features(df, df.columns, 9)
    ] == ["e", "c", "d", "b", "a"]
