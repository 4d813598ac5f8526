"""Compare each correlation method with a reference implementation on pairwise-complete rows."""

import numpy as np
import pandas as pd
import pytest

from flowlens.errors import SettingError
from flowlens.operators import joins
from flowlens.operators.correlation import correlation_matrix
from flowlens.operators.correlation.kendall import kendall
from flowlens.operators.correlation.pearson import pearson_by_group
from flowlens.operators.correlation.spearman import _RankingTasks, spearman
from flowlens.operators.moments import collect_moments
from flowlens.plans.profiling import correlation_kendall
from flowlens.session import default_settings
from tests.builders import NAN, make_edge_case_columns, filter_finite, make_dataframe


def linear(x, y):
    return np.corrcoef(x, y)[0, 1]


def of_ranks(x, y):
    return linear(pd.Series(x).rank(), pd.Series(y).rank())


def tau_b(x, y):
    signs_x = np.sign(x[:, None] - x)
    signs_y = np.sign(y[:, None] - y)
    return (signs_x * signs_y).sum() / np.sqrt(
        np.abs(signs_x).sum() * np.abs(signs_y).sum()
    )


def assert_coefficients(actual, columns, reference_fn, tolerance):
    assert actual
    for pair in actual:
        x, y = (
            np.asarray(columns[name], float)
            for name in (pair.feature_a, pair.feature_b)
        )
        finite_mask = np.isfinite(x) & np.isfinite(y)
        x, y = x[finite_mask], y[finite_mask]
        is_defined = len(set(x)) > 1 and len(set(y)) > 1
        assert pair.n_pairs == len(x), pair
        assert pair.correlation == (
            pytest.approx(reference_fn(x, y), abs=tolerance) if is_defined else None
        ), pair


def create_keyed_df(spark, columns):
    n_values = {name: len(filter_finite(values)) for name, values in columns.items()}
    return (
        make_dataframe(
            spark, key=np.arange(len(next(iter(columns.values())))), **columns
        ).repartition(3),
        n_values,
    )


@pytest.mark.parametrize(
    ("method", "definition", "tolerance"),
    [
        ("pearson", linear, 1e-7),
        ("spearman", of_ranks, 1e-12),
        ("kendall", tau_b, 0.02),
    ],
)
def test_correlation_matrix_matches_reference_on_edge_cases(
    spark, method, definition, tolerance
):
    columns = make_edge_case_columns()
    df, _ = create_keyed_df(spark, columns)
    actual = correlation_matrix(
        df, "key", collect_moments(df, list(columns)), method
    ).collect()
    assert len(actual) == len(columns) ** 2
    assert_coefficients(actual, columns, definition, tolerance)


def test_spearman_is_independent_of_range_partitioning(spark):
    columns = make_edge_case_columns(seed=5)
    df, n_values = create_keyed_df(spark, columns)
    assert_coefficients(
        spearman(df, "key", n_values, range_rows=25).collect(), columns, of_ranks, 1e-12
    )


def test_spearman_does_not_load_skewed_value_into_one_task(spark, monkeypatch):
    rng = np.random.default_rng(3)
    score_range = _RankingTasks.score_range
    columns = {
        "idle": rng.random(3000) * (rng.random(3000) > 0.83),
        "size": rng.random(3000),
    }

    def score_range_with_limit(self, chunks, range_data):
        if sum(chunks["n_cells"].to_pylist()) > 500:
            raise MemoryError
        return score_range(self, chunks, range_data)

    monkeypatch.setattr(_RankingTasks, "score_range", score_range_with_limit)
    df, n_values = create_keyed_df(spark, columns)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_coefficients(
            spearman(df, "key", n_values, range_rows=100).collect(),
            columns,
            of_ranks,
            1e-12,
        )


def test_kendall_is_independent_of_block_size_and_merge_depth(spark, monkeypatch):
    df, n_values = create_keyed_df(spark, make_edge_case_columns())
    expected = sorted(kendall(df, "key", n_values).collect())
    for name, value in {"BLOCK_ROWS": 30, "TABLES_PER_MERGE": 2}.items():
        monkeypatch.setitem(kendall.__globals__, name, value)
    assert sorted(kendall(df, "key", n_values).collect()) == expected


def test_kendall_recomputes_pair_when_complete_rows_fall_into_one_bin(spark):
    x = np.arange(20_000.0)
    columns = {"x": x, "y": np.where(x < 40, np.sin(x) - x / 20, NAN)}
    df, n_values = create_keyed_df(spark, columns)
    off_diagonal_df = kendall(df, "key", n_values).where("feature_a != feature_b")
    assert_coefficients(off_diagonal_df.collect(), columns, tau_b, 0.02)


def test_kendall_matches_reference_on_flows(spark, small_tables):
    flows = pd.read_parquet(f"{small_tables}/flows.parquet")
    actual = correlation_kendall(spark, small_tables).collect()
    assert len(actual) == 1600
    assert_coefficients(
        [pair for pair in actual if pair.feature_a <= pair.feature_b],
        flows,
        tau_b,
        0.02,
    )


def test_pearson_by_group_computes_skewed_groups_independently(
    spark, monkeypatch, uncoalesced
):
    monkeypatch.setattr(joins, "ROWS_PER_PART", 50)
    columns = make_edge_case_columns()
    batch_ids = np.where(np.arange(400) < 300, 0, np.arange(400) // 33)
    df = make_dataframe(spark, key=np.arange(400), batch=batch_ids, **columns)
    actual = pearson_by_group(
        df, list(columns), joins.HotKeys.of(df, ["batch"], "key")
    ).collect()
    for batch_id in set(batch_ids):
        batch_columns = {
            name: values[batch_ids == batch_id] for name, values in columns.items()
        }
        assert_coefficients(
            [pair for pair in actual if pair.batch == batch_id],
            batch_columns,
            linear,
            1e-7,
        )


def test_unknown_method_raises(spark):
    with pytest.raises(SettingError, match="cosine"):
        correlation_matrix(spark.range(2), "id", [], "cosine")
