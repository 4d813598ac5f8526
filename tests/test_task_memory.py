"""Tests that a task's memory usage and output size do not grow with its input row count."""

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from flowlens.operators import blocks, quantiles
from flowlens.operators.correlation.pearson import pearson
from flowlens.operators.imputation import fit_medians
from flowlens.operators.rank_sketch import RankSketch
from flowlens.operators.statistics import summary_statistics
from tests.builders import make_dataframe

FEATURES = [f"feature_{index}" for index in range(48)]
BATCH_ROWS = 10_000


@pytest.fixture
def task_of(spark, monkeypatch):
    """Return a helper that captures the first function an operator passes to `mapInArrow`."""
    df = make_dataframe(spark, **dict.fromkeys(FEATURES, [1.0, 2.0]))
    captured_funcs = []
    map_in_arrow = type(df).mapInArrow

    def spy_map_in_arrow(self, func, schema):
        captured_funcs.append(func)
        return map_in_arrow(self, func, schema)

    def capture_first_task(operator):
        operator(df, FEATURES)
        monkeypatch.setattr(
            quantiles,
            "TaskContext",
            Mock(**{"get.return_value.partitionId.return_value": 0}),
        )
        return captured_funcs[0]

    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    return capture_first_task


@pytest.fixture
def widest_merge(spark, monkeypatch):
    """Return a helper that reports the maximum sketch merge fan-in, with a target of four and 1,000-row blocks."""
    grouped_data_cls = type(spark.range(0).groupBy())
    group_sizes = []
    apply_in_arrow = grouped_data_cls.applyInArrow

    def spy_apply_in_arrow(self, func, schema):
        group_sizes.extend(row["count"] for row in self.count().collect())
        return apply_in_arrow(self, func, schema)

    monkeypatch.setattr(grouped_data_cls, "applyInArrow", spy_apply_in_arrow)
    monkeypatch.setattr(quantiles, "TASKS_PER_MERGE", 4)
    for module in (blocks, quantiles):
        monkeypatch.setattr(module, "BLOCK_ROWS", 1000, raising=False)
    return lambda: max(group_sizes)


def generate_batches(n_rows):
    rng = np.random.default_rng(0)
    for _ in range(n_rows // BATCH_ROWS):
        values = rng.random(BATCH_ROWS * len(FEATURES))
        inputs = pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(FEATURES), np.int32), values
        )
        yield pa.record_batch({"group": [""] * BATCH_ROWS, "inputs": inputs})


def measure_peak_memory_mb(task):
    tracemalloc.start()
    try:
        assert sum(batch.num_rows for batch in task(generate_batches(400_000)))
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_sketches_for_many_quantiles_are_smaller_than_input(task_of):
    task = task_of(
        lambda df, features: quantiles.describe_features(
            df, features, [n / 64 for n in range(1, 64)]
        )
    )
    assert (
        sum(batch.nbytes for batch in task(generate_batches(100_000)))
        < 100_000 * len(FEATURES) * 8 / 4
    )


@pytest.mark.parametrize("decimals", [0, 2, 12])
def test_merge_near_target_ranks_matches_full_merge_bounds(decimals):
    rng = np.random.default_rng(0)
    sizes = [0, 1, 30, *[5000] * 20]
    sketches = (
        RankSketch.of(rng.normal(rng.normal(), size=size).round(decimals))
        for size in sizes
    )
    packed_sketches = [
        sketch.thinned([(-np.inf, np.inf)], 1000, [0.5]).packed() for sketch in sketches
    ]
    full_sketch = RankSketch.merged(packed_sketches)
    for ranks in [np.array([0, sum(sizes) - 1]), *rng.integers(0, sum(sizes), (30, 3))]:
        targeted_sketch = RankSketch.merged_near(packed_sketches, ranks)
        assert np.array_equal(
            targeted_sketch.enclose(ranks), full_sketch.enclose(ranks)
        )
        assert np.array_equal(
            targeted_sketch.values[[0, -1]], full_sketch.values[[0, -1]]
        )
        assert len(targeted_sketch.values) < 2000


def test_fit_medians_peak_memory_is_bounded(task_of):
    assert measure_peak_memory_mb(task_of(fit_medians)) < 75


def test_exact_summary_peak_memory_is_bounded(task_of):
    assert measure_peak_memory_mb(task_of(summary_statistics)) < 75


def test_approximate_summary_peak_memory_is_bounded(task_of):
    assert (
        measure_peak_memory_mb(
            task_of(lambda df, features: summary_statistics(df, features, 0.001))
        )
        < 75
    )


def test_exact_summary_limits_merge_fan_in_with_many_blocks_per_task(
    spark, widest_merge
):
    (summary,) = summary_statistics(spark.range(0, 16_000, 1, 4), ["id"]).collect()
    assert (summary.n_values, summary.q1, summary.median, summary.q3) == (
        16_000,
        3999.75,
        7999.5,
        11999.25,
    )
    assert widest_merge() == 4


def test_approximate_summary_limits_merge_fan_in_and_rank_error(spark, widest_merge):
    (summary,) = summary_statistics(
        spark.range(0, 16_000, 1, 4), ["id"], 0.01
    ).collect()
    assert (summary.q1, summary.median, summary.q3) == pytest.approx(
        (4000, 8000, 12_000), abs=160
    )
    assert widest_merge() == 4


def test_fit_medians_limits_merge_fan_in_with_many_blocks_per_task(spark, widest_merge):
    df = spark.range(0, 16_000, 1, 4).selectExpr("if(id < 1000, NULL, id) AS size")
    medians, (moments,) = fit_medians(df, ["size"])
    assert (medians, moments.n_dirty) == ({"size": 8499.5}, 1000)
    assert widest_merge() == 4


@pytest.mark.parametrize("n_tasks", [1, 2])
def test_fit_medians_limits_merge_fan_in_when_blocks_per_task_exceed_limit(
    spark, widest_merge, n_tasks
):
    medians, (moments,) = fit_medians(spark.range(0, 16_000, 1, n_tasks), ["id"])
    assert (medians, moments.n_values) == ({"id": 7999.5}, 16_000)
    assert widest_merge() == 4


def test_pearson_peak_memory_is_bounded(task_of):
    assert measure_peak_memory_mb(task_of(pearson)) < 75
