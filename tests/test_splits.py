import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens.errors import DataError, SettingError
from flowlens.operators import splits
from tests.builders import make_dataframe
from tests.comparison import collect_sorted_rows


@pytest.fixture
def rows(spark):
    label_expr = (
        "CASE WHEN id < 3 THEN 'rare' WHEN id % 7 = 0 THEN 'DoS' ELSE 'BENIGN' END"
    )
    return spark.range(10_003).selectExpr("id", f"{label_expr} AS label")


def assert_stratified(records, holdout_split, holdout_denominator):
    class_counts = Counter(r.label for r in records)
    holdout_counts = Counter(r.label for r in records if r.split == holdout_split)
    assert holdout_counts.total() == math.ceil(len(records) / holdout_denominator)
    assert all(
        abs(holdout_counts[label] - count * holdout_counts.total() / len(records)) < 1
        for label, count in class_counts.items()
    )


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.text(max_size=2), st.integers(2, 60), min_size=1),
    st.sampled_from([0.1, 0.2, 0.35, 0.9]),
)
def test_class_quotas_sum_to_holdout_size_and_are_proportional(counts, fraction):
    quotas = splits.class_quotas(counts, fraction)
    total = sum(counts.values())
    holdout_size = math.ceil(Fraction(str(fraction)) * total)
    assert sum(quotas.values()) == holdout_size
    assert all(
        abs(quotas[label] - Fraction(count * holdout_size, total)) < 1
        for label, count in counts.items()
    )


@pytest.mark.parametrize(
    ("n_rows", "fraction", "size"),
    [(2_520_590, 0.2, 504_118), (2_016_472, 0.1, 201_648)],
)
def test_class_quotas_round_up_without_floating_point_error(n_rows, fraction, size):
    assert splits.class_quotas({"all": n_rows}, fraction) == {"all": size}


def test_stratified_split_depends_on_seed_but_not_row_order(rows):
    split_df = splits.stratified_split(rows, "id")
    assert_stratified(split_df.collect(), "test", 5)
    assert collect_sorted_rows(
        splits.stratified_split(rows.repartition(3), "id")
    ) == collect_sorted_rows(split_df)
    assert collect_sorted_rows(
        splits.stratified_split(rows, "id", seed=1)
    ) != collect_sorted_rows(split_df)


def test_stratified_split_finds_threshold_outside_expected_range(rows, monkeypatch):
    expected = collect_sorted_rows(splits.stratified_split(rows, "id"))
    monkeypatch.setattr(splits, "MARGIN", 0.05)
    assert collect_sorted_rows(splits.stratified_split(rows, "id")) == expected


def test_random_split_has_exact_size_and_samples_keys_uniformly(rows):
    holdout_ids = [
        row.id
        for row in splits.random_split(rows, "id").collect()
        if row.split == "test"
    ]
    assert len(holdout_ids) == 2001
    assert sum(key < 5000 for key in holdout_ids) == pytest.approx(1000, abs=80)


def test_stratified_folds_balance_classes_across_folds_and_steps(rows):
    assignments = splits.stratified_folds(rows, "id", 5, 4).collect()
    fold_counts = Counter(row.fold for row in assignments)
    assert sorted(fold_counts) == [0, 1, 2, 3, 4]
    assert max(fold_counts.values()) - min(fold_counts.values()) <= 1
    assert len({row.fold for row in assignments if row.label == "rare"}) == 3
    step_counts = Counter(
        (row.fold, row.step) for row in assignments if row.label == "DoS"
    )
    assert (
        len(step_counts),
        max(step_counts.values()) - min(step_counts.values()),
    ) == (20, 1)


def test_three_way_split_matches_sequential_stratified_splits(rows):
    train_df = splits.stratified_split(rows, "id").filter("split = 'train'")
    expected_df = splits.stratified_split(train_df, "id", 0.1, held_out="validation")
    assert collect_sorted_rows(
        splits.train_validation_test_split(rows, "id").filter("split != 'test'")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("split", [splits.stratified_split, splits.random_split])
@pytest.mark.parametrize("fraction", [0, 1, -0.1, math.nan])
def test_fraction_must_be_strictly_between_0_and_1(rows, split, fraction):
    with pytest.raises(SettingError):
        split(rows, "id", fraction)


def test_error_names_class_too_small_to_split(spark):
    with pytest.raises(DataError, match="Botnet"):
        splits.stratified_split(
            make_dataframe(spark, id=[1, 2, 3], label=["DoS", "DoS", "Botnet"]), "id"
        )
    with pytest.raises(DataError, match="Botnet"):
        splits.train_validation_test_split(
            make_dataframe(spark, id=[1, 2], label=["Botnet"] * 2), "id"
        )
