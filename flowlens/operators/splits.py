"""Pseudo-random splits of exact size.

Rows are assigned by a seeded hash of their unique key, so splits are independent of partitioning and row order,
and stable across task retries. The held-out rows of a class are those with the lowest hashes. Only the cutoff
hash is computed: input rows are neither sorted nor shuffled, regardless of class skew.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowlens.errors import DataError, SettingError
from flowlens.functions.sql import literal, to_aliased_columns, over, quoted
from flowlens.operators.labels import class_counts

SEED = 42
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.1

# A cutoff lies within MARGIN * sqrt(class size) of its expected rank, except with probability 1e-7.
MARGIN = 3.0


def validate_fraction(fraction: float) -> Fraction:
    """Validate the fraction and return its exact decimal value, so that 0.1 of 30 rows is exactly 3."""
    if not 0 < fraction < 1:
        raise SettingError(
            f"The held-out fraction must lie strictly between 0 and 1, got {fraction}."
        )
    return Fraction(str(fraction))


def class_quotas(counts: Mapping[str, int], fraction: float) -> dict[str, int]:
    """Allocate ``ceil(fraction * rows)`` held-out rows across classes using the largest-remainder method."""
    exact_fraction = validate_fraction(fraction)
    if too_small := [label for label, count in counts.items() if count < 2]:
        raise DataError(
            f"Classes with fewer than two rows cannot be stratified: {too_small}"
        )
    total = sum(counts.values())
    n_held_out = math.ceil(exact_fraction * total)
    quotas = {label: count * n_held_out // total for label, count in counts.items()}
    underallocated = [
        label
        for label, count in counts.items()
        if quotas[label] < exact_fraction * count
    ]
    underallocated.sort(
        key=lambda label: (-(counts[label] * n_held_out % total), label)
    )
    for label in underallocated[: n_held_out - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    rows: DataFrame,
    key: str,
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
    held_out: str = "test",
    counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add a ``split`` column set to ``held_out`` for exactly ``ceil(fraction * rows)`` rows, stratified by ``label``.

    The remaining rows get 'train'. Pass precomputed ``class_counts`` as ``counts`` to save a scan.
    """
    counts = counts or class_counts(rows)
    is_held_out = _is_sampled_sql(
        rows, _draw(key, seed, held_out), counts, class_quotas(counts, fraction)
    )
    return rows.withColumn(
        "split", expr(f"if({is_held_out}, {literal(held_out)}, 'train')")
    )


def stratified_sample(
    rows: DataFrame, key: str, counts: Mapping[str, int], size: int, seed: int = SEED
) -> tuple[DataFrame, dict[str, int]]:
    """Return a sample of exactly ``size`` rows and its class counts.

    Each ``label`` gets one row and the rest are allocated proportionally. The input must exceed ``size`` rows.
    """
    if size < len(counts):
        raise SettingError(
            f"A sample of {size} rows cannot hold all {len(counts)} classes."
        )
    offsets = list(accumulate((count - 1 for count in counts.values()), initial=0))
    bounds = pairwise(
        offset * (size - len(counts)) // offsets[-1] for offset in offsets
    )
    quotas = {
        label: 1 + end - start
        for label, (start, end) in zip(counts, bounds, strict=True)
    }
    return (
        rows.filter(_is_sampled_sql(rows, _draw(key, seed, "sample"), counts, quotas)),
        quotas,
    )


def random_split(
    rows: DataFrame, key: str, fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add an unstratified ``split`` column: 'test' for exactly ``ceil(fraction * rows)`` rows, otherwise 'train'."""
    exact_fraction = validate_fraction(fraction)
    n_rows = max(rows.count(), 1)
    single_class_df = rows.selectExpr(
        "struct(*) AS row", "'all' AS label", f"{_draw(key, seed, 'test')} AS draw"
    )
    is_test = _is_sampled_sql(
        single_class_df,
        "draw",
        {"all": n_rows},
        {"all": math.ceil(exact_fraction * n_rows)},
    )
    return single_class_df.selectExpr(
        "row.*", f"if({is_test}, 'test', 'train') AS split"
    )


def train_validation_test_split(
    rows: DataFrame,
    key: str,
    test_fraction: float = TEST_FRACTION,
    validation_fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: a stratified 'test' set, then a stratified 'validation' set from the remaining rows.

    The result matches the splits made in sequence by the preprocessing and training stages.
    """
    counts = class_counts(rows)
    test_quotas = class_quotas(counts, test_fraction)
    remaining_counts = {
        label: count - test_quotas[label] for label, count in counts.items()
    }
    validation_quotas = class_quotas(remaining_counts, validation_fraction)
    is_test = _is_sampled_sql(rows, _draw(key, seed, "test"), counts, test_quotas)
    remaining_df = rows.filter(f"NOT {is_test}")
    is_validation = _is_sampled_sql(
        remaining_df,
        _draw(key, seed, "validation"),
        remaining_counts,
        validation_quotas,
    )
    split_expr = f"CASE WHEN {is_test} THEN 'test' WHEN {is_validation} THEN 'validation' ELSE 'train' END"
    return rows.withColumn("split", expr(split_expr))


def stratified_folds(
    rows: DataFrame, key: str, n_folds: int, n_steps: int = 1, seed: int = SEED
) -> DataFrame:
    """Split each class evenly into folds, and each fold into steps, adding 0-based ``fold`` and ``step`` columns.

    The first k steps of a fold form a stratified subset of it, and these subsets are nested.
    """
    if n_folds < 2 or n_steps < 1:
        raise SettingError(
            f"Need at least two folds and one step, got {n_folds} and {n_steps}."
        )
    counts, cutoff_ranks, n_assigned = class_counts(rows), {}, 0
    for label, count in counts.items():
        fold_sizes = [
            len(range((fold - n_assigned) % n_folds, count, n_folds))
            for fold in range(n_folds)
        ]
        step_sizes = [
            len(range(step, size, n_steps))
            for size in fold_sizes
            for step in range(n_steps)
        ]
        cutoff_ranks[label] = list(accumulate(step_sizes))
        n_assigned += count
    hash_expr = _draw(key, seed, "fold")
    bucket_expr = f"size(filter({_label_cutoffs_sql(rows, hash_expr, counts, cutoff_ranks)}, cut -> cut IS NULL OR cut < {hash_expr}))"
    return rows.selectExpr(
        "*",
        f"int({bucket_expr} DIV {n_steps}) AS fold",
        f"{bucket_expr} % {n_steps} AS step",
    )


def _draw(key: str, seed: int, salt: str) -> str:
    """Build SQL for a seeded hash of ``key``. It permutes 64-bit integers, so distinct integer keys never collide."""
    return f"xxhash64({literal(seed)}, {literal(salt)}, {quoted(key)})"


def _is_sampled_sql(
    rows: DataFrame,
    hash_expr: str,
    counts: Mapping[str, int],
    quotas: Mapping[str, int],
) -> str:
    """Build a SQL predicate that selects the ``quotas[label]`` rows with the lowest hashes for each label."""
    cutoffs_expr = _label_cutoffs_sql(
        rows, hash_expr, counts, {label: [quota] for label, quota in quotas.items()}
    )
    return f"(({hash_expr} <= {cutoffs_expr}[0]) IS TRUE)"


def _label_cutoffs_sql(
    rows: DataFrame,
    hash_expr: str,
    counts: Mapping[str, int],
    cutoff_ranks: Mapping[str, list[int]],
    margin_factor: int = 1,
) -> str:
    """Build SQL for the cutoffs of a row's label: the k-th lowest hash for each cutoff rank k (null if k is 0).

    Hashes are uniform, so each cutoff lies in a narrow window around its expected value (Meng, "Scalable Simple
    Random Sampling and Stratified Sampling", 2013). Hashes outside it are clipped to its bounds and only counted.
    """

    def compute_bounds(sign: int) -> dict[str, list[int]]:
        margin = sign * margin_factor * MARGIN
        return {
            label: [
                _hash_threshold(
                    (rank + margin * math.sqrt(counts[label])) / counts[label]
                )
                for rank in ranks
            ]
            for label, ranks in cutoff_ranks.items()
        }

    lows = compute_bounds(-1)
    highs = compute_bounds(1)
    candidates_df = rows.selectExpr(
        "label",
        f"{hash_expr} AS draw",
        f"posexplode({_label_lookup_sql(cutoff_ranks)}) AS (place, size)",
    )
    clipped_expr = f"greatest({_label_lookup_sql(lows)}[place], least({_label_lookup_sql(highs)}[place], draw))"
    hash_counts_df = candidates_df.groupBy(
        "label", "place", "size", *to_aliased_columns(cut=clipped_expr)
    ).count()
    ranked_df = hash_counts_df.selectExpr(
        "*", f"sum(count) {over(['label', 'place'], 'cut')} AS up_to"
    )
    cutoffs_df = ranked_df.filter("size <= up_to AND size > up_to - count").select(
        "label", "place", "cut"
    )

    cutoffs = {label: [None] * len(ranks) for label, ranks in cutoff_ranks.items()}
    for label, index, cutoff in cutoffs_df.collect():
        if cutoff in {lows[label][index], highs[label][index]} - {
            _hash_threshold(0),
            _hash_threshold(1),
        }:
            return _label_cutoffs_sql(
                rows, hash_expr, counts, cutoff_ranks, 2 * margin_factor
            )
        cutoffs[label][index] = cutoff
    return _label_lookup_sql(cutoffs)


def _hash_threshold(fraction: float) -> int:
    """Return the signed 64-bit integer below which ``fraction`` of all hashes are expected to fall."""
    return min(max(int(fraction * 2**64), 0), 2**64 - 1) - 2**63


def _label_lookup_sql(values_by_label: Mapping[str, list]) -> str:
    return (
        f"cast({literal(dict(values_by_label))} AS map<string, array<bigint>>)[label]"
    )
