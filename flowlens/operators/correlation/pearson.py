"""Single-pass Pearson correlation for all feature pairs.

A thousand ``corr`` aggregates are too many for code generation, and Spark ML's correlation matrix does not
support pairwise deletion of missing values. Instead, each task reduces blocks of rows to co-moments with a
few matrix products, and Spark merges the partial results by feature pair.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowlens.functions.sql import literal, to_aliased_columns, over, quoted
from flowlens.operators.blocks import iter_blocks, to_feature_matrix
from flowlens.operators.columns import pack_features
from flowlens.operators.correlation.coefficient import correlation_coefficient
from flowlens.operators.joins import HotKeys
from flowlens.operators.moments import Moments, by_variance
from flowlens.sources.tables import materialise_bounded

# The matrix products need memory for about six copies of a block.
BLOCK_ROWS = 20_000

# Below this ratio of centred to raw sum of squares, a pair has lost precision to catastrophic cancellation.
_ILL_CONDITIONED = 1e-4
_PARTIAL_SCHEMA = "a bigint, b bigint, n bigint, mean_a double, mean_b double, squares_a double, squares_b double, products double"


def pearson(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each pair with ``feature_a <= feature_b``."""
    features = sorted(features)
    return _compute_correlations(pack_features(rows, features), features, None).drop(
        "squares_a"
    )


def pearson_of_most_variable(
    rows: DataFrame, features: Sequence[str], top_n: int
) -> DataFrame:
    """Compute ``pearson`` for the ``top_n`` features by variance, read from the diagonal to avoid an extra pass."""
    features = sorted(features)
    pairs = materialise_bounded(
        _compute_correlations(pack_features(rows, features), features, None),
        len(features) ** 2,
        "pairs",
    )
    diagonal = [pair for pair in pairs.collect() if pair.feature_a == pair.feature_b]
    moments = [
        Moments(pair.feature_a, pair.n_pairs, squared_deviations=pair.squares_a)
        for pair in diagonal
    ]
    top_features = [entry.feature for entry in by_variance(moments)[:top_n]]
    return pairs.filter(
        pairs.feature_a.isin(top_features) & pairs.feature_b.isin(top_features)
    ).drop("squares_a")


def pearson_by_group(
    rows: DataFrame, features: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Compute ``pearson`` grouped by the single key column of ``hot_keys``, splitting large groups across tasks."""
    features, (group,) = sorted(features), hot_keys.keys
    partitioned = hot_keys.gather(
        pack_features(rows, features, [group, hot_keys.spread_by])
    )
    return _compute_correlations(
        partitioned.drop(hot_keys.spread_by), features, group
    ).drop("squares_a")


def _compute_correlations(
    rows: DataFrame, features: list[str], group: str | None
) -> DataFrame:
    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, BLOCK_ROWS):
            matrix = to_feature_matrix(block["inputs"], len(features))
            if group is None:
                yield pa.record_batch(_compute_co_moments(matrix))
                continue
            runs = pc.run_end_encode(block[group].combine_chunks())
            for value, (start, end) in zip(
                runs.values, pairwise([0, *runs.run_ends.to_pylist()]), strict=True
            ):
                partial = pa.record_batch(_compute_co_moments(matrix[:, start:end]))
                yield partial.append_column(group, pa.repeat(value, partial.num_rows))

    keys = [group] if group else []
    schema = ", ".join(
        [_PARTIAL_SCHEMA, *(f"{quoted(key)} {dict(rows.dtypes)[key]}" for key in keys)]
    )
    merged = _merge(rows.mapInArrow(summarise_partition, schema), [*keys, "a", "b"])
    pairs = merged.selectExpr(
        "*", *(f"{literal(features)}[int({side})] AS feature_{side}" for side in "ab")
    )
    correlation = correlation_coefficient("products", "squares_a", "squares_b")
    return pairs.select(
        *keys,
        "feature_a",
        "feature_b",
        "n_pairs",
        *to_aliased_columns(correlation=correlation),
        "squares_a",
    )


def _compute_co_moments(matrix: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the count, means and centred sums for each feature pair over the rows where both are finite."""
    finite = np.isfinite(matrix)
    centre = np.array(
        [
            _robust_centre(values[mask])
            for values, mask in zip(matrix, finite, strict=True)
        ]
    )
    centred = np.where(finite, matrix - centre[:, None], 0.0)
    weights = finite.astype(float)

    n = weights @ weights.T
    sums = centred @ weights.T
    raw_squares = (centred * centred) @ weights.T
    mean_offset = sums / np.maximum(n, 1)
    means = centre[:, None] + mean_offset
    squares = raw_squares - sums * mean_offset
    products = centred @ centred.T - sums * mean_offset.T

    for a, b in np.argwhere(squares < _ILL_CONDITIONED * raw_squares):
        pair = matrix[[a, b]][:, finite[a] & finite[b]]
        shifted = pair - pair[:, :1]
        means[a, b], means[b, a] = pair[:, 0] + shifted.mean(axis=1)
        x, y = shifted - shifted.mean(axis=1, keepdims=True)
        squares[a, b], squares[b, a], products[a, b], products[b, a] = (
            x @ x,
            y @ y,
            x @ y,
            x @ y,
        )

    a, b = np.triu_indices(len(matrix))
    return {
        "a": a,
        "b": b,
        "n": n[a, b].astype(np.int64),
        "mean_a": means[a, b],
        "mean_b": means[b, a],
        "squares_a": squares[a, b],
        "squares_b": squares[b, a],
        "products": products[a, b],
    }


def _robust_centre(values: np.ndarray) -> float:
    """Return the upper median, which is robust to outliers and centres a constant feature to exactly zero."""
    middle = len(values) // 2
    return np.partition(values, middle)[middle] if len(values) else 0.0


def _merge(partial_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge co-moments by summing within-block and between-block terms, relative to the largest block's means."""
    shifted = partial_moments.selectExpr(
        "*",
        *(
            f"mean_{side} - max_by(mean_{side}, n) {over(keys)} AS shift_{side}"
            for side in "ab"
        ),
    )

    def build_merge_expr(within_block: str, x: str, y: str) -> str:
        return f"sum({within_block} + n * {x} * {y}) - try_divide(sum(n * {x}) * sum(n * {y}), sum(n))"

    return shifted.groupBy(*keys).agg(
        *to_aliased_columns(
            n_pairs="sum(n)",
            squares_a=build_merge_expr("squares_a", "shift_a", "shift_a"),
            squares_b=build_merge_expr("squares_b", "shift_b", "shift_b"),
            products=build_merge_expr("products", "shift_a", "shift_b"),
        )
    )
