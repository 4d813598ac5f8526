"""Approximate Kendall's tau-b with a guaranteed error bound, without enumerating row pairs.

Each feature is split into quantile bins, and all rows are counted in a contingency table per feature pair.
The table determines the concordance of all row pairs except those that share a mixed bin (one that may
hold several distinct values). The number of these unresolved pairs bounds the error. Feature pairs whose
bound exceeds the tolerance are recomputed with finer bins fitted to their pairwise-complete rows.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row

from flowlens.errors import SettingError
from flowlens.functions.numbers import is_finite, hash_to_uniform
from flowlens.functions.sql import quoted
from flowlens.operators.blocks import iter_blocks, to_feature_matrix
from flowlens.operators.columns import pack_features
from flowlens.operators.quantiles import cut_points
from flowlens.sources.tables import create_small_dataframe

TOLERANCE = 0.02
BLOCK_ROWS = 250_000
# Each task emits one set of contingency tables regardless of input size, so large tasks reduce the shuffle.
TASK_ROWS = 20_000_000
TABLES_PER_MERGE = 256

_SAMPLE_PER_BIN = 40
_RECOUNT_BATCH_SIZE = 24
_TABLE_SCHEMA = "pair_no bigint, shard bigint, n_cells bigint, counts binary"
_ESTIMATE_SCHEMA = "pair_no bigint, n_pairs bigint, correlation double, settled boolean"


def kendall(
    rows: DataFrame, key: str, n_values: Mapping[str, int], tolerance: float = TOLERANCE
) -> DataFrame:
    """Estimate tau-b for each unordered feature pair. ``n_values`` maps features to their finite value counts."""
    if not 0 < tolerance < 1:
        raise SettingError(
            f"The tolerance must lie strictly between 0 and 1, got {tolerance}."
        )
    n_bins = math.ceil(3 / tolerance)
    pairs = list(combinations_with_replacement(sorted(n_values), 2))
    estimates = dict(
        zip(
            pairs,
            _estimate_tau(rows, key, n_values, pairs, n_bins, tolerance),
            strict=True,
        )
    )
    while unconverged := [pair for pair in pairs if not estimates[pair].settled]:
        n_bins *= 2
        for batch in batched(unconverged, _RECOUNT_BATCH_SIZE):
            n_pairs = {pair: estimates[pair].n_pairs for pair in batch}
            estimates.update(
                zip(
                    batch,
                    _estimate_pairwise_complete(rows, key, n_pairs, n_bins, tolerance),
                    strict=True,
                )
            )
    return create_small_dataframe(
        rows.sparkSession,
        [
            (*pair, estimate.n_pairs, estimate.correlation)
            for pair, estimate in estimates.items()
        ],
        "feature_a string, feature_b string, n_pairs bigint, correlation double",
    )


def _estimate_pairwise_complete(
    rows: DataFrame,
    key: str,
    n_pairs: Mapping[tuple[str, str], int],
    n_bins: int,
    tolerance: float,
) -> list[Row]:
    """Estimate tau-b using two dedicated columns per pair that are null unless both features are finite."""
    columns, n_values, pairs = [], {}, []
    for pair_no, ((a, b), count) in enumerate(n_pairs.items()):
        both_finite = f"{is_finite(quoted(a))} AND {is_finite(quoted(b))}"
        x, y = f"_x{pair_no}", f"_y{pair_no}"
        columns += [
            f"if({both_finite}, {quoted(a)}, NULL) AS {x}",
            f"if({both_finite}, {quoted(b)}, NULL) AS {y}",
        ]
        n_values |= {x: count, y: count}
        pairs.append((x, x if a == b else y))
    return _estimate_tau(
        rows.selectExpr(quoted(key), *columns), key, n_values, pairs, n_bins, tolerance
    )


def _estimate_tau(
    rows: DataFrame,
    key: str,
    n_values: Mapping[str, int],
    pairs: Sequence[tuple[str, str]],
    n_bins: int,
    tolerance: float,
) -> list[Row]:
    features = list(n_values)
    cuts = cut_points(
        _sample_finite_values(rows, key, n_values, n_bins * _SAMPLE_PER_BIN),
        features,
        n_bins,
    )
    bins = [_Bins.between(cuts[name]) for name in features]
    pair_indices = [(features.index(a), features.index(b)) for a, b in pairs]
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, math.ceil(max(n_values.values()) / TASK_ROWS))

    def build_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {}
        for block in iter_blocks(batches, BLOCK_ROWS):
            matrix = to_feature_matrix(block["inputs"], len(bins))
            codes = [
                feature_bins.codes(values)
                for feature_bins, values in zip(bins, matrix, strict=True)
            ]
            for pair_no, (a, b) in enumerate(pair_indices):
                cell_indices = codes[a] * bins[b].n_codes + codes[b]
                n_cells = bins[a].n_codes * bins[b].n_codes
                tables[pair_no] = tables.get(pair_no, 0) + np.bincount(
                    cell_indices, minlength=n_cells
                )
        if tables:
            shard = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist(
                [
                    _serialize_counts(pair_no, shard, table)
                    for pair_no, table in tables.items()
                ]
            )

    def merge_tables(group_key: tuple, tables: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [
                _serialize_counts(
                    group_key[0].as_py(),
                    group_key[1].as_py(),
                    _sum_serialized_counts(tables),
                )
            ]
        )

    def compute_estimate(group_key: tuple, tables: pa.Table) -> pa.Table:
        pair_no = group_key[0].as_py()
        a, b = (bins[feature_idx] for feature_idx in pair_indices[pair_no])
        table = (
            _sum_serialized_counts(tables)
            .astype(float)
            .reshape(a.n_codes, b.n_codes)[:-1, :-1]
        )
        correlation, converged = _compute_tau_b(table, a, b, tolerance)
        return pa.table(
            {
                "pair_no": [pair_no],
                "n_pairs": [int(table.sum())],
                "correlation": pa.array([correlation], pa.float64()),
                "settled": [converged],
            }
        )

    tables = (
        pack_features(rows, features)
        .coalesce(n_shards)
        .mapInArrow(build_tables, _TABLE_SCHEMA)
    )
    while n_shards > TABLES_PER_MERGE:
        n_shards = math.ceil(n_shards / TABLES_PER_MERGE)
        shards = tables.withColumn("shard", tables.shard % n_shards).groupBy(
            "pair_no", "shard"
        )
        tables = shards.applyInArrow(merge_tables, _TABLE_SCHEMA)
    estimates = {
        row.pair_no: row
        for row in tables.groupBy("pair_no")
        .applyInArrow(compute_estimate, _ESTIMATE_SCHEMA)
        .collect()
    }
    return [
        estimates.get(pair_no, Row(n_pairs=0, correlation=None, settled=True))
        for pair_no in range(len(pairs))
    ]


def _sample_finite_values(
    rows: DataFrame, key: str, n_values: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample about ``sample_size`` finite values per feature to choose bin edges. Bin counts still use all rows."""
    rates = {
        quoted(name): sample_size / count if count else 0.0
        for name, count in n_values.items()
    }
    sampled = rows.selectExpr("*", f"{hash_to_uniform(quoted(key))} AS _draw").filter(
        f"_draw < {max(rates.values())}D"
    )
    return sampled.selectExpr(
        *(
            f"if(_draw < {rate}D, {name}, NULL) AS {name}"
            for name, rate in rates.items()
        )
    )


@dataclass(frozen=True)
class _Bins:
    """Bins with inclusive ``upper`` edges. Each frequent value gets its own bin; all other bins are ``mixed``."""

    upper: np.ndarray
    mixed: np.ndarray

    @classmethod
    def between(cls, cuts: Sequence[float]) -> "_Bins":
        values, counts = np.unique(cuts, return_counts=True)
        frequent = values[counts > 1]
        upper = np.unique([*values, *np.nextafter(frequent, -np.inf), np.inf])
        return cls(upper, ~np.isin(upper, frequent))

    @property
    def n_codes(self) -> int:
        return len(self.upper) + 1

    def codes(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value. The last code is reserved for non-finite values."""
        return np.where(
            np.isfinite(values), np.searchsorted(self.upper, values), self.n_codes - 1
        )


def _serialize_counts(pair_no: int, shard: int, table: np.ndarray) -> dict:
    """Compress int64 counts as byte planes, lowest byte first. The high-order planes compress very well."""
    counts = pa.compress(
        table.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(),
        "zstd",
        asbytes=True,
    )
    return {"pair_no": pair_no, "shard": shard, "n_cells": len(table), "counts": counts}


def _sum_serialized_counts(tables: pa.Table) -> np.ndarray:
    n_bytes = 8 * tables["n_cells"][0].as_py()
    byte_planes = (
        np.frombuffer(pa.decompress(blob.as_buffer(), n_bytes, "zstd"), np.uint8)
        for blob in tables["counts"]
    )
    return sum(planes.reshape(8, -1).T.ravel().view(np.int64) for planes in byte_planes)


def _compute_tau_b(
    table: np.ndarray, bins_a: _Bins, bins_b: _Bins, tolerance: float
) -> tuple[float | None, bool]:
    """Return tau-b for the binned rows and whether it is guaranteed to be within ``tolerance`` of the exact value."""
    untied_a, possible_ties_a, unresolved_a = _count_ties(table, bins_a, bins_b)
    untied_b, possible_ties_b, unresolved_b = _count_ties(table.T, bins_b, bins_a)
    if not untied_a or not untied_b:
        is_known_constant = not (
            untied_a + possible_ties_a and untied_b + possible_ties_b
        )
        return None, is_known_constant
    if bins_a is bins_b:
        return 1.0, True

    lower_a = table.cumsum(axis=0) - table
    cumulative_b = lower_a.cumsum(axis=1)
    concordance = (table * (2 * cumulative_b - lower_a - cumulative_b[:, -1:])).sum()
    denominators = np.sqrt(
        [
            untied_a * untied_b,
            (untied_a + possible_ties_a) * (untied_b + possible_ties_b),
        ]
    )
    lower_bound = max(
        -1.0, ((concordance - unresolved_a - unresolved_b) / denominators).min()
    )
    upper_bound = min(
        1.0, ((concordance + unresolved_a + unresolved_b) / denominators).max()
    )
    tau = float(np.clip(concordance / denominators[0], -1.0, 1.0))
    return tau, bool(max(upper_bound - tau, tau - lower_bound) <= tolerance)


def _count_ties(
    table: np.ndarray, bins: _Bins, other_bins: _Bins
) -> tuple[float, float, float]:
    """Count the untied, possibly tied and unresolved row pairs for one feature.

    Untied pairs fall in different bins, and possibly tied pairs share a mixed bin. Unresolved pairs are
    the possibly tied pairs that are not known to be tied in the other feature.
    """
    sizes = table.sum(axis=1)
    possible_ties = _count_pairs_within_groups(sizes[bins.mixed])
    return (
        sizes @ (sizes.sum() - sizes) / 2,
        possible_ties,
        possible_ties
        - _count_pairs_within_groups(table[bins.mixed][:, ~other_bins.mixed]),
    )


def _count_pairs_within_groups(sizes: np.ndarray) -> float:
    return (sizes * (sizes - 1)).sum() / 2
