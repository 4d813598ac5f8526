"""Exact Spearman correlation, with each feature pair ranked on its pairwise-complete rows.

A value's *score* against a partner feature (the other feature in a pair) is the number of smaller values minus
the number of larger ones, among the rows where the partner is also finite. This equals its average rank,
centred and doubled, so the coefficient is a ratio of plain sums of score products. The computation is a
distributed sort in three steps:

1. Split each block of rows into pieces by feature and value range.
2. Group the pieces by range and score them within it. Range totals give the offset to the global score.
3. Regroup the pieces by block and multiply their scores row by row.

Each boundary value gets its own range. All values in that range are tied and skip step 2, so a heavily skewed
value is never shuffled by range. Other values are shuffled as arrays, with one validity bit per partner.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flowlens.functions.numbers import hash_to_uniform
from flowlens.functions.sql import array, literal, to_aliased_columns, over, quoted
from flowlens.operators.blocks import iter_blocks, to_feature_matrix
from flowlens.operators.columns import pack_features
from flowlens.operators.correlation.coefficient import correlation_coefficient
from flowlens.operators.joins import join_lookup
from flowlens.operators.quantiles import cut_points
from flowlens.sources.tables import materialise_bounded
from flowlens.workspace import scratch_scope, stored

BLOCK_ROWS = 20_000
RANGE_ROWS = 200_000

# Caps the number of broadcast cut points. Beyond it, ranges grow instead: to 3 million values at 200 billion rows.
_MAX_RANGES = 1 << 16
_SAMPLE_PER_RANGE = 20

_RANGE = ["feature", "range_no"]
_PIECE = "block bigint, feature bigint, range_no bigint"
_PIECE_SCHEMA = f"{_PIECE}, n_cells bigint, slots binary, cells binary, with_partner binary, gaps map<bigint, bigint>"
_SCORED_SCHEMA = f"{_PIECE}, range_score array<bigint>, scores binary"
_SUMS_SCHEMA = (
    "a bigint, b bigint, n bigint, squares_a double, squares_b double, products double"
)


@scratch_scope()
def spearman(
    rows: DataFrame, key: str, n_values: Mapping[str, int], range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Compute Spearman's rho per unordered feature pair. ``n_values`` maps features to their finite value counts."""
    features, n_rows = sorted(n_values), rows.count()
    n_ranges = min(_MAX_RANGES, max(4, math.ceil(n_rows / range_rows)))
    # As in range partitioning, the cut points come from a sample and only affect how the work is distributed.
    sample = rows.filter(
        f"{hash_to_uniform(quoted(key))} * {n_rows} < {n_ranges * _SAMPLE_PER_RANGE}"
    )
    cuts = cut_points(sample, features, n_ranges)
    # Features with no missing values do not affect their partners' ranks, so one score covers all of them.
    complete_indices = [
        idx for idx, name in enumerate(features) if n_values[name] == n_rows
    ]
    representatives = [
        complete_indices[0] if idx in complete_indices else idx
        for idx in range(len(features))
    ]
    ranking = _RankingTasks(
        rows.sparkSession.sparkContext.broadcast(
            [np.unique(cuts[name]) for name in features]
        ),
        *np.unique(representatives, return_inverse=True),
    )

    # Block IDs depend on row position, so materialise the pieces before reusing them.
    pieces = stored(
        pack_features(rows, features).mapInArrow(ranking.cut_into_pieces, _PIECE_SCHEMA)
    )
    range_scores = stored(_compute_range_scores(pieces, len(ranking.partners)))
    mixed = pieces.filter("range_no % 2 = 0").select(
        "block", *_RANGE, "n_cells", "cells", "with_partner"
    )
    ranges = mixed.groupBy(*_RANGE).cogroup(
        range_scores.filter("range_no % 2 = 0").groupBy(*_RANGE)
    )
    tied = join_lookup(
        pieces.filter("range_no % 2 = 1").select("block", *_RANGE),
        range_scores,
        _RANGE,
        "block",
    )
    scored = ranges.applyInArrow(
        lambda range_pieces, offsets: ranking.score_range(range_pieces, offsets),
        _SCORED_SCHEMA,
    )
    by_block = scored.unionByName(tied.withColumn("scores", lit(b""))).groupBy("block")
    positions = pieces.select("block", *_RANGE, "n_cells", "slots").groupBy("block")
    sums = by_block.cogroup(positions).applyInArrow(
        lambda a, b: ranking.multiply_scores(a, b), _SUMS_SCHEMA
    )
    pairs = sums.selectExpr(
        "*", *(f"{literal(features)}[int({side})] AS feature_{side}" for side in "ab")
    )
    agg_exprs = to_aliased_columns(
        n_pairs="sum(n)",
        correlation=correlation_coefficient(
            "sum(products)", "sum(squares_a)", "sum(squares_b)"
        ),
    )
    return materialise_bounded(
        pairs.groupBy("feature_a", "feature_b").agg(*agg_exprs),
        len(features) ** 2,
        "pairs",
    )


def _compute_range_scores(pieces: DataFrame, n_partners: int) -> DataFrame:
    """Compute the score offset per range and partner: the value count in lower ranges minus that in higher ones."""
    count_exprs = {
        f"n_{partner}": f"sum(n_cells - coalesce(gaps[{partner}], 0))"
        for partner in range(n_partners)
    }
    range_counts = pieces.groupBy("feature", "range_no").agg(
        *to_aliased_columns(**count_exprs)
    )
    score = array(
        f"2 * sum({n}) {over(['feature'], 'range_no')} - {n} - sum({n}) {over(['feature'])}"
        for n in count_exprs
    )
    return range_counts.selectExpr("feature", "range_no", f"{score} AS range_score")


def _pack_matrix(matrix: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the matrix rows between each pair of consecutive bounds into one binary value."""
    return pa.array(
        [matrix[start:end].tobytes() for start, end in pairwise(bounds)], pa.binary()
    )


def _unpack_array(values: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), dtype)


def _compress_scores(scores: np.ndarray) -> bytes:
    """Delta-encode scores along both axes and compress them.

    Values are sorted and their scores vary little between partners, so the second differences are mostly zero.
    """
    return pa.compress(
        np.diff(np.diff(scores, axis=0, prepend=np.int32(0)), prepend=np.int32(0)),
        "zstd",
        asbytes=True,
    )


def _decompress_scores(compressed: bytes, n_cells: int, n_partners: int) -> np.ndarray:
    deltas = np.frombuffer(
        pa.decompress(compressed, 4 * n_cells * n_partners, "zstd"), np.int32
    )
    return deltas.reshape(n_cells, n_partners).cumsum(axis=1).cumsum(axis=0)


@dataclass(frozen=True)
class _RankingTasks:
    """The three executor-side steps. ``partners[partner_of[f]]`` is finite in the same rows as feature ``f``."""

    cuts: Broadcast
    partners: np.ndarray
    partner_of: np.ndarray

    def cut_into_pieces(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            iter_blocks(batches, BLOCK_ROWS), TaskContext.get().partitionId() << 32
        ):
            matrix = to_feature_matrix(block["inputs"], len(self.partner_of))
            finite = np.isfinite(matrix)
            partner_finite = np.ascontiguousarray(finite[self.partners].T)
            for feature, cuts in enumerate(self.cuts.value):
                row_indices = np.flatnonzero(finite[feature])
                if not len(row_indices):
                    continue
                row_indices = row_indices[np.argsort(matrix[feature, row_indices])]
                values = matrix[feature, row_indices]
                partner_mask = partner_finite[row_indices]
                range_ids = np.searchsorted(cuts, values, "left") + np.searchsorted(
                    cuts, values, "right"
                )
                range_ids, starts = np.unique(range_ids, return_index=True)
                bounds = np.append(starts, len(row_indices))
                n_missing = np.add.reduceat(~partner_mask, starts, dtype=np.int64)
                map_offsets = np.append(0, np.count_nonzero(n_missing, axis=1).cumsum())
                needs_shuffle = np.repeat(range_ids % 2 == 0, np.diff(bounds))
                shuffle_bounds = np.append(0, needs_shuffle.cumsum())[bounds]
                yield pa.record_batch(
                    {
                        "block": np.full(len(starts), block_id),
                        "feature": np.full(len(starts), feature),
                        "range_no": range_ids,
                        "n_cells": np.diff(bounds),
                        "slots": _pack_matrix(row_indices.astype(np.uint16), bounds),
                        "cells": _pack_matrix(values[needs_shuffle], shuffle_bounds),
                        "with_partner": _pack_matrix(
                            np.packbits(partner_mask[needs_shuffle], axis=1),
                            shuffle_bounds,
                        ),
                        "gaps": pa.MapArray.from_arrays(
                            map_offsets,
                            np.nonzero(n_missing)[1],
                            n_missing[n_missing > 0],
                        ),
                    }
                )

    def score_range(self, pieces: pa.Table, offsets: pa.Table) -> pa.Table:
        _, dense_ranks = np.unique(
            _unpack_array(pieces["cells"], np.float64), return_inverse=True
        )
        bits = _unpack_array(pieces["with_partner"], np.uint8).reshape(
            len(dense_ranks), -1
        )
        partner_mask = np.unpackbits(bits, axis=1, count=len(self.partners))
        tie_counts = np.column_stack(
            [np.bincount(dense_ranks, mask) for mask in partner_mask.T]
        )
        cumulative_counts = tie_counts.cumsum(axis=0)
        scores = (2 * cumulative_counts - tie_counts - cumulative_counts[-1]).astype(
            np.int32
        )[dense_ranks]
        bounds = np.append(0, pieces["n_cells"].to_numpy().cumsum())
        scored = pieces.select(["block", *_RANGE])
        scored = scored.append_column(
            "range_score", offsets["range_score"].take(np.zeros(pieces.num_rows, int))
        )
        return scored.append_column(
            "scores",
            [[_compress_scores(scores[start:end]) for start, end in pairwise(bounds)]],
        )

    def multiply_scores(self, scored: pa.Table, positions: pa.Table) -> pa.Table:
        scored, positions = (
            table.sort_by([(name, "ascending") for name in _RANGE])
            for table in (scored, positions)
        )
        pieces = scored.append_column("n_cells", positions["n_cells"]).append_column(
            "slots", positions["slots"]
        )
        n_features = len(self.partner_of)
        n_partners = len(self.partners)
        n_rows = int(_unpack_array(pieces["slots"], np.uint16).max()) + 1
        scores = np.zeros((n_features, n_partners, n_rows))
        finite = np.zeros((n_features, n_rows))
        for feature in range(n_features):
            feature_pieces = pieces.filter(pc.equal(pieces["feature"], feature))
            row_indices = _unpack_array(feature_pieces["slots"], np.uint16)
            n_cells = feature_pieces["n_cells"].to_numpy()
            value_scores = (
                pc.list_flatten(feature_pieces["range_score"])
                .to_numpy()
                .reshape(-1, n_partners)
                .repeat(n_cells, axis=0)
            )
            for compressed, (start, end) in zip(
                feature_pieces["scores"].to_pylist(),
                pairwise([0, *n_cells.cumsum()]),
                strict=True,
            ):
                if compressed:
                    value_scores[start:end] += _decompress_scores(
                        compressed, end - start, n_partners
                    )
            scores[feature, :, row_indices] = value_scores
            finite[feature, row_indices] = 1
        scores *= finite[self.partners]

        sums = []
        for a, b in zip(*np.triu_indices(n_features), strict=True):
            x = scores[a, self.partner_of[b]]
            y = scores[b, self.partner_of[a]]
            n = int(finite[a] @ finite[b])
            sums.append(
                {
                    "a": a,
                    "b": b,
                    "n": n,
                    "squares_a": x @ x,
                    "squares_b": y @ y,
                    "products": x @ y,
                }
            )
        return pa.Table.from_pylist(sums)
