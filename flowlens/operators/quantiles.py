"""Exact and approximate quantiles of many features at once, for groups of any size.

Spark's exact ``percentile`` collects every distinct value of a group in one task. Here each block of rows is
reduced to one ``RankSketch`` per feature, and Spark merges the sketches. A single pass gives approximate
quantiles, each with a window guaranteed to contain the exact value. Later passes sketch only those
windows, narrowing them about 1000x each time, so three passes are enough for a hundred billion rows.
When few quantiles are requested, first-pass sketches also retain every value near their block's quantiles.
If blocks are similarly distributed, these include the global quantiles and one pass is enough.
"""

import math
import sys
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, fields
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowlens.errors import SettingError
from flowlens.operators.blocks import BLOCK_ROWS, summarise_columns
from flowlens.operators.moments import Moments
from flowlens.operators.rank_sketch import RankSketch, Window
from flowlens.sources.tables import collect_bounded

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_POINTS = 4096
# Approximate fan-in of each merge. A task that reads several blocks counts once per block.
TASKS_PER_MERGE = 64
MAX_GROUPS = 500_000
# With more quantiles than this, retaining the values near each would retain most of the column.
MAX_FOCUSED_QUANTILES = 8

_UNBOUNDED_WINDOWS = [(-math.inf, math.inf)]
_PARTIAL_SCHEMA = "shard bigint, n_values bigint, n_dirty bigint, mean double, squared_deviations double, sketch binary"
_QUANTILE_BOUNDS_SCHEMA = (
    "`group` string, feature string, n_values bigint, n_dirty bigint, mean double, squared_deviations double, "
    "min_value double, max_value double, lows array<double>, highs array<double>"
)


class FeatureDescription(NamedTuple):
    """Moments and quantiles of a feature. The quantiles are ``None`` if it has no finite values."""

    moments: Moments
    quantiles: list[float | None]


def describe_features(
    rows: DataFrame,
    features: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float | None = None,
) -> list[FeatureDescription]:
    """Run ``describe_groups`` on the whole table and return the results in the order of ``features``."""
    descriptions = describe_groups(rows, features, None, probabilities, rank_error)
    return [
        descriptions.get(
            ("", name), FeatureDescription(Moments(name), [None] * len(probabilities))
        )
        for name in features
    ]


def describe_groups(
    rows: DataFrame,
    features: Sequence[str],
    group: str | None,
    probabilities: Sequence[float],
    rank_error: float | None = None,
    points: int = SKETCH_POINTS,
) -> dict[tuple[str, str], FeatureDescription]:
    """Compute each feature's moments and quantiles by ``group``, a low-cardinality string column.

    Quantiles are linearly interpolated at 0-based position ``probability * (n_values - 1)``. With ``rank_error``,
    the values are scanned once and the position may be off by that fraction of the count. Otherwise several
    scans may be needed. The rows are counted first, so persist inputs that are expensive to compute.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise SettingError(
            f"Probabilities must lie between 0 and 1, got {probabilities}."
        )
    if rank_error is not None:
        if not 0 < rank_error < 1:
            raise SettingError(
                f"The rank error must lie strictly between 0 and 1, got {rank_error}."
            )
        # A sketch is compressed once per block and once per merge level: at most four times in any job.
        points = math.ceil(4 / rank_error)

    n_tasks = max(1, rows.select().rdd.getNumPartitions())
    n_blocks = max(n_tasks, math.ceil(rows.count() / BLOCK_ROWS))
    first_pass = _compute_quantile_bounds(
        rows, n_tasks, n_blocks, features, group, probabilities, None, points
    )
    bounds = {
        key: np.array([row.lows, row.highs])
        for key, row in first_pass.items()
        if row.n_values
    }
    while rank_error is None and (windows := _unresolved_windows(bounds)):
        unresolved = list(dict.fromkeys(feature for _, feature in windows))
        # Each block has few values inside a window, so these passes can use higher-resolution sketches.
        refined = _compute_quantile_bounds(
            rows,
            n_tasks,
            n_blocks,
            unresolved,
            group,
            probabilities,
            windows,
            4 * points,
        )
        bounds |= {
            key: np.clip([refined[key].lows, refined[key].highs], *bounds[key])
            for key in windows
        }

    def interpolate_quantiles(
        key: tuple[str, str], n_values: int
    ) -> list[float | None]:
        if not n_values:
            return [None] * len(probabilities)
        lower, upper = bounds[key][1].reshape(2, -1)
        weight = _quantile_positions(probabilities, n_values) % 1
        return np.where(
            lower == upper, lower, lower * (1 - weight) + upper * weight
        ).tolist()

    return {
        key: FeatureDescription(
            Moments(*(row[field.name] for field in fields(Moments))),
            interpolate_quantiles(key, row.n_values),
        )
        for key, row in first_pass.items()
    }


def cut_points(
    sample: DataFrame, features: Sequence[str], n_ranges: int
) -> dict[str, list[float]]:
    """Return each feature's ascending boundaries that split a bounded-size sample into equal-frequency ranges.

    A value that spans more than one range is repeated.
    """
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    descriptions = describe_groups(
        sample, features, None, probabilities, points=sys.maxsize
    ).values()
    return {name: [] for name in features} | {
        m.feature: sorted(cuts) for m, cuts in descriptions if m.n_values
    }


def _quantile_positions(probabilities: Sequence[float], n_values: int) -> np.ndarray:
    return np.array(probabilities, float) * (n_values - 1)


def _unresolved_windows(
    bounds: Mapping[tuple, np.ndarray],
) -> dict[tuple, list[Window]]:
    windows = {
        key: {(low, high) for low, high in limits.T.tolist() if low < high}
        for key, limits in bounds.items()
    }
    return {key: sorted(intervals) for key, intervals in windows.items() if intervals}


def _compute_quantile_bounds(
    rows: DataFrame,
    n_tasks: int,
    n_blocks: int,
    features: Sequence[str],
    group: str | None,
    probabilities: Sequence[float],
    windows: Mapping[tuple, list[Window]] | None,
    points: int,
) -> dict[tuple[str, str], Row]:
    """Compute moments, plus ``lows`` and ``highs`` for each quantile's floor and then ceiling rank, in one pass."""
    bounds_schema = StructType.fromDDL(_QUANTILE_BOUNDS_SCHEMA)
    bounds_arrow_schema = to_arrow_schema(bounds_schema)
    focus_probabilities = (
        probabilities if len(probabilities) <= MAX_FOCUSED_QUANTILES else ()
    )
    shards_per_task = math.ceil(n_blocks / n_tasks / TASKS_PER_MERGE)
    n_sketched = Counter()

    def build_partial(
        key: tuple[str, str], shard: int, moments: Moments, sketch: RankSketch
    ) -> dict:
        if windows:
            sketch = sketch.thinned(windows[key], points)
        elif len(sketch.values) > points:
            sketch = sketch.thinned(_UNBOUNDED_WINDOWS, points, focus_probabilities)
        return asdict(moments) | {
            "group": key[0],
            "shard": shard,
            "sketch": sketch.packed(),
        }

    def sketch_block(group_name: str, feature: str, values: np.ndarray) -> dict | None:
        if windows and (group_name, feature) not in windows:
            return None
        finite_values = values[np.isfinite(values)]
        moments = Moments.of(feature, finite_values, len(values) - len(finite_values))
        # Each task moves to its next shard after TASKS_PER_MERGE sketches, to limit merge fan-in.
        shard = (
            TaskContext.get().partitionId() * shards_per_task
            + n_sketched[group_name, feature] // TASKS_PER_MERGE
        )
        n_sketched[group_name, feature] += 1
        return build_partial(
            (group_name, feature), shard, moments, RankSketch.of(finite_values)
        )

    def merge_shard(partials: pa.Table) -> pa.Table:
        key, moments, sketches = _merge_partials(partials)
        sketch = RankSketch.merged(sketches)
        return pa.Table.from_pylist(
            [build_partial(key, partials["shard"][0].as_py(), moments, sketch)],
            partials.schema,
        )

    def finalise_bounds(partials: pa.Table) -> pa.Table:
        (group_name, _), moments, sketches = _merge_partials(partials)
        result = asdict(moments) | {"group": group_name}
        if moments.n_values:
            positions = _quantile_positions(probabilities, moments.n_values)
            ranks = np.append(np.floor(positions), np.ceil(positions))
            sketch = (
                RankSketch.merged_near(sketches, ranks)
                if len(focus_probabilities)
                else RankSketch.merged(sketches)
            )
            lows, highs = sketch.enclose(ranks)
            result |= {
                "min_value": sketch.values[0],
                "max_value": sketch.values[-1],
                "lows": lows,
                "highs": highs,
            }
        return pa.Table.from_pylist([result], bounds_arrow_schema)

    sketches_df = summarise_columns(
        rows, features, group, sketch_block, _PARTIAL_SCHEMA
    )
    n_shards = n_blocks
    while n_shards > TASKS_PER_MERGE:
        n_shards = math.ceil(n_shards / TASKS_PER_MERGE)
        shards = sketches_df.withColumn("shard", col("shard") % n_shards).groupBy(
            "group", "feature", "shard"
        )
        sketches_df = shards.applyInArrow(merge_shard, sketches_df.schema)
    bounds_df = sketches_df.groupBy("group", "feature").applyInArrow(
        finalise_bounds, bounds_schema
    )
    return {
        (row.group, row.feature): row
        for row in collect_bounded(bounds_df, MAX_GROUPS, "groups times features")
    }


def _merge_partials(
    partials: pa.Table,
) -> tuple[tuple[str, str], Moments, list[pa.Buffer]]:
    group_name = partials["group"][0].as_py()
    feature = partials["feature"][0].as_py()
    stats = (
        partials[column].to_numpy()
        for column in ("n_values", "n_dirty", "mean", "squared_deviations")
    )
    return (
        (group_name, feature),
        Moments.merged(feature, *stats),
        [sketch.as_buffer() for sketch in partials["sketch"]],
    )
