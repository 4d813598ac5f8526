"""Random forests for large training sets, implemented as a series of Spark aggregations.

Spark ML keeps several objects per node on the driver heap, and deep trees on millions of rows have millions of
nodes. Here, one scan builds the histograms for one level of many trees. These are shuffled by tree, the executors
choose the splits, and only the splits are collected to the driver. Each tree is bootstrapped from the full dataset.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD

from flowlens.functions.sql import literal, quoted
from flowlens.models.training_set import TrainingSet
from flowlens.operators.blocks import to_feature_matrix
from flowlens.session import run_concurrently
from flowlens.sources.storage import StoragePath
from flowlens.workspace import scratch_folder, scratch_scope

# Each block emits counts for every active node, so the overhead of small blocks outweighs their benefit.
MIN_BLOCK_ROWS = 100_000
BLOCK_ROWS = 500_000
TREES_PER_SCAN = 50
# A tree level with more histogram counts than this is processed in chunks.
MAX_COUNTS = 1 << 22
# As in Spark ML, candidate split thresholds come from a sample but are evaluated on all rows.
EDGE_SAMPLE_ROWS = 20_000


def _compute_bin_edges(
    training_set: TrainingSet, class_weights: np.ndarray, max_bins: int, seed: int
) -> list[list[float]]:
    """Compute weighted quantiles of each feature from an approximately class-balanced sample."""
    rows_per_class = max(100, EDGE_SAMPLE_ROWS // len(class_weights))
    strides = {
        label: max(1, math.ceil(count / rows_per_class))
        for label, count in training_set.counts.items()
    }
    sample_df = training_set.rows.filter(
        f"xxhash64({seed}, 'edges', {quoted(training_set.key)}) % {literal(strides)}[label] = 0"
    )
    sample_table = (
        replace(training_set, rows=sample_df)
        .encoded()
        .select("label_code", "inputs")
        .toArrow()
    )
    row_weights = (class_weights * list(strides.values()))[
        sample_table["label_code"].to_numpy()
    ]
    edges = []
    for values in to_feature_matrix(sample_table["inputs"], len(training_set.features)):
        thresholds, inverse_indices = np.unique(values, return_inverse=True)
        if len(thresholds) >= max_bins:
            cum_weights = np.bincount(inverse_indices, row_weights).cumsum()
            thresholds = np.unique(
                thresholds[
                    cum_weights.searchsorted(
                        cum_weights[-1] * np.arange(1, max_bins) / max_bins
                    )
                ]
            )
        edges.append(thresholds.tolist())
    return edges
