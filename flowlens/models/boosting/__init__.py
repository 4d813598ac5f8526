"""Multi-class gradient boosting, implemented as a series of Spark aggregations.

Spark ML only supports binary boosting. With one-vs-rest, it scans the table once per class, round and tree
level. Here, one scan aggregates a level's gradient histograms for all classes, and only for the smaller leaf of
each new sibling pair. Every split is chosen using the margins from all previous rounds.

Rows are shuffled once. Later shuffles only move histograms, whose size is independent of the row count. The
executors choose the splits, so only trees are collected to the driver.
"""

from contextlib import closing
from dataclasses import dataclass

import numpy as np

from flowlens.errors import SettingError
from flowlens.models.training_set import MAX_TRAINING_ROWS, TrainingSet
from flowlens.operators.quantiles import describe_groups
from flowlens.operators.splits import SEED


def _compute_bin_edges(training_set: TrainingSet, max_bins: int) -> list[list[float]]:
    """Compute feature quantiles over all rows, weighting classes equally so that rare attacks also get bins."""
    probabilities = [i / max_bins for i in range(1, max_bins)]
    pooled_quantiles = {name: [] for name in training_set.features}
    for (_, name), stats in describe_groups(
        training_set.rows, training_set.features, "label", probabilities
    ).items():
        pooled_quantiles[name] += stats.quantiles
    return [
        np.unique(np.quantile(values, probabilities, method="inverted_cdf")).tolist()
        for values in pooled_quantiles.values()
    ]
