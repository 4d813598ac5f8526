"""Load and apply an externally trained forest stored as three small tables.

``model_classes`` maps each ``label`` to its ``class_code``. ``model_features`` lists each ``feature`` with its
``feature_no`` and its ``csv_header`` in uploads. In ``forest_nodes``, node 1 is a tree's root and node k has
children 2k (left) and 2k + 1 (right). A record goes left if its unscaled value is at most ``threshold``, or if
the value is not finite and ``missing_left`` is set. A leaf has a null ``feature`` and stores its class
probabilities in ``class_shares``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession

from flowlens.errors import ArtifactError, DataError
from flowlens.models.classifier import Classifier, Encoding
from flowlens.models.vectorised import with_predicted_probabilities
from flowlens.operators.scaling import Scaler
from flowlens.session import run_concurrently
from flowlens.sources.tables import collect_bounded, read_table

# The forest is sent to every executor, where this many nodes use about 200 MB of memory.
MAX_MODEL_ROWS = 2_000_000


@dataclass(frozen=True)
class DeployedForest:
    """A forest stored as flat node arrays. Leaves have feature -1; the right child is at index ``left + 1``."""

    name: ClassVar[str] = "deployed"

    n_features: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    class_shares: np.ndarray

    @classmethod
    def of(
        cls, nodes: Sequence[Row], features: Sequence[str], n_classes: int
    ) -> "DeployedForest":
        """Build a forest from ``forest_nodes`` rows. Raise ``ArtifactError`` unless they form valid trees."""
        nodes = sorted(nodes, key=lambda node: (node.tree_no, node.node_no))
        node_indices = {
            (node.tree_no, node.node_no): index for index, node in enumerate(nodes)
        }
        feature_indices = {None: -1} | {
            name: index for index, name in enumerate(features)
        }
        roots = sorted({(node.tree_no, 1) for node in nodes})
        children = [
            (node.tree_no, 2 * node.node_no + side)
            for node in nodes
            if node.feature
            for side in (0, 1)
        ]
        if len(node_indices) < len(nodes) or not all(
            node_key in node_indices for node_key in (*roots, *children)
        ):
            raise ArtifactError(
                "The deployed forest has repeated nodes, or lacks a root or a child."
            )
        if unknown_features := {node.feature for node in nodes} - set(feature_indices):
            raise ArtifactError(
                f"The deployed forest splits on unlisted features: {sorted(unknown_features)}"
            )
        if any(len(node.class_shares) != n_classes for node in nodes):
            raise ArtifactError(
                f"Every node of the deployed forest must hold {n_classes} class shares."
            )
        return cls(
            n_features=len(features),
            roots=np.array([node_indices[root] for root in roots]),
            feature=np.array([feature_indices[node.feature] for node in nodes]),
            threshold=np.array([node.threshold for node in nodes]),
            missing_left=np.array([node.missing_left for node in nodes]),
            left=np.array(
                [
                    node_indices.get((node.tree_no, 2 * node.node_no), -1)
                    for node in nodes
                ]
            ),
            class_shares=np.array([node.class_shares for node in nodes], float),
        )

    def with_probabilities(self, df: DataFrame, features_col: Column) -> DataFrame:
        """Add ``probabilities`` by averaging each row's leaf class probabilities across all trees."""
        return with_predicted_probabilities(
            df, features_col, self.n_features, self._predict
        )

    def _predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        return sum(
            self.class_shares.take(self._leaves(root, feature_matrix), axis=0)
            for root in self.roots
        ) / len(self.roots)

    def _leaves(self, root: int, feature_matrix: np.ndarray) -> np.ndarray:
        leaf_indices = np.empty(feature_matrix.shape[1], np.intp)
        stack = [(root, np.arange(feature_matrix.shape[1]))]
        while stack:
            node, row_indices = stack.pop()
            if self.feature[node] < 0:
                leaf_indices[row_indices] = node
            elif len(row_indices):
                values = feature_matrix[self.feature[node]].take(row_indices)
                threshold = self.threshold[node]
                left_mask = (
                    ~(values > threshold)
                    if self.missing_left[node]
                    else values <= threshold
                )
                stack.append((self.left[node], row_indices.compress(left_mask)))
                stack.append((self.left[node] + 1, row_indices.compress(~left_mask)))
        return leaf_indices


def load_labels(spark: SparkSession, model_dir: str) -> tuple[str, ...]:
    """Load the class labels, ordered by class code."""
    classes = sorted(
        _collect_model_table(spark, model_dir, "model_classes"),
        key=lambda row: row.class_code,
    )
    if [row.class_code for row in classes] != list(range(len(classes))):
        raise ArtifactError("Class codes must run from 0 without gaps.")
    return tuple(row.label for row in classes)


def load_feature_headers(spark: SparkSession, model_dir: str) -> dict[str, str]:
    """Load the mapping from feature name to CSV header in uploaded files, in model input order."""
    features = sorted(
        _collect_model_table(spark, model_dir, "model_features"),
        key=lambda row: row.feature_no,
    )
    return {row.feature: row.csv_header for row in features}


def load_deployed(spark: SparkSession, model_dir: str) -> Classifier:
    """Load the deployed forest as a classifier that applies no scaling or imputation."""
    labels, headers, nodes = run_concurrently(
        spark,
        [
            lambda: load_labels(spark, model_dir),
            lambda: load_feature_headers(spark, model_dir),
            lambda: _collect_model_table(spark, model_dir, "forest_nodes"),
        ],
    )
    forest = DeployedForest.of(nodes, list(headers), len(labels))
    metadata = {
        "best_model_name": forest.name,
        "n_trees": len(forest.roots),
        "feature_count": len(headers),
    }
    return Classifier(
        forest, Encoding(labels, Scaler.filling_only(dict.fromkeys(headers))), metadata
    )


def _collect_model_table(
    spark: SparkSession, model_dir: str, table_name: str
) -> list[Row]:
    try:
        rows = collect_bounded(
            read_table(spark, model_dir, table_name),
            MAX_MODEL_ROWS,
            f"rows in {table_name}",
        )
    except DataError as error:
        raise ArtifactError(f"The deployed model cannot be loaded. {error}") from error
    if not rows:
        raise ArtifactError(f"The deployed model's table '{table_name}' is empty.")
    return rows
