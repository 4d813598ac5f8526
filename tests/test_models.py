import json
from dataclasses import replace

import numpy as np
import pytest

from flowlens.errors import ArtifactError
from flowlens.models.deployed import load_deployed
from flowlens.models.training_set import TrainingSet
from flowlens.operators.labels import class_counts
from flowlens.operators.scaling import Scaler
from tests.builders import SYNTHETIC_FEATURES, make_dataframe, make_synthetic_columns
from tests.odd_tables import make_deployed_model_tables, write_rows

IMPUTE_ONLY_SCALER = Scaler.filling_only(
    {"size": 100.0, "rate": 25.0, "noise": 0.0, "constant": 0.1}
)


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of(
        make_dataframe(spark, **make_synthetic_columns()),
        "record_id",
        SYNTHETIC_FEATURES,
    )


@pytest.fixture(scope="module")
def unseen(spark):
    return make_dataframe(spark, **make_synthetic_columns(seed=9))


def fit_reference_tree(bins, gradients, hessians, max_depth):
    """Fit one tree by exhaustive split search on the rows, and return its splits and per-row leaf values."""

    def score_leaf(mask):
        return (
            gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)
            if hessians[mask].sum() >= 1
            else -np.inf
        )

    leaf_ids = np.zeros(len(gradients), int)
    splits = []
    next_level = [0]
    for _ in range(max_depth):
        level, next_level = sorted(next_level), []
        for leaf in level:
            in_leaf = leaf_ids == leaf
            right_masks = {
                (feature, cut): bins[feature] > cut
                for feature in range(len(bins))
                for cut in range(bins.max())
            }
            gains = {
                split: round(
                    score_leaf(in_leaf & right)
                    + score_leaf(in_leaf & ~right)
                    - score_leaf(in_leaf),
                    9,
                )
                for split, right in right_masks.items()
            }
            if gains[best_split := max(gains, key=gains.get)] > 1e-6:
                splits.append((leaf, *best_split))
                leaf_ids[in_leaf & right_masks[best_split]] = len(splits)
                next_level += [leaf, len(splits)]
    return (
        splits,
        (
            -0.1
            * np.bincount(leaf_ids, gradients)
            / (np.bincount(leaf_ids, hessians) + 1)
        )[leaf_ids],
    )


def corrupt_model_file(model_dir, file_name, content):
    path = model_dir / "v00000001" / file_name
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    path.unlink() if content is None else path.write_text(content)


@pytest.mark.parametrize(
    ("table", "change", "message"),
    [
        ("model_features", lambda rows: None, "absent"),
        ("model_features", lambda rows: rows[1:], "unlisted features"),
        ("model_classes", lambda rows: rows[1:], "without gaps"),
        ("model_classes", lambda rows: rows[:-1], "class shares"),
        ("forest_nodes", lambda rows: rows[:2], "lacks a root or a child"),
    ],
)
def test_inconsistent_deployed_model_is_rejected(
    spark, tmp_path, table, change, message
):
    tables = make_deployed_model_tables()
    for name, rows in (tables | {table: change(tables[table])}).items():
        if rows:
            write_rows(tmp_path, name, rows)
    with pytest.raises(ArtifactError, match=message):
        load_deployed(spark, str(tmp_path))
