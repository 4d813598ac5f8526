"""Check queries against hand-computed results on a small synthetic prediction log."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowlens.errors import DataError
from flowlens.plans import analytics, evaluation
from tests.builders import read_report
from tests.comparison import collect_sorted_rows

# Prediction 5 is duplicated. Record 2 is scored twice, 4 has no label, 5 is never scored and 9 is not in flows.
TABLES = {
    "flows": {
        "record_id": [1, 2, 3, 4, 5],
        "destination_ip": ["a", "a", "b", "b", "c"],
        "attack_type": ["BENIGN", " DoS", "DoS", None, "Scan"],
    },
    "predictions": {
        "prediction_id": [1, 2, 3, 4, 5, 5, 6],
        "record_id": [1, 2, 2, 4, 3, 3, 9],
        "model_name": ["m"] * 7,
        "prediction_label": [
            "BENIGN",
            "DoS",
            "Scan",
            "benign",
            "BENIGN",
            "BENIGN",
            "DoS",
        ],
        "confidence": [0.9, 0.6, 0.5, None, 0.1, 0.1, 0.1],
    },
    "model_classes": {"class_code": [0, 1, 2], "label": ["BENIGN", "DoS", "Scan"]},
    "holdout_scores": {
        "sample_id": [1, 2, 3, 4],
        "model_name": ["m"] * 4,
        "true_label": ["DoS", "BENIGN", "DoS", "BENIGN"],
        "probabilities": [[0.25, 0.75, 0], [0.5, 0.5, 0], [0.5, 0.5, 0], [1.0, 0, 0]],
    },
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_prediction_alignment(spark, tables):
    assert collect_sorted_rows(
        evaluation.check_prediction_alignment(spark, tables)
    ) == [("m", 6, 1, 5, 1, 1, 1, 1, False)]


def test_detection_rates(spark, tables):
    expected = [("m", "BENIGN", False, 1, 0, 1, 0), ("m", "DoS", True, 3, 2, 1, 2 / 3)]
    assert (
        collect_sorted_rows(evaluation.attack_detection_rates(spark, tables))
        == expected
    )


def test_confusion_matrix_normalised(spark, tables):
    cells = {
        row[1:3]: row[3:]
        for row in collect_sorted_rows(
            evaluation.confusion_matrix_normalised(spark, tables)
        )
    }
    assert len(cells) == 9
    assert cells["DoS", "BENIGN"][-3:] == (1 / 3, 1 / 2, 1 / 4)
    assert cells["Scan", "Scan"][-3:] == (0, 0, 0)


def test_host_attack_breakdown(spark, tables):
    expected = [("a", 3, 2, 2 / 3, "DoS", 1), ("b", 2, 0, 0, None, 1)]
    assert (
        collect_sorted_rows(analytics.host_attack_breakdown(spark, tables)) == expected
    )


def test_precision_recall_curve_and_auc(spark, tables):
    actual = collect_sorted_rows(
        evaluation.precision_recall_curve(spark, tables),
        "n_flagged",
        "recall",
        "precision",
        "pr_auc",
    )
    pr_auc = pytest.approx(1 / 2 + (1 + 2 / 3) / 4)
    assert actual == [
        (0, 0, 1, pr_auc),
        (1, 0.5, 1, pr_auc),
        (3, 1, 2 / 3, pr_auc),
        (4, 1, 0.5, pr_auc),
    ]


def test_curve_points_for_selected_classes(spark, tables, folder):
    points_df = evaluation.class_curve_points(
        spark, tables, folder, ["DoS", "Scan"]
    ).drop("model_name")
    assert collect_sorted_rows(points_df) == [
        ("DoS", 0, None, 0, 0, 0, 0, 1),
        ("DoS", 1, 0.75, 1, 0, 0.5, 0, 1),
        ("DoS", 3, 0.5, 2, 1, 1, 0.5, 2 / 3),
        ("DoS", 4, 0, 2, 2, 1, 1, 0.5),
    ]
    (auc_row,) = read_report(f"{folder}/class_curve_areas")
    assert (float(auc_row["roc_auc"]), float(auc_row["pr_auc"])) == pytest.approx(
        (7 / 8, 11 / 12)
    )
    with pytest.raises(DataError, match="Botnet"):
        evaluation.class_curve_points(spark, tables, folder, ["Botnet"])
