"""Tests for the output files written by the report jobs and the CLI."""

from collections import Counter

import pandas as pd
import pytest

from flowlens.cli import main
from flowlens.errors import DataError
from flowlens.jobs.batch_analysis import analyse_batches
from flowlens.jobs.exploration import profile_captures
from flowlens.jobs.upload_analysis import analyse_uploads, write_upload_report
from flowlens.jobs.upload_scoring import score_uploads
from flowlens.models.deployed import load_deployed
from flowlens.plans import analytics, profiling
from flowlens.schema import FEATURES
from flowlens.sources.tables import read_table
from tests.builders import (
    make_csv_lines,
    make_synthetic_columns,
    read_json,
    read_report,
)
from tests.odd_tables import HEADERS, write_edge_case_tables


def test_eda_report_writes_data_for_every_chart(spark, small_tables, tmp_path):
    profiling.eda_report(spark, small_tables, str(tmp_path))
    row_counts = {
        section.name: len(read_report(section)) for section in tmp_path.iterdir()
    }
    assert row_counts.pop("missing_values") > 0
    assert row_counts == {
        "overview": 1,
        "class_distribution": 7,
        "correlations": 40 * 40,
        "histograms": 12 * 50,
        "density_curves": 12 * 200,
        "boxplots": 6 * 7,
    }


def test_batch_report_covers_every_batch(spark, small_tables, tmp_path):
    batches = analytics.analyse_predictions(
        spark, small_tables, str(tmp_path)
    ).collect()
    batch_ids_with_input = {
        str(batch.batch_id) for batch in batches if batch.n_with_input
    }
    assert len(read_report(tmp_path / "breakdown")) == len(batches)
    n_binned = sum(
        int(row["n_values"]) for row in read_report(tmp_path / "confidence_histograms")
    )
    assert n_binned == sum(sum(batch.confidence_bins or ()) for batch in batches)
    assert {
        row["batch_id"] for row in read_report(tmp_path / "feature_histograms")
    } == batch_ids_with_input
    pair_counts = Counter(
        row["batch_id"] for row in read_report(tmp_path / "feature_correlations")
    )
    assert pair_counts == dict.fromkeys(batch_ids_with_input, 48 * 47 // 2)


def test_batch_histograms_include_only_requested_features(spark, small_tables):
    histograms_df = analytics.batch_feature_histograms(
        spark, small_tables, ["idle_max"]
    )
    assert {row.feature for row in histograms_df.collect()} == {"idle_max"}


def test_batch_report_requires_predictions(spark, small_tables, folder):
    predictions_df, flows_df = (
        read_table(spark, small_tables, name) for name in ("predictions", "flows")
    )
    with pytest.raises(DataError, match="no rows"):
        analyse_batches(predictions_df.where("false"), flows_df, FEATURES, folder)
    with pytest.raises(DataError, match="prediction_label"):
        analyse_batches(
            predictions_df.drop("prediction_label"), flows_df, FEATURES, folder
        )


def test_uploads_are_validated_independently_and_exported_with_original_columns(
    spark, tmp_path, folder
):
    write_edge_case_tables(tmp_path)
    scored_df = score_uploads(
        read_table(spark, folder, "upload_csv"),
        load_deployed(spark, folder),
        folder,
        HEADERS,
    )
    expected_counts = {
        "plain.csv": 12,
        "é windows.csv": 2,
        "dirty.csv": 4,
        "twice.csv": 1,
    }
    assert Counter(row.file_name for row in scored_df.collect()) == expected_counts
    assert {
        row["file_name"]: int(row["n_records"])
        for row in read_report(tmp_path / "summary")
    } == expected_counts
    assert sum(
        float(row["share"]) for row in read_report(tmp_path / "class_shares")
    ) == pytest.approx(len(expected_counts))

    rejected = {row["file_name"]: row for row in read_report(tmp_path / "rejected")}
    assert {name: row["status"] for name, row in rejected.items()} == {
        "words.csv": "non_numeric",
        "header only.csv": "no_rows",
        "blank header.csv": "missing_features",
        "padded.csv": "missing_features",
        "long line.csv": "unparsable",
        "open quote.csv": "unparsable",
    }
    assert (
        rejected["padded.csv"]["missing_features"]
        == "Flow Duration; Flow Bytes/s; Idle, max"
    )

    exported = read_report(tmp_path / "scored")
    assert len(exported) == sum(expected_counts.values())
    assert [list(row.values()) for row in exported if "Note" in row] == [
        ['a,"b"', "3", "-1", "9", "DDoS", str(1.25 / 3)],
        ["x", ".5", "", "", "BENIGN", "0.75"],
    ]


def test_upload_report_uses_numeric_columns_of_each_file(spark, tmp_path, folder):
    write_edge_case_tables(tmp_path)
    header = 'Note, Extra,Flow Duration,Flow Bytes/s,"Idle, max",Flow Duration'
    files = {
        "a.csv": [
            header,
            "x,1,9,-1,3,x",
            "x,2,9,-1,3",
            "y,4,NA,inf,.5",
            "",
            "y,,NA,inf,.5",
        ],
        "b.csv": ['Flow Duration,Flow Bytes/s,"Idle, max"', ",,.5"],
        "c.csv": ["Flow Duration", "1"],
    }
    report_a, report_b = sorted(
        analyse_uploads(
            make_csv_lines(spark, files), load_deployed(spark, folder), folder, HEADERS
        ).collect()
    )
    assert report_a[:6] == ("a.csv", 2, 2, 0.5, 2, [2, *[0] * 18, 2])
    assert report_a.numeric_columns == [
        " Extra",
        "Flow Duration",
        "Flow Bytes/s",
        "Idle, max",
    ]
    assert report_a.feature_bins[" Extra"] == [
        int(bin_index in (0, 10, 29)) for bin_index in range(30)
    ]
    assert report_a.feature_bins["Flow Bytes/s"] == [2, *[0] * 29]
    extra_idle_corr = pytest.approx(-2.5 / 7**0.5)
    assert report_a.correlations == [
        1,
        None,
        None,
        extra_idle_corr,
        *[None] * 8,
        extra_idle_corr,
        None,
        None,
        1,
    ]
    assert (
        report_b.n_benign,
        report_b.feature_bins["Flow Duration"],
        report_b.correlations,
    ) == (1, [0] * 30, [None] * 9)
    assert [row["file_name"] for row in read_report(tmp_path / "rejected")] == ["c.csv"]
    assert len(read_report(tmp_path / "feature_correlations")) == 16 + 9

    regenerated_reports = write_upload_report(
        spark, folder, ["Idle, max", "Note"], n_first=0
    ).collect()
    assert [list(row.feature_bins) for row in regenerated_reports] == [
        ["Idle, max"]
    ] * 2
    assert {
        row["column_name"] for row in read_report(tmp_path / "feature_histograms")
    } == {"Idle, max"}


def test_profile_captures_infers_schema(spark, tmp_path, folder):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/mon.csv").write_text(
        "Line No, Rate/s,Idle Max,Attack Type\n1,2,a,DoS\n1,2.0,a,DoS\n1,inf,7, DoS"
    )
    (tmp_path / "drop/tue.csv").write_text("RATE/S,Unused,attack type\n8,NA")
    profiles = {
        row.column_name: row[1:]
        for row in profile_captures(spark, f"{folder}/drop", folder).collect()
    }
    assert profiles == {
        "line_no": (True, 1, 0, [3, *[0] * 49], None, 4, 1),
        "rate_s": (True, 0, 12, [2, *[0] * 48, 1], None, 4, 1),
        "idle_max": (False, 1, None, None, None, 4, 1),
        "attack_type": (False, 1, None, None, {"DoS": 2, " DoS": 1}, 4, 1),
        "unused": (True, 4, None, None, None, 4, 1),
    }


def test_profile_captures_without_numeric_or_label_columns(spark, tmp_path, folder):
    (tmp_path / "hosts.csv").write_text("Host,\na,b")
    profiles = profile_captures(spark, f"{folder}/hosts.csv", folder).collect()
    assert sorted(row[:3] for row in profiles) == [("", False, 0), ("host", False, 0)]


@pytest.fixture
def captures(spark, tmp_path):
    """Return a directory of two synthetic daily CSV files with different column order and header formatting."""
    landing_dir = tmp_path / "drop"
    flows_pdf = pd.DataFrame(make_synthetic_columns()).rename(
        columns={"record_id": "Flow ID"}
    )
    landing_dir.mkdir()
    flows_pdf[:300].to_csv(landing_dir / "mon.csv", index=False)
    flows_pdf[300:].iloc[:, ::-1].rename(
        columns=lambda name: f" {name.upper()}"
    ).to_csv(landing_dir / "tue.csv", index=False)
    return landing_dir


def test_cli_trains_evaluates_and_scores_end_to_end(captures, tmp_path):
    small_model_args = (
        "--n-features 2 --ranking-trees 5 --forest-trees 5 --boosting-rounds 3"
    )
    assert (
        main(
            f"run --input {captures} --work-dir {tmp_path} --label-column Label {small_model_args}".split()
        )
        == 0
    )
    path_args = f"--data-dir {tmp_path}/data --model-dir {tmp_path}/model --report-dir {tmp_path}"
    assert main(f"evaluate {path_args}".split()) == 0
    assert read_json(tmp_path / "evaluation_metrics.json") == read_json(
        tmp_path / "reports/evaluation_metrics.json"
    )
    assert (
        main(
            f"score --input {captures}/mon.csv --model-dir {tmp_path}/model --out-dir {tmp_path}".split()
        )
        == 0
    )
    exported_pdf = pd.DataFrame(read_report(tmp_path / "scored"))
    assert len(exported_pdf) == 300
    assert (exported_pdf.prediction_label == exported_pdf.label).mean() >= 0.95


def test_cli_tunes_model_and_analyses_uploads(captures, tmp_path):
    path_args = f"--input {captures} --model-dir {tmp_path}/model"
    assert (
        main(
            f"tune {path_args} --label-column Label --depths 3 --trees 3 --folds 2".split()
        )
        == 0
    )
    assert (
        main(
            f"analyse {path_args} --out-dir {tmp_path} --bin-first 0 --bin rate".split()
        )
        == 0
    )
    assert (
        sum(
            int(row["n_values"]) for row in read_report(tmp_path / "feature_histograms")
        )
        == 300
    )


def test_cli_explore_requires_valid_label_column(captures, tmp_path, caplog):
    command = f"explore --input {captures} --report-dir {tmp_path} --correlation spearman".split()
    assert main(command) == 1
    assert "label column 'attack_type'" in caplog.text
    assert main([*command, "--label-column", "label"]) == 0
    assert read_report(tmp_path / "overview")[0]["n_rows"] == "600"


@pytest.mark.parametrize(
    ("name", "also_written"),
    [("class_weights", []), ("confusion_matrix", ["confusion_matrix"])],
)
def test_cli_runs_predefined_queries(spark, small_tables, tmp_path, name, also_written):
    assert (
        main(
            [
                "query",
                "--name",
                name,
                "--tables",
                small_tables,
                "--out-dir",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        *also_written,
        "result.parquet",
    ]
    assert len(pd.read_parquet(tmp_path / "result.parquet")) > 0
