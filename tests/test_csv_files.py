"""Tests for reading and writing CSV directories. The files are synthetic, and some are intentionally malformed."""

from pathlib import Path

import pytest

from flowlens.errors import ArtifactError, DataError
from flowlens.jobs.loading import load_captures, open_flows
from flowlens.schema import FlowLayout
from flowlens.session import default_settings
from flowlens.sources.captures import parse_captures
from flowlens.sources.csv_files import read_lines, write_csv_files
from flowlens.sources.uploads import validate_uploads, parse_uploads
from tests.builders import INF, make_csv_lines
from tests.comparison import collect_sorted_rows

LAYOUT = FlowLayout(
    "line_id", "attack_type", ("flow_bytes_s", "idle_max"), ("protocol",)
)
UNREADABLE_FILE_NAMES = ("_b.csv", ".c.csv", "mon 10:30.csv")


@pytest.mark.parametrize("shelf_files", [1, 2])
def test_line_order_is_preserved_across_splits_and_files(
    spark, tmp_path, monkeypatch, shelf_files
):
    monkeypatch.setattr("flowlens.sources.csv_files.SHELF_FILES", shelf_files)
    lines = [f"line {i}" if i % 9 else "" for i in range(1, 3000)]
    (tmp_path / "b [1]+%.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "a.csv").write_text("only")
    (tmp_path / "notes.txt").write_text("ignored")
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = collect_sorted_rows(read_lines(spark, str(tmp_path), ".csv"))
    assert actual == [(1, "a.csv", 1, "only")] + [
        (i + 1, "b [1]+%.csv", i, text) for i, text in enumerate(lines, 1)
    ]


def test_same_named_files_in_partition_directories_are_read_separately(spark, tmp_path):
    for day in (1, 2):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "a.csv").write_text(f"header {day}")
    actual = collect_sorted_rows(read_lines(spark, str(tmp_path), ".csv"))
    assert actual == [
        (1, "day=1/a.csv", 1, "header 1"),
        (2, "day=2/a.csv", 1, "header 2"),
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    input_dir = tmp_path / "drop"
    input_dir.mkdir()
    header = "\ufeff Flow Bytes/s,Src IP,Protocol,ATTACK TYPE,Idle Max"
    (input_dir / "mon.csv").write_bytes(
        f'{header}\r\n1.5e1,"a,b",TCP," D""oS ",-Infinity\r\n\r\n'.encode()
    )
    (input_dir / "tue.csv").write_text(
        "attack type,idle max,Idle Max\nNone,1d,7\nBENIGN\nBENIGN,NaN,7\nDoS,+2.,7\n"
    )
    captures_df = load_captures(
        read_lines(spark, str(input_dir), ".csv"), str(tmp_path), LAYOUT
    )
    assert collect_sorted_rows(captures_df.drop("line_id")) == [
        ("mon.csv", 2, "TCP", ' D"oS ', 15.0, -INF),
        ("tue.csv", 2, None, None, None, None),
        ("tue.csv", 3, None, "BENIGN", None, None),
        ("tue.csv", 4, None, "BENIGN", None, None),
        ("tue.csv", 5, None, "DoS", None, 2.0),
    ]
    assert open_flows(spark, f"{tmp_path}/captured_flows.parquet")[1] == LAYOUT
    assert (
        open_flows(spark, f"{input_dir}/mon.csv", " Attack Type", ["Src IP"])[1]
        == LAYOUT
    )


def test_read_lines_raises_on_missing_path_or_no_csv_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("no records")
    with pytest.raises(DataError, match="does not exist"):
        read_lines(spark, f"{tmp_path}/absent", ".csv")
    with pytest.raises(DataError, match="no .csv files"):
        read_lines(spark, str(tmp_path), ".csv")


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        (["Attack Type", "DoS,1"], "'bad.csv' is unparsable"),
        (["Attack Type", '"DoS'], "'bad.csv' is unparsable"),
        (['"Attack Type', "DoS"], "'bad.csv' is unparsable"),
        (["Attack Type", ""], "no rows"),
        (["Idle Max", "1"], "label column"),
    ],
)
def test_invalid_captures_raise_descriptive_errors(spark, lines, message):
    with pytest.raises(DataError, match=message):
        parse_captures(make_csv_lines(spark, {"bad.csv": lines}), LAYOUT)


def test_parse_uploads_requires_features(spark):
    with pytest.raises(ArtifactError):
        parse_uploads(make_csv_lines(spark, {"a.csv": ["x", "1"]}), [])


@pytest.mark.parametrize("name", UNREADABLE_FILE_NAMES)
def test_read_lines_reports_file_names_spark_cannot_read(spark, tmp_path, name):
    for file_name in ("a.csv", name, "_SUCCESS"):
        (tmp_path / file_name).write_text("x\n1")
    with pytest.raises(DataError, match=rf"Rename \['{name}'\]"):
        read_lines(spark, str(tmp_path), ".csv")


def test_every_upload_gets_a_validation_status(spark, tmp_path):
    for name in ("a.csv", *UNREADABLE_FILE_NAMES):
        (tmp_path / name).write_text("x\n1")
    (tmp_path / "empty.csv").touch()
    validation_df = validate_uploads(
        *parse_uploads(read_lines(spark, str(tmp_path), keep_unreadable=True), ["x"])
    )
    expected = {"a.csv": "ok", "empty.csv": "no_rows"} | dict.fromkeys(
        UNREADABLE_FILE_NAMES, "unreadable_name"
    )
    assert dict(collect_sorted_rows(validation_df, "file_name", "status")) == expected


def read_part_files(export_dir):
    (partition_dir,) = Path(export_dir).glob("file=*")
    return [
        part.read_bytes().decode().split("\n")[:-1]
        for part in sorted(partition_dir.glob("part-*.csv"))
    ]


def test_export_writes_lines_verbatim_in_ordered_parts_and_overwrites_previous_output(
    spark, folder
):
    lines = [' a,"b ""c"""', "#1,\\", "2,é ", "3,\0\t", '"4",', "5,\rx"]
    write_csv_files(make_csv_lines(spark, {"old.csv": ["x", "1"]}), folder, "export")
    path = write_csv_files(
        make_csv_lines(spark, {"../ü b.csv": lines}).repartition(3),
        folder,
        "export",
        part_lines=2,
    )
    assert read_part_files(path) == [
        lines[:3],
        [lines[0], *lines[3:5]],
        [lines[0], "", lines[5], ""],
    ]


def test_large_file_round_trips_through_read_and_export(spark, tmp_path, folder):
    numbers = [str(number) for number in range(2, 250_001)]
    (tmp_path / "long.csv").write_text("\n".join(["line", *numbers]))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "300k"}):
        lines_df = read_lines(spark, f"{folder}/long.csv")
    assert lines_df.filter("line_text != string(line_no)").select(
        "line_no"
    ).collect() == [(1,)]
    parts = read_part_files(write_csv_files(lines_df, folder, "export"))
    assert [part[0] for part in parts] == ["line"] * 3
    assert [line for part in parts for line in part[1:]] == numbers
