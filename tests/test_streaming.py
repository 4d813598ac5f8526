"""Streams give the batch answer, however their input is cut and wherever they are stopped."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flowlens.errors import DataError
from flowlens.models.deployed import load_deployed
from flowlens.plans import streams, streams_sql
from flowlens.schema import LIVE_FEED_SCHEMA, FlowLayout
from flowlens.streaming.feeds import read_feed
from flowlens.streaming.ingestion import ingest_captures
from flowlens.streaming.scoring import select_alerts
from flowlens.streaming.sinks import append_to_table, table_folder
from tests.comparison import assert_same_table, run_duckdb_query, collect_sorted_rows
from tests.odd_tables import write_edge_case_tables

SQL_BY_STREAM = {
    streams.stream_deployed_model_alerts: streams_sql.ALERTS,
    streams.stream_attack_share: streams_sql.HOURLY_CLASS_SHARES,
    streams.stream_confusion_matrix: streams_sql.RUNNING_CONFUSION,
    streams.stream_feature_statistics: streams_sql.DAILY_FEATURE_STATISTICS,
    streams.stream_remove_duplicates: streams_sql.DISTINCT_MEASUREMENTS,
}
SOURCE_FILES = ("live_flows.parquet", "predictions.parquet")
LAYOUT = FlowLayout("line_id", "attack_type", ("idle_max",))


@pytest.fixture(scope="module")
def whole(tmp_path_factory):
    folder = tmp_path_factory.mktemp("whole")
    write_edge_case_tables(folder)
    return folder


@pytest.fixture
def arriving(whole, tmp_path_factory):
    """The same tables, but with empty folders for the two feeds."""
    folder = tmp_path_factory.mktemp("arriving")
    for table in whole.iterdir():
        if table.name in SOURCE_FILES:
            (folder / table.name).mkdir()
        else:
            (folder / table.name).write_bytes(table.read_bytes())
    return folder


def delete_last_commit(out_dir):
    """Leave the checkpoint as a stop does that comes after a batch's output but before its commit."""
    commit = max(
        out_dir.rglob("checkpoint/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("query", SQL_BY_STREAM, ids=lambda query: query.__name__)
def test_a_stopped_stream_neither_loses_nor_doubles_rows(
    spark, whole, arriving, tmp_path, query
):
    def deliver(name, start, end):
        for feed in SOURCE_FILES:
            table = pq.read_table(whole / feed)
            pq.write_table(
                table[int(start * len(table)) : int(end * len(table))],
                arriving / feed / name,
            )

    deliver("first.parquet", 0.4, 1)
    query(spark, str(arriving), str(tmp_path))
    delete_last_commit(tmp_path)
    deliver("overlapping.parquet", 0, 0.6)
    assert_same_table(
        query(spark, str(arriving), str(tmp_path)),
        run_duckdb_query(str(whole), SQL_BY_STREAM[query]),
    )


@pytest.mark.parametrize(
    "query", [streams.stream_attack_share, streams.stream_deployed_model_alerts]
)
def test_a_feed_without_files_gives_an_empty_table(spark, arriving, query):
    assert query(spark, str(arriving)).count() == 0


@pytest.mark.parametrize("name", ["a first.parquet", "z last.parquet"])
def test_a_feed_that_lacks_a_model_feature_fails_before_it_starts(
    spark, whole, arriving, name
):
    complete = pq.read_table(whole / SOURCE_FILES[0])
    pq.write_table(complete, arriving / SOURCE_FILES[0] / "complete.parquet")
    pq.write_table(
        complete.drop_columns(["flow_bytes_s", "flow_duration", "idle_min"]),
        arriving / SOURCE_FILES[0] / name,
    )
    with pytest.raises(
        DataError,
        match=rf"'{name}' lacks the features \['flow_duration', 'flow_bytes_s'\]",
    ):
        streams.stream_deployed_model_alerts(spark, str(arriving))


def test_a_late_file_that_lacks_a_feature_stops_the_stream(
    spark, whole, arriving, folder
):
    complete = pq.read_table(whole / SOURCE_FILES[0])
    pq.write_table(complete, arriving / SOURCE_FILES[0] / "complete.parquet")
    classifier = load_deployed(spark, str(whole))
    feed = read_feed(
        spark, str(arriving / SOURCE_FILES[0]), LIVE_FEED_SCHEMA, classifier.features
    )
    pq.write_table(
        complete.drop_columns(["flow_bytes_s"]),
        arriving / SOURCE_FILES[0] / "late.parquet",
    )
    with pytest.raises(
        StreamingQueryException,
        match=r"'late.parquet' lacks the features \['flow_bytes_s'\]",
    ):
        append_to_table(select_alerts(feed, classifier), folder).awaitTermination()


def test_each_capture_file_is_loaded_once_and_a_broken_one_is_named(spark, tmp_path):
    landing = tmp_path / "landing"
    out_dir = tmp_path / "out"
    landing.mkdir()

    def ingest(files):
        for name, content in files.items():
            (landing / name).write_text(content)
        ingest_captures(
            spark, str(landing), str(out_dir), LAYOUT, files_per_batch=1
        ).awaitTermination()
        return collect_sorted_rows(
            spark.read.parquet(table_folder(str(out_dir))).drop("load_no")
        )

    monday = [(2, "mon day.csv", 2, "DoS", None), (4, "mon day.csv", 4, "DoS", 2.0)]
    assert (
        ingest(
            {
                "mon day.csv": "Attack Type,Idle Max\n DoS ,inf\n\nDoS,2",
                "notes.txt": 'a\n"b',
            }
        )
        == monday
    )
    delete_last_commit(out_dir)
    *again, tuesday = ingest({"tue.csv": "idle max\n3", "wed.csv": ""})
    assert (again, tuesday[1:]) == (monday, ("tue.csv", 2, None, 3.0))
    with pytest.raises(StreamingQueryException, match="'broken.csv' is unparsable"):
        ingest({"broken.csv": "Idle Max\n1,2"})
    with pytest.raises(DataError, match="_hidden.csv"):
        ingest({"_hidden.csv": "Idle Max\n1"})
