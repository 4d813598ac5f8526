import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowlens.errors import DataError, SettingError
from flowlens.jobs.latest_predictions import LatestPredictionsTable
from flowlens.operators.lookup_table import LookupTable
from flowlens.schema import PREDICTION_LOG_SCHEMA
from flowlens.session import default_settings
from flowlens.sources.csv_files import read_lines
from flowlens.sources.merged_table import MergedTable
from flowlens.sources.run_metadata import model_snapshots
from flowlens.sources.tables import collect_bounded, read_table, create_small_dataframe
from flowlens.workspace import (
    checkpoint_dataframe,
    scratch_folder,
    scratch_scope,
    shared_folder,
    stored,
)
from tests.builders import make_dataframe
from tests.comparison import collect_sorted_rows


def summed(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_intermediate_results_use_configured_checkpoint_dir(spark, folder):
    session = spark.newSession()
    with default_settings(
        session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        session.conf.set("spark.checkpoint.dir", folder)
    assert all(
        urlparse(file).path.startswith(folder)
        for file in stored(session.range(3)).inputFiles()
    )
    assert checkpoint_dataframe(session.range(3)).count() == 3
    assert list(Path(folder).glob("*/rdd-*"))


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_local_session_creates_checkpoint_dir_when_unset(spark):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(
        conf={}, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert shared_folder(local_session) == shared_folder(local_session)
    assert Path(checkpoint_dirs[-1]).is_dir()


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    unscoped_dir = scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_dir = scratch_folder(spark, "inside")
    assert [
        Path(urlparse(path).path).exists() for path in (unscoped_dir, scoped_dir)
    ] == [True, False]


def test_default_settings_do_not_override_user_config(spark):
    with default_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxRecordsPerFile": "3"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "3"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"


def test_missing_table_and_oversized_collect_raise_data_error(spark, folder):
    with pytest.raises(DataError, match="flows.parquet"):
        read_table(spark, folder, "flows")
    with pytest.raises(DataError, match="at most 3 classes"):
        collect_bounded(spark.range(4), 3, "classes")


def test_merges_accumulate_across_compactions_and_are_idempotent(spark, folder):
    table = MergedTable(spark, folder, summed, fold_from=2)
    assert table.read() is None
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.merge(
            make_dataframe(spark, key=["all", f"k{batch_id}"], n=[1, 1]),
            merge_id=str(batch_id),
        )
    assert dict(collect_sorted_rows(table.read())) == {
        "all": 4,
        "k0": 1,
        "k1": 1,
        "k2": 1,
        "k3": 1,
    }


def test_compaction_skips_large_layer_and_expires_superseded_layers(
    spark, tmp_path, folder
):
    table = MergedTable(spark, folder, summed, fold_from=2)
    table.merge(spark.range(50_000).selectExpr("md5(string(id)) AS key", "0L AS n"))
    for _ in range(7):
        table.merge(make_dataframe(spark, key=["a"], n=[1]))
    assert collect_sorted_rows(table.read().selectExpr("count(1)", "sum(n)")) == [
        (50_001, 7)
    ]
    large_layer, *small_layers = sorted(tmp_path.iterdir())
    assert large_layer.name == "v00000001" and len(small_layers) <= 3
    assert all(
        spark.read.parquet(str(layer / "rows")).count() == 1 for layer in small_layers
    )


def test_layers_from_previous_run_are_retained(spark, tmp_path, folder):
    MergedTable(spark, folder, summed).merge(make_dataframe(spark, key=["a"], n=[1]))
    table = MergedTable(spark, folder, summed, fold_from=2)
    for _ in range(4):
        table.merge(make_dataframe(spark, key=["a"], n=[1]))
    assert [path.name[-1] for path in sorted(tmp_path.iterdir())] == [
        "1",
        "3",
        "4",
        "5",
    ]


def test_lookup_join_prunes_bucket_partitions(spark):
    lookup = LookupTable(
        spark.range(400).selectExpr("id AS key", "id * 2 AS double"),
        "key",
        bucket_rows=20,
    )
    joined_df = lookup.join(
        make_dataframe(spark, key=[7, 7, 999], n=[1, 2, 3]).selectExpr(
            "int(key) AS key", "n"
        )
    )
    assert collect_sorted_rows(joined_df, "key", "double", "n") == [
        (7, 14, 1),
        (7, 14, 2),
    ]
    assert re.search(
        r"PartitionFilters: \[bucket#\w+ IN \(\d+,\d+\)\]",
        joined_df._jdf.queryExecution().toString(),
    )


def test_readers_do_not_modify_session_config(spark, small_tables, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    (tmp_path / "a.csv").write_text("x")
    read_table(session, small_tables, "flows")
    read_lines(session, str(tmp_path))
    assert session.conf.getAll == original_conf


def test_failed_merge_leaves_table_readable_and_can_be_retried(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), summed)
    table.merge(make_dataframe(spark, key=["a"], n=[1]))
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(9).selectExpr(
                "'a' AS key", "if(id = 8, raise_error('stop'), id) AS n"
            )
        )
    # Simulate a crash after a version is moved into place but before it is committed.
    (tmp_path / "v00000002" / "rows").mkdir(parents=True)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.merge(make_dataframe(spark, key=["a"], n=[2]))
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_older_prediction_does_not_overwrite_newer(spark, folder):
    def make_daily_log(day, *predictions):
        rows = [
            (
                prediction_id,
                1,
                record_id,
                "m",
                datetime(2025, 3, day),
                "DoS",
                confidence,
            )
            for prediction_id, record_id, confidence in predictions
        ]
        return create_small_dataframe(spark, rows, PREDICTION_LOG_SCHEMA)

    newer_df = make_daily_log(5, (1, 10, 0.9), (2, 10, None))
    older_df = make_daily_log(4, (9, 10, 0.8), (8, 11, 0.7))
    table = LatestPredictionsTable(spark, folder)
    for log_df in (newer_df, older_df, older_df):
        table.merge(log_df)
    assert collect_sorted_rows(
        table.read(), "record_id", "prediction_id", "confidence"
    ) == [(10, 2, None), (11, 8, 0.7)]


def test_metadata_parsing_keeps_last_duplicate_key_and_rejects_nan(spark):
    documents = [
        '{"best_model_name": "a", "best_model_name": "b"}',
        '{"validation_metrics": {"accuracy": NaN}}',
    ]
    snapshots_df = model_snapshots(make_dataframe(spark, metadata_json=documents))
    assert collect_sorted_rows(snapshots_df, "available", "model_name") == [
        (False, None),
        (True, "b"),
    ]


def test_metadata_parsing_rejects_trailing_content(spark):
    snapshots_df = model_snapshots(
        make_dataframe(
            spark, metadata_json=["{}] x", "{},{}", '{},"a"]', "{} {}", " {}\n"]
        )
    )
    assert collect_sorted_rows(snapshots_df, "available") == [(False,)] * 4 + [(True,)]
