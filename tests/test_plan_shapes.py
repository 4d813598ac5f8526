"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from flowlens.plans import analytics, evaluation, preparation, scoring


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (preparation.stratified_split, {"record_id", "attack_type"}),
        (analytics.attack_share, {"prediction_id", "batch_id", "prediction_label"}),
        (
            evaluation.class_report,
            {
                "prediction_id",
                "record_id",
                "model_name",
                "prediction_label",
                "attack_type",
            },
        ),
    ],
)
def test_scans_prune_unused_columns(spark, small_tables, query, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(query(spark, small_tables))
    )
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == columns


@pytest.mark.parametrize(
    "query",
    [preparation.stratified_split, preparation.random_split, preparation.encode_labels],
)
def test_splitting_and_encoding_do_not_shuffle(spark, small_tables, query):
    assert "Exchange" not in get_physical_plan(query(spark, small_tables))


def test_confidence_filter_is_pushed_down(spark, small_tables):
    assert "LessThan(confidence,0.6)" in get_physical_plan(
        analytics.low_confidence_review(spark, small_tables)
    )


def test_scoring_udf_is_evaluated_once_when_filtering_on_its_output(
    spark, small_tables
):
    low_confidence_df = scoring.score_with_deployed_model(spark, small_tables).filter(
        "confidence < 0.6"
    )
    assert get_physical_plan(low_confidence_df).count("EvalPython") == 1
