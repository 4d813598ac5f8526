"""Tests for queries that train a model, evaluated on held-out data."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from flowlens.jobs.upload_scoring import score_uploads
from flowlens.models.deployed import load_deployed, load_feature_headers
from flowlens.plans import scoring, streams
from flowlens.schema import FEATURES
from flowlens.sources.tables import read_table
from tests.builders import read_json
from tests.comparison import collect_sorted_rows


def compute_f1_by_label(scored_pdf):
    labels = sorted(set(scored_pdf.label))
    is_actual, is_predicted = (
        np.equal.outer(labels, list(column))
        for column in (scored_pdf.label, scored_pdf.prediction_label)
    )
    return 2 * (is_actual & is_predicted).sum(axis=1) / (
        is_actual.sum(axis=1) + is_predicted.sum(axis=1)
    ), is_actual.sum(axis=1)


def test_new_model_agrees_with_deployed_model_on_uploads(spark, medium_tables, folder):
    classifier = load_deployed(spark, medium_tables)
    headers = load_feature_headers(spark, medium_tables)
    deployed_predictions_df = score_uploads(
        read_table(spark, medium_tables, "upload_csv"), classifier, folder, headers
    )
    new_predictions = dict(
        collect_sorted_rows(
            scoring.score_uploads_with_new_model(spark, medium_tables),
            "line_id",
            "prediction_label",
        )
    )
    assert (
        np.mean(
            [
                new_predictions[row.line_id] == row.prediction_label
                for row in deployed_predictions_df.collect()
            ]
        )
        >= 0.9
    )


def test_batch_and_stream_predictions_match_labels_of_flows_with_same_features(
    spark, medium_tables
):
    batch_df = scoring.score_live_flows(spark, medium_tables)
    columns = ("event_id", "prediction_label", "confidence")
    assert collect_sorted_rows(
        streams.stream_score_trained_model(spark, medium_tables), *columns
    ) == collect_sorted_rows(batch_df, *columns)
    flows_pdf, live_pdf = (
        pd.read_parquet(f"{medium_tables}/{name}.parquet")
        for name in ("flows", "live_flows")
    )
    assert batch_df.count() == live_pdf.event_id.nunique()
    matched_pdf = live_pdf.merge(
        flows_pdf.dropna(subset=["attack_type", *FEATURES]), on=list(FEATURES)
    ).merge(batch_df.toPandas())
    assert (
        matched_pdf.prediction_label == matched_pdf.attack_type.str.strip()
    ).mean() >= 0.95
