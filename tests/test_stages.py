"""Tests for the four training stages, individually and in sequence, on synthetic flows with a known signal."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from flowlens.errors import DataError, SettingError
from flowlens.jobs import stages
from flowlens.jobs.stages import STAGES, FlowSource, RunSettings, TrainingRun
from flowlens.schema import FlowLayout
from flowlens.sources.tables import read_table, write_table
from tests.builders import (
    SYNTHETIC_FEATURES,
    make_dataframe,
    make_synthetic_columns,
    read_json,
)

LAYOUT = FlowLayout("record_id", "label", SYNTHETIC_FEATURES)


@pytest.fixture(scope="module")
def flows(spark):
    return make_dataframe(spark, **make_synthetic_columns())


def test_setting_changes_and_reruns_invalidate_downstream_stages(
    spark, folder, monkeypatch
):
    for job_name in (
        "preprocess",
        "select_features",
        "train_and_select",
        "evaluate_published",
    ):
        monkeypatch.setattr(stages, job_name, lambda *args: None)
    source = FlowSource("nothing", tuple)
    run = TrainingRun(spark, folder, source)
    with pytest.raises(DataError, match="needs the output of 'preprocess'"):
        run.run("train")
    with pytest.raises(SettingError):
        run.run("deploy")
    assert run.run_all() == run.run_all() == list(STAGES)
    run.run("train")
    assert run.run_all() == ["evaluate"]
    assert TrainingRun(
        spark, folder, source, RunSettings(n_selected=3)
    ).run_all() == list(STAGES[1:])
