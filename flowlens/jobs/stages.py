"""Run the four training stages in one working directory, resuming after an interruption.

The directory holds ``data/``, ``model/``, ``reports/`` and a state file that records the completed stages.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowlens.errors import DataError, SettingError
from flowlens.functions.sql import literal, quoted
from flowlens.jobs.evaluation import evaluate_published
from flowlens.jobs.feature_selection import N_SELECTED, RANKING_FOREST, select_features
from flowlens.jobs.preprocessing import (
    SPLITS,
    PreprocessingSettings,
    SplitTable,
    preprocess,
)
from flowlens.jobs.training import TrainingSettings, train_and_select
from flowlens.models.forest import ForestSettings
from flowlens.models.registry import load_published
from flowlens.operators.splits import stratified_split
from flowlens.schema import FlowLayout
from flowlens.sources.storage import StoragePath
from flowlens.workspace import scratch_scope

STAGES = ("preprocess", "select-features", "train", "evaluate")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FlowSource:
    """A source of raw labelled flows, loaded only if preprocessing has to run. ``name`` identifies the input."""

    name: str
    load: Callable[[], tuple[DataFrame, FlowLayout]]


@dataclass(frozen=True)
class RunSettings:
    preprocessing: PreprocessingSettings = PreprocessingSettings()
    n_selected: int = N_SELECTED
    ranking_forest: ForestSettings = RANKING_FOREST
    training: TrainingSettings = TrainingSettings()


class TrainingRun:
    """A pipeline from raw flows to a published, evaluated classifier. Each stage reads the previous one's output."""

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        source: FlowSource,
        settings: RunSettings = RunSettings(),
    ):
        self._spark = spark
        self._source = source
        self._settings = settings
        self._ledger = StoragePath(spark, work_dir) / "finished_stages.json"
        self.data_dir, self.model_dir, self.report_dir = (
            f"{work_dir}/{name}" for name in ("data", "model", "reports")
        )

    def run_all(self) -> list[str]:
        """Resume from the first stage that is incomplete or whose settings changed, and return the stages that ran.

        After a complete run there is nothing to resume, so all stages run again on the current input.
        """
        completed = self._finished()
        start_index = next(
            (
                i
                for i, stage in enumerate(STAGES)
                if completed.get(stage) != self._recipe(stage)
            ),
            0,
        )
        for stage in STAGES[start_index:]:
            self.run(stage)
        return list(STAGES[start_index:])

    def run(self, stage: str) -> None:
        """Run one stage, invalidating all downstream stages as soon as it starts."""
        if stage not in STAGES:
            raise SettingError(f"The stage must be one of {STAGES}, got '{stage}'.")
        upstream_stages = STAGES[: STAGES.index(stage)]
        completed = self._finished()
        if incomplete := [name for name in upstream_stages if name not in completed]:
            raise DataError(
                f"Stage '{stage}' needs the output of '{incomplete[0]}', which has not finished."
            )
        upstream_state = {name: completed[name] for name in upstream_stages}
        self._ledger.write_json(upstream_state)
        _log.info("Running stage '%s'.", stage)
        with scratch_scope():
            self._perform(stage)
        self._ledger.write_json(upstream_state | {stage: self._recipe(stage)})

    def predictions(self) -> DataFrame:
        """Return the published model's prediction for every cleaned record, along with the record's ``split``."""
        classifier = load_published(self._spark, self.model_dir)
        settings = self._settings.training
        train, test = (
            SplitTable.read(self._spark, self.data_dir, f"{name}_selected")
            for name in SPLITS
        )
        train_val_df = stratified_split(
            train.rows,
            train.key,
            settings.validation_fraction,
            settings.seed,
            "validation",
        )
        scored_df = classifier.score(
            train_val_df.unionByName(test.rows.withColumn("split", lit("test"))),
            prepared=True,
        )
        model_name = f"{literal(classifier.ensemble.name)} AS model_name"
        return scored_df.selectExpr(
            quoted(train.key),
            "label",
            "split",
            model_name,
            "prediction_label",
            "confidence",
        )

    def _perform(self, stage: str) -> None:
        spark, settings = self._spark, self._settings
        match stage:
            case "preprocess":
                preprocess(*self._source.load(), self.data_dir, settings.preprocessing)
            case "select-features":
                select_features(
                    spark, self.data_dir, settings.n_selected, settings.ranking_forest
                )
            case "train":
                train_and_select(
                    spark, self.data_dir, self.model_dir, settings.training
                )
            case "evaluate":
                evaluate_published(
                    spark, self.data_dir, self.model_dir, self.report_dir
                )

    def _recipe(self, stage: str) -> dict:
        """Return the configuration that a stage's output depends on, excluding upstream stages."""
        settings = self._settings
        return {
            "preprocess": {
                "source": self._source.name,
                **asdict(settings.preprocessing),
            },
            "select-features": {
                "n_selected": settings.n_selected,
                **asdict(settings.ranking_forest),
            },
            "train": asdict(settings.training),
            "evaluate": {},
        }[stage]

    def _finished(self) -> dict[str, dict]:
        try:
            return self._ledger.read_json() if self._ledger.exists() else {}
        except ValueError:
            _log.warning(
                "%s was cut off, so no stage counts as finished.", self._ledger
            )
            return {}
