"""Clean, profile and classify network flow records. Pass Spark configuration through spark-submit."""

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from flowlens.errors import FlowLensError
from flowlens.jobs.batch_analysis import N_BINNED_FEATURES
from flowlens.jobs.evaluation import evaluate_published
from flowlens.jobs.exploration import ExplorationSettings, explore, profile_captures
from flowlens.jobs.feature_selection import N_SELECTED, RANKING_FOREST, select_features
from flowlens.jobs.loading import open_flows
from flowlens.jobs.preprocessing import PreprocessingSettings, preprocess
from flowlens.jobs.stages import STAGES, FlowSource, RunSettings, TrainingRun
from flowlens.jobs.training import TrainingSettings, train_and_select
from flowlens.jobs.tuning import (
    N_FOLDS,
    TUNED_DEPTHS,
    TUNED_TREES,
    forest_grid,
    tune_and_refit,
)
from flowlens.jobs.upload_analysis import analyse_uploads, write_upload_report
from flowlens.jobs.upload_scoring import score_uploads
from flowlens.models.boosting import BoostingSettings
from flowlens.models.classifier import Classifier
from flowlens.models.deployed import load_deployed, load_feature_headers
from flowlens.models.forest import ForestSettings
from flowlens.models.registry import load_published
from flowlens.models.training_set import MAX_TRAINING_ROWS
from flowlens.operators.correlation import METHODS
from flowlens.operators.splits import SEED, TEST_FRACTION, VALIDATION_FRACTION
from flowlens.plans.catalogue import QUERIES, run_query
from flowlens.plans.inputs import build_training_set
from flowlens.schema import IDENTIFIER_COLUMNS, LABEL_COLUMN
from flowlens.session import build_session
from flowlens.sources.csv_files import read_lines
from flowlens.sources.tables import write_table
from flowlens.streaming.ingestion import ingest_captures

_OPTIONS = {
    "input": {
        "required": True,
        "help": "a CSV file or a folder of them; labelled flows may be a table",
    },
    "work-dir": {
        "required": True,
        "help": "the folder for a run's data, model and reports",
    },
    "data-dir": {"required": True, "help": "the folder of the train and test tables"},
    "model-dir": {"required": True, "help": "the folder of published models"},
    "report-dir": {"required": True, "help": "the folder for reports"},
    "out-dir": {"required": True, "help": "the folder for results"},
    "tables": {
        "required": True,
        "help": "the folder of the Parquet tables that the query reads",
    },
    "name": {
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "stage": {
        "choices": ["all", *STAGES],
        "default": "all",
        "help": "'all' resumes an unfinished run",
    },
    "label-column": {
        "default": LABEL_COLUMN,
        "help": "the class column, whatever its case and padding",
    },
    "identifiers": {
        "nargs": "*",
        "default": IDENTIFIER_COLUMNS,
        "help": "columns to drop where present",
    },
    "test-fraction": {
        "type": float,
        "default": TEST_FRACTION,
        "help": "the share of rows held out for testing",
    },
    "keep-duplicates": {
        "action": "store_true",
        "help": "do not drop repeated measurements",
    },
    "unstratified": {
        "action": "store_true",
        "help": "draw the test rows without regard to class",
    },
    "unscaled": {"action": "store_true", "help": "do not standardise the features"},
    "n-features": {
        "type": int,
        "default": N_SELECTED,
        "help": "how many features to keep",
    },
    "ranking-trees": {
        "type": int,
        "default": RANKING_FOREST.n_trees,
        "help": "the size of the ranking forest",
    },
    "ranking-depth": {
        "type": int,
        "default": RANKING_FOREST.max_depth,
        "help": "the depth of the ranking forest",
    },
    "forest-trees": {
        "type": int,
        "default": ForestSettings.n_trees,
        "help": "the size of the candidate forest",
    },
    "boosting-rounds": {
        "type": int,
        "default": BoostingSettings.n_rounds,
        "help": "the rounds of the boosted model",
    },
    "validation-fraction": {
        "type": float,
        "default": VALIDATION_FRACTION,
        "help": "the share that picks the winner",
    },
    "max-training-rows": {
        "type": int,
        "default": MAX_TRAINING_ROWS,
        "help": "of more rows, fit a sample of this size",
    },
    "depths": {
        "type": int,
        "nargs": "+",
        "default": TUNED_DEPTHS,
        "help": "the depths of the competing forests",
    },
    "trees": {
        "type": int,
        "default": TUNED_TREES,
        "help": "the size of the competing forests",
    },
    "folds": {
        "type": int,
        "default": N_FOLDS,
        "help": "the number of cross-validation folds",
    },
    "bin": {
        "nargs": "*",
        "default": (),
        "metavar": "HEADER",
        "help": "further columns that get a histogram",
    },
    "bin-first": {
        "type": int,
        "default": N_BINNED_FEATURES,
        "help": "how many leading numeric columns get one",
    },
    "seed": {"type": int, "default": SEED, "help": "the seed of splits and learners"},
    "correlation": {
        "choices": METHODS,
        "default": METHODS[0],
        "help": "the coefficient of the correlation matrix",
    },
    "deployed": {
        "action": "store_true",
        "help": "the model folder holds a forest as tables of nodes",
    },
    "interval": {
        "help": "keep watching at this interval, such as '1 minute', instead of stopping when caught up"
    },
}
_PREPROCESSING_OPTIONS = (
    "label-column",
    "identifiers",
    "test-fraction",
    "keep-duplicates",
    "unstratified",
    "unscaled",
)
_SELECTION_OPTIONS = ("n-features", "ranking-trees", "ranking-depth")
_TRAINING_OPTIONS = (
    "forest-trees",
    "boosting-rounds",
    "validation-fraction",
    "max-training-rows",
)

_log = logging.getLogger("flowlens")


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run the pipeline from raw flows to a published, evaluated classifier, or run a single stage."""
    load = partial(
        open_flows, spark, options.input, options.label_column, options.identifiers
    )
    source = FlowSource(
        f"{options.label_column} in {options.input} without {list(options.identifiers)}",
        load,
    )
    settings = RunSettings(
        _build_preprocessing_settings(options),
        options.n_features,
        _build_ranking_settings(options),
        _build_training_settings(options),
    )
    run = TrainingRun(spark, options.work_dir, source, settings)
    if options.stage == "all":
        run.run_all()
    else:
        run.run(options.stage)


def _preprocess(spark: SparkSession, options: Namespace) -> None:
    """Clean, encode, split and scale labelled flows."""
    flows, layout = open_flows(
        spark, options.input, options.label_column, options.identifiers
    )
    preprocess(flows, layout, options.data_dir, _build_preprocessing_settings(options))


def _select_features(spark: SparkSession, options: Namespace) -> None:
    """Rank the preprocessed features by random forest importance and select the top ones."""
    ranking = select_features(
        spark, options.data_dir, options.n_features, _build_ranking_settings(options)
    )
    ranking.show(options.n_features, truncate=False)


def _train(spark: SparkSession, options: Namespace) -> None:
    """Fit a random forest and boosted trees on the selected features and publish the better model."""
    train_and_select(
        spark, options.data_dir, options.model_dir, _build_training_settings(options)
    ).show()


def _evaluate(spark: SparkSession, options: Namespace) -> None:
    """Evaluate the published model on the test table and write its metrics and confusion matrix."""
    evaluate_published(
        spark, options.data_dir, options.model_dir, options.report_dir
    ).overall.show()


def _explore(spark: SparkSession, options: Namespace) -> None:
    """Write an exploratory report for labelled flows."""
    flows, layout = open_flows(
        spark, options.input, options.label_column, identifiers=()
    )
    explore(
        flows,
        layout,
        options.report_dir,
        ExplorationSettings(correlation_method=options.correlation),
    )


def _profile(spark: SparkSession, options: Namespace) -> None:
    """Write an exploratory report for arbitrary CSV files, inferring their schema."""
    settings = ExplorationSettings(correlation_method=options.correlation)
    profile_captures(
        spark, options.input, options.report_dir, options.label_column, settings
    ).show()


def _tune(spark: SparkSession, options: Namespace) -> None:
    """Tune random forest depth and class weights by cross-validation, then refit and publish the best model."""
    examples, scaler = build_training_set(
        *open_flows(spark, options.input, options.label_column, options.identifiers)
    )
    candidates = forest_grid(options.depths, options.trees, options.seed)
    tune_and_refit(
        examples, scaler, options.model_dir, candidates, options.folds, options.seed
    )


def _score(spark: SparkSession, options: Namespace) -> None:
    """Classify unlabelled CSV files and export them with their predictions."""
    classifier, headers = _load_model(spark, options)
    score_uploads(
        read_lines(spark, options.input, keep_unreadable=True),
        classifier,
        options.out_dir,
        headers,
    )


def _analyse(spark: SparkSession, options: Namespace) -> None:
    """Classify unlabelled CSV files and write an analysis report for each."""
    (classifier, headers), lines = _load_model(spark, options), read_lines(
        spark, options.input, keep_unreadable=True
    )
    analyse_uploads(
        lines, classifier, options.out_dir, headers, options.bin, options.bin_first
    ).show()


def _reanalyse(spark: SparkSession, options: Namespace) -> None:
    """Regenerate the 'analyse' report with different histograms, without rescoring."""
    write_upload_report(spark, options.out_dir, options.bin, options.bin_first).show()


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Incrementally ingest capture files from a landing directory into a table, loading each file once."""
    ingest_captures(
        spark, options.input, options.out_dir, interval=options.interval
    ).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query, write its rows as result.parquet and show the first of them."""
    write_table(
        run_query(spark, options.name, options.tables, options.out_dir),
        options.out_dir,
        "result",
    ).show()


_COMMANDS = {
    "run": (
        _run,
        (
            "input",
            "work-dir",
            "stage",
            *_PREPROCESSING_OPTIONS,
            *_SELECTION_OPTIONS,
            *_TRAINING_OPTIONS,
            "seed",
        ),
    ),
    "preprocess": (_preprocess, ("input", "data-dir", *_PREPROCESSING_OPTIONS, "seed")),
    "select-features": (_select_features, ("data-dir", *_SELECTION_OPTIONS, "seed")),
    "train": (_train, ("data-dir", "model-dir", *_TRAINING_OPTIONS, "seed")),
    "evaluate": (_evaluate, ("data-dir", "model-dir", "report-dir")),
    "explore": (_explore, ("input", "report-dir", "label-column", "correlation")),
    "profile": (_profile, ("input", "report-dir", "label-column", "correlation")),
    "tune": (
        _tune,
        (
            "input",
            "model-dir",
            "label-column",
            "identifiers",
            "depths",
            "trees",
            "folds",
            "seed",
        ),
    ),
    "score": (_score, ("input", "model-dir", "out-dir", "deployed")),
    "analyse": (
        _analyse,
        ("input", "model-dir", "out-dir", "deployed", "bin", "bin-first"),
    ),
    "reanalyse": (_reanalyse, ("out-dir", "bin", "bin-first")),
    "ingest": (_ingest, ("input", "out-dir", "interval")),
    "query": (_query, ("name", "tables", "out-dir")),
}


def _load_model(
    spark: SparkSession, options: Namespace
) -> tuple[Classifier, dict[str, str] | None]:
    if options.deployed:
        return load_deployed(spark, options.model_dir), load_feature_headers(
            spark, options.model_dir
        )
    return load_published(spark, options.model_dir), None


def _build_preprocessing_settings(options: Namespace) -> PreprocessingSettings:
    return PreprocessingSettings(
        test_fraction=options.test_fraction,
        seed=options.seed,
        drop_duplicates=not options.keep_duplicates,
        stratify=not options.unstratified,
        scale=not options.unscaled,
    )


def _build_ranking_settings(options: Namespace) -> ForestSettings:
    return replace(
        RANKING_FOREST,
        n_trees=options.ranking_trees,
        max_depth=options.ranking_depth,
        seed=options.seed,
    )


def _build_training_settings(options: Namespace) -> TrainingSettings:
    common_kwargs = {
        "seed": options.seed,
        "max_training_rows": options.max_training_rows,
    }
    forest_settings = ForestSettings(n_trees=options.forest_trees, **common_kwargs)
    boosting_settings = BoostingSettings(
        n_rounds=options.boosting_rounds, **common_kwargs
    )
    return TrainingSettings(
        forest_settings, boosting_settings, options.validation_fraction, options.seed
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="flowlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the data, a model or a setting is invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    try:
        options.action(build_session(f"flowlens {options.command}"), options)
    except FlowLensError as error:
        _log.error("%s", error)
        return 1
    return 0
