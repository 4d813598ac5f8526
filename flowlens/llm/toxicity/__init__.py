"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct

from flowlens.functions.sql import quoted
from flowlens.llm.samples import sample_labelled_docs
from flowlens.llm.texts import to_list_array, with_computed_columns
from flowlens.llm.toxicity.features import extract_features
from flowlens.llm.toxicity.lexicon import Lexicon, learn_lexicons
from flowlens.sources.tables import create_small_dataframe
from flowlens.workspace import scratch_scope, stored

TOXICITY_THRESHOLD = 0.5

_N_FOLDS = 5
# Calibration is a step function. Blending in the uncalibrated probability at this weight breaks ties within a step.
_TIE_BREAK = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated toxicity classifier. Without ``trees``, it predicts the training base rate, ``toxic_share``."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the toxicity probability as ``score``. Null or empty text is scored with all-zero features."""
        if self.trees is None:
            return docs.drop("score").withColumn("score", lit(self.toxic_share))
        row_struct = struct(*(quoted(name) for name in docs.drop("score").columns))
        features_df = _with_features(
            docs.select("text", row_struct.alias("row")), self.lexicon
        )
        predictions_df = _with_probability(
            self.trees, features_df.withColumn("features", array_to_vector("features"))
        )
        score = (1 - _TIE_BREAK) * col("calibrated") + _TIE_BREAK * col("uncalibrated")
        return self.calibration.transform(predictions_df).select(
            "row.*", score.alias("score")
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 20_000,
    n_trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on up to ``max_training_docs`` documents from ``sample_labelled_docs``; label 1 is toxic.

    Features for each of the five folds use an out-of-fold lexicon, so target leakage does not make the trees
    over-rely on it. Four folds train the trees and one is held out for calibration. If the training folds are
    missing a class, no trees are fitted; with no labels at all, every score is 0.
    """
    folds_df = sample_labelled_docs(docs, labels, max_training_docs).withColumn(
        "fold", pmod("draw", lit(_N_FOLDS))
    )
    with scratch_scope():
        sample_df = stored(folds_df)
        toxic_rate, train_toxic_rate = sample_df.selectExpr(
            "avg(label)", "avg(label) FILTER (WHERE fold > 0)"
        ).first()
        if train_toxic_rate in (None, 0, 1):
            return ToxicityModel(toxic_rate or 0.0)
        lexicon, oof_lexicons = learn_lexicons(sample_df, toxic_rate, _N_FOLDS)
        fold_dfs = [
            _with_features(sample_df.filter(col("fold") == fold), oof_lexicons[fold])
            for fold in range(_N_FOLDS)
        ]
        feature_table = reduce(DataFrame.union, fold_dfs).drop("text").toArrow()

    # Sort deterministically so that the trees do not depend on the input's partitioning or row order.
    examples_df = docs.sparkSession.createDataFrame(
        feature_table.sort_by("draw")
    ).coalesce(1)
    examples_df = examples_df.withColumn("features", array_to_vector("features"))
    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.2,
        maxBins=80,
        minInstancesPerNode=5,
        seed=0,
    )
    gbt_model = gbt.fit(examples_df.filter("fold > 0"))
    # Add anchor points at 0 and 1 so that a tiny holdout set cannot flatten the calibration curve.
    anchors_df = create_small_dataframe(
        docs.sparkSession, [(0.0, 0.0), (1.0, 1.0)], "uncalibrated double, label double"
    )
    holdout_df = _with_probability(gbt_model, examples_df.filter("fold = 0")).select(
        *anchors_df.columns
    )
    calibration = IsotonicRegression(
        featuresCol="uncalibrated", predictionCol="calibrated"
    ).fit(holdout_df.union(anchors_df))
    return ToxicityModel(toxic_rate, lexicon, gbt_model, calibration)


def _with_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    def compute_features(texts: pa.Array) -> list:
        rates = np.column_stack(list(extract_features(texts, lexicon).values()))
        # Most rates are 0, which would waste quantile bins. Quantise to 70 log-scale levels, one per bin.
        quantised = np.round(10 * np.log1p(1000 * rates))
        return [
            to_list_array(
                quantised.ravel(), np.full(len(quantised), quantised.shape[1])
            )
        ]

    return with_computed_columns(docs, compute_features, "features array<double>")


def _with_probability(
    gbt_model: GBTClassificationModel, examples_df: DataFrame
) -> DataFrame:
    return gbt_model.transform(examples_df).withColumn(
        "uncalibrated", vector_to_array("probability")[1]
    )
