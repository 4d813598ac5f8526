"""Learn a language-agnostic lexicon of abusive words and stems from labelled documents."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, explode, expr, when

from flowlens.llm.numerics import sigmoid
from flowlens.llm.texts import with_computed_columns
from flowlens.llm.toxicity.words import NormalisedWords

# Prior odds that a term is abusive, and the assumed toxic rate among documents containing an abusive term.
_PRIOR_ODDS = 1e-3
_PRECISION = 0.95
_MIN_ODDS = 0.1


class Lexicon(NamedTuple):
    """Words and stems, each with the probability that it is abusive."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, terms: pa.Array) -> np.ndarray:
        indices = (
            pc.index_in(terms, self.terms.cast(terms.type)).fill_null(-1).to_numpy()
        )
        return np.append(self.weights, 0)[indices]


def learn_lexicons(
    sample_df: DataFrame, toxic_rate: float, n_folds: int
) -> tuple[Lexicon, list[Lexicon]]:
    """Return the full-sample lexicon and one out-of-fold lexicon per fold.

    ``sample_df`` must have ``text``, ``label`` and ``fold`` columns. A term's evidence is the log-likelihood
    ratio of the label (abusive term vs. benign term), summed over the documents that contain it.
    """
    precision = toxic_rate + _PRECISION * (1 - toxic_rate)
    evidence = when(col("label") == 1, math.log(precision / toxic_rate)).otherwise(
        math.log(1 - _PRECISION)
    )
    doc_terms_df = with_computed_columns(
        sample_df, lambda texts: [NormalisedWords(texts).terms()], "terms array<string>"
    )
    occurrences_df = doc_terms_df.select(
        "fold", evidence.alias("evidence"), explode("terms").alias("term")
    ).filter("term != ''")
    sum_exprs = [
        expr(f"sum(if(fold = {holdout_fold}, 0, evidence))")
        for holdout_fold in range(-1, n_folds)
    ]
    evidence_df = occurrences_df.groupBy("term").agg(
        array(*sum_exprs).alias("evidence")
    )
    candidates = (
        evidence_df.filter(array_max("evidence") >= math.log(_MIN_ODDS / _PRIOR_ODDS))
        .toArrow()
        .sort_by("term")
    )

    terms = candidates["term"].combine_chunks()
    log_odds = candidates["evidence"].combine_chunks().flatten().to_numpy().reshape(
        -1, len(sum_exprs)
    ) + math.log(_PRIOR_ODDS)
    meets_threshold = log_odds >= math.log(_MIN_ODDS)
    lexicons = [
        Lexicon(
            terms.filter(meets_threshold[:, i]),
            sigmoid(log_odds[meets_threshold[:, i], i]),
        )
        for i in range(len(sum_exprs))
    ]
    return lexicons[0], lexicons[1:]
