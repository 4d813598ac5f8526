"""Vectorised inference that applies a NumPy predictor to Arrow batches on the executors."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from flowlens.operators.blocks import to_feature_matrix


def with_predicted_probabilities(
    df: DataFrame,
    features_col: Column,
    n_features: int,
    predict: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Add ``probabilities``. ``predict`` maps an (n_features, n_rows) matrix to an (n_rows, n_classes) matrix."""

    def predict_batch(batch: pa.Array) -> pa.Array:
        probabilities = predict(to_feature_matrix(batch, n_features))
        offsets = np.arange(
            0, probabilities.size + 1, probabilities.shape[1], dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, probabilities.ravel())

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and run the model twice.
    predict_udf = arrow_udf(predict_batch, "array<double>").asNondeterministic()
    return df.withColumn("probabilities", predict_udf(features_col))
