"""Framework-agnostic batch inference with user-supplied models."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.scalars import finite
from tabwright.ml.stages import arrow_to_matrix
from tabwright.storage import read_bytes

MAX_MODEL_BYTES = 512 * 2**20


def score_with_saved_model(
    df: DataFrame,
    features: Sequence[str],
    model_path: str,
    load_fn: Callable[[bytes], Any],
    predict_fn: Callable[[Any, np.ndarray], np.ndarray],
    output_col: str = "score",
) -> DataFrame:
    """Score rows in batches with ``predict_fn(model, matrix)`` and add them as ``output_col``.

    ``load_fn`` deserializes the model from the file contents, once per task. The file is read
    once and broadcast, so it can be on any file system that Spark can access. Rows with a null,
    NaN or infinite feature are not passed to the model and get a null score.
    """
    spark = df.sparkSession
    model_broadcast = spark.sparkContext.broadcast(
        read_bytes(spark, model_path, MAX_MODEL_BYTES)
    )
    num_features = len(features)

    @F.arrow_udf("double")
    def external_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_fn(model_broadcast.value)
        for batch in batches:
            x = arrow_to_matrix(batch, num_features)
            is_valid = np.isfinite(x).all(axis=1)
            scores = np.zeros(len(x))
            if is_valid.any():
                scores[is_valid] = predict_fn(model, x[is_valid])
            yield pa.array(scores, mask=~is_valid)

    return df.withColumn(output_col, external_score(F.array(*map(finite, features))))
