"""Evaluation, export and serving of a saved linear tumour model."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.probability import sigmoid
from tabwright.functions.scalars import finite
from tabwright.ml.external import score_with_saved_model
from tabwright.ml.linear import LinearModel, load_model
from tabwright.operators.metrics import LOGIT_DECIMALS, roc_curve
from tabwright.plans.tumour.samples import KEY, LABEL, diagnosed
from tabwright.sources.requests import parse_positional_instances
from tabwright.sources.schemas import TUMOUR_MEASURES
from tabwright.storage import write_document
from tabwright.streaming.requests import (
    Answers,
    RequestStream,
    run_scoring_stream,
    read_request_stream,
)
from tabwright.streaming.runner import StreamOptions

ENDPOINT = "tumour"
MODEL_NAME = "tumour"


def score_valid_samples(samples: DataFrame, model: LinearModel) -> DataFrame:
    """Score the labelled samples whose feature values are all finite."""
    finite_features = {name: finite(name) for name in TUMOUR_MEASURES}
    return model.classify(diagnosed(samples).withColumns(finite_features).dropna())


def compute_full_roc_curve(predictions: DataFrame) -> DataFrame:
    """Compute one ROC point per distinct logit, with ``threshold`` expressed as a probability."""
    curve = roc_curve(predictions, LABEL, F.round("logit", LOGIT_DECIMALS))
    return curve.withColumn("threshold", sigmoid(F.col("threshold")))


def export_portable_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Export the model as a single JSON file that can be used without Spark."""
    weights = [model.slopes.get(name, 0.0) for name in TUMOUR_MEASURES]
    write_document(spark, path, {"intercept": model.intercept, "weights": weights})


def score_with_portable_model(samples: DataFrame, path: str) -> DataFrame:
    """Score samples with the exported JSON as an external model, via a loader and batch predictor."""
    scored_df = score_with_saved_model(
        samples,
        TUMOUR_MEASURES,
        path,
        json.loads,
        _predict_portable_probabilities,
        "probability",
    )
    prediction = (F.col("probability") > 0.5).cast("int")
    return scored_df.select(*KEY, "probability", prediction.alias("prediction"))


def read_sample_stream(
    spark: SparkSession, source: str, options: StreamOptions
) -> RequestStream:
    """Parse tumour requests into a stream of samples, each sent as a list of five feature values."""

    def parse(requests: DataFrame) -> DataFrame:
        return parse_positional_instances(requests, TUMOUR_MEASURES)

    return read_request_stream(spark, source, ENDPOINT, parse, options)


def serve_tumour_requests(
    spark: SparkSession,
    source: str,
    weights: str,
    folder: str,
    options: StreamOptions = StreamOptions(),
) -> Answers:
    """Score the tumour request stream, predicting one diagnosis per instance."""
    model = load_model(spark, weights, MODEL_NAME)
    samples = read_sample_stream(spark, source, options)
    return run_scoring_stream(
        samples, model.classify, ["probability", "prediction"], folder, options
    )


def _predict_portable_probabilities(model: dict, measures: np.ndarray) -> np.ndarray:
    logits = model["intercept"] + (measures * model["weights"]).sum(axis=1)
    return np.exp(-np.logaddexp(0, -logits))
