"""Scoring, evaluating and serving a stored multiclass linear model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.probability import argmax, class_log_loss, softmax
from tabwright.ml.linear import LinearModel, class_scores, load_class_models
from tabwright.operators.metrics import accuracy
from tabwright.plans.cover.cells import KEY, LABEL
from tabwright.sources.requests import parse_positional_instances
from tabwright.sources.schemas import COVER_FEATURES
from tabwright.streaming.requests import (
    Answers,
    RequestStream,
    run_scoring_stream,
    read_request_stream,
)
from tabwright.streaming.runner import StreamOptions

ENDPOINT = "cover"
MODEL_NAME = "cover"


def classify(cells: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Add per-class ``probabilities`` and the highest-scoring cover type as ``prediction``."""
    scored_df = cells.withColumn("scores", class_scores(models, COVER_FEATURES))
    scores = F.col("scores")
    return scored_df.withColumns(
        {"probabilities": softmax(scores), "prediction": argmax(scores)}
    )


def evaluate(scored_df: DataFrame) -> DataFrame:
    return scored_df.agg(
        F.count("*").alias("eval_rows"),
        accuracy(LABEL).alias("accuracy"),
        F.avg(class_log_loss(F.col(LABEL), F.col("probabilities"))).alias("log_loss"),
    )


def build_request_stream(
    spark: SparkSession, source: str, options: StreamOptions
) -> RequestStream:
    """Build the cover request stream. Each instance is a list of a cell's ID and features."""

    def parse_requests(requests: DataFrame) -> DataFrame:
        return parse_positional_instances(requests, [*KEY, *COVER_FEATURES])

    return read_request_stream(spark, source, ENDPOINT, parse_requests, options)


def serve_cover_requests(
    spark: SparkSession,
    source: str,
    weights: str,
    folder: str,
    options: StreamOptions = StreamOptions(),
) -> Answers:
    """Score cover requests, producing class probabilities and the predicted cover type."""
    models = load_class_models(spark, weights, MODEL_NAME)
    return run_scoring_stream(
        build_request_stream(spark, source, options),
        lambda cells: classify(cells, models),
        ["probabilities", "prediction"],
        folder,
        options,
    )
