"""Streaming jobs that update user labels and score churn requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.ml.linear import load_model
from tabwright.plans.churn.models import MODEL_NAME, PREDICTION
from tabwright.plans.churn.users import (
    DEFAULT_RULES,
    SERVED_FEATURES,
    USER_ID,
    ChurnRules,
    build_user_profiles,
)
from tabwright.sources.requests import parse_named_instances
from tabwright.sources.schemas import APP_EVENTS
from tabwright.streaming.keyed_table import KeyedTable
from tabwright.streaming.requests import (
    Answers,
    run_scoring_stream,
    read_request_stream,
)
from tabwright.streaming.runner import StreamOptions, read_stream, run_stream

ENDPOINT = "churn"
USER_TABLE_SCHEMA = (
    "user_pseudo_id string, user_first_engagement bigint, user_last_engagement bigint, "
    "churned int, bounced int, country string, operating_system string, language string"
)


def churn_instances(requests: DataFrame) -> DataFrame:
    """Parse churn requests into one row per user instance."""
    return parse_named_instances(
        requests, SERVED_FEATURES.numeric, (USER_ID, *SERVED_FEATURES.categorical)
    )


def track_users(
    spark: SparkSession,
    source: str,
    folder: str,
    rules: ChurnRules = DEFAULT_RULES,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert each user's labels and latest attributes as event shards arrive.

    The state is one small row per user. There is no watermark, because an arbitrarily late event
    can still change a user's first engagement time or churn label.
    """
    users_table = KeyedTable(spark, f"{folder}/users", USER_TABLE_SCHEMA, [USER_ID])
    profiles = build_user_profiles(
        read_stream(spark, source, APP_EVENTS, options), rules
    )
    writer = profiles.writeStream.outputMode("update").foreachBatch(users_table.upsert)
    run_stream(spark, writer, folder, options)
    return users_table.read()


def serve_churn_requests(
    spark: SparkSession,
    source: str,
    weights: str,
    folder: str,
    options: StreamOptions = StreamOptions(),
) -> Answers:
    """Score churn requests with a stored model. Each instance's features are keyed by name."""
    model = load_model(spark, weights, MODEL_NAME)
    model.require_inputs(SERVED_FEATURES.names)
    return run_scoring_stream(
        read_request_stream(spark, source, ENDPOINT, churn_instances, options),
        lambda instances: model.classify(instances, PREDICTION),
        [USER_ID, "logit", "probability", PREDICTION],
        folder,
        options,
    )
