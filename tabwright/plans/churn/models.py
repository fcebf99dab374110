"""Feature attributions and score aggregation for the churn model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.randomness import DEFAULT_SEED
from tabwright.ml.explain import (
    LinearExplainer,
    explain_probability,
    compute_baseline_row,
)
from tabwright.ml.linear import LinearModel
from tabwright.operators.quantiles import column_name
from tabwright.plans.churn.users import LABEL, SERVED_FEATURES, USER_ID
from tabwright.runtime import materialize, ensure_min_partitions

MODEL_NAME = "churn"
PREDICTION = "predicted_churned"


def feature_importance(users_df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute each feature's mean absolute attribution across users and its share of the total."""
    users_df = materialize(users_df)
    return LinearExplainer.fit(model, users_df, SERVED_FEATURES.names).importance(
        users_df
    )


def compute_probability_attributions(
    users_df: DataFrame,
    model: LinearModel,
    num_paths: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each feature's contribution to each user's churn probability relative to a baseline."""
    users_df = materialize(users_df)
    features = SERVED_FEATURES.names
    explainer = LinearExplainer.fit(
        model, compute_baseline_row(users_df, SERVED_FEATURES), features
    )
    explained_df = explain_probability(
        ensure_min_partitions(users_df), explainer, num_paths, seed
    )
    return explained_df.select(
        "*", F.posexplode("attributions").alias("index", "attribution")
    ).select(
        USER_ID,
        column_name(features, F.col("index")).alias("feature"),
        "probability",
        "baseline_probability",
        "attribution",
    )


def aggregate_churn_by(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Compute actual, predicted and expected churn counts for each value of ``group_col``."""
    return scored_df.groupBy(group_col).agg(
        F.count("*").alias("count_users"),
        F.sum(LABEL).alias("count_churned"),
        F.sum(PREDICTION).alias("count_predicted"),
        F.sum("probability").alias("expected_churned"),
    )
