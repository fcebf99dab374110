"""Batch jobs that write the churn tables, train the model and score users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.ml.encoders import FeatureRoles
from tabwright.ml.explain import LinearExplainer
from tabwright.ml.linear import load_model
from tabwright.ml.logistic import fit_logistic
from tabwright.operators.metrics import compare_classifiers
from tabwright.plans.churn import users
from tabwright.plans.churn.models import MODEL_NAME, PREDICTION
from tabwright.plans.churn.users import LABEL, DEFAULT_RULES, USER_ID, ChurnRules
from tabwright.runtime import materialize, run_concurrently
from tabwright.sources.schemas import APP_EVENTS
from tabwright.sources.tables import Namespace, read_source, write_table

CHURN_TABLES = ("user_lifecycle", "user_demographics", "first_day_behavior", "training")


def build_churn_tables(
    spark: SparkSession,
    source: str,
    namespace: str,
    location: str | None = None,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the churn tables from the daily event shards and return the training table.

    Each table in ``CHURN_TABLES`` is overwritten and also exposed as the view ``<table>_view``.
    """
    events_df = read_source(spark, source, APP_EVENTS)
    target = Namespace(spark, namespace, location)
    profiles_df = materialize(users.build_user_profiles(events_df, rules))
    lifecycle_df, demographics_df, behavior_df = run_concurrently(
        spark,
        lambda: target.replace_table(
            "user_lifecycle", users.select_lifecycle(profiles_df)
        ),
        lambda: target.replace_table(
            "user_demographics", users.select_demographics(profiles_df)
        ),
        lambda: target.replace_table(
            "first_day_behavior",
            users.count_early_events(events_df, profiles_df, rules),
        ),
    )
    assembled_df = users.assemble_training_set(
        lifecycle_df.join(demographics_df, USER_ID, "left"), behavior_df, rules
    )
    training_df = target.replace_table("training", assembled_df)
    for table in CHURN_TABLES:
        target.replace_view(f"{table}_view", table)
    return training_df


def train_churn_model(
    spark: SparkSession,
    source: str,
    namespace: str,
    model_folder: str,
    location: str | None = None,
    rules: ChurnRules = DEFAULT_RULES,
    penalty: float = 5.0,
    leave_out: Sequence[str] = (),
) -> DataFrame:
    """Build the churn tables, train and export the logistic model, and write its predictions.

    The model is saved to ``model_folder/weights``. The ``predictions``, ``evaluation`` and
    ``feature_importance`` tables are all computed from the exported model. Prediction requests
    do not include ``user_first_engagement``, so add it to ``leave_out`` when training for serving.
    """
    training_df = build_churn_tables(spark, source, namespace, location, rules)
    roles = FeatureRoles.from_types(training_df, ignore=[USER_ID, LABEL, *leave_out])
    weights_path = f"{model_folder}/weights"
    fit_logistic(training_df, LABEL, roles, penalty).save(
        spark, weights_path, MODEL_NAME
    )

    model = load_model(spark, weights_path, MODEL_NAME)
    target = Namespace(spark, namespace, location)
    scored_df = model.classify(training_df, PREDICTION)
    predictions_df, *_ = run_concurrently(
        spark,
        lambda: target.replace_table("predictions", scored_df),
        lambda: target.replace_table(
            "evaluation",
            compare_classifiers(scored_df, LABEL, {MODEL_NAME: F.col("logit")}),
        ),
        lambda: target.replace_table(
            "feature_importance",
            LinearExplainer.fit(model, training_df, roles.names).importance(
                training_df
            ),
        ),
    )
    return predictions_df


def score_churn_users(
    spark: SparkSession, source: str, weights: str, folder: str
) -> DataFrame:
    """Score all non-bounced users with a saved model and write the predictions."""
    model = load_model(spark, weights, MODEL_NAME)
    features_df = users.build_training_set(read_source(spark, source, APP_EVENTS))
    return write_table(model.classify(features_df, PREDICTION), f"{folder}/predictions")
