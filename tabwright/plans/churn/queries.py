"""Churn queries and jobs over a data directory. Outputs are written to a new shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.ml.linear import LinearModel, load_model
from tabwright.operators import drift
from tabwright.operators.aggregates import value_counts
from tabwright.operators.drift import TrainingBins
from tabwright.operators.profile import describe
from tabwright.plans.churn import events, jobs, models, monitor, streams, users
from tabwright.plans.churn.monitor import MonitorSettings, TrainingAttributions
from tabwright.runtime import materialize
from tabwright.sources.requests import filter_valid_instances
from tabwright.sources.tables import load_table, table_path, table_paths
from tabwright.storage import run_folder, generate_run_name
from tabwright.streaming.requests import get_endpoint_requests

_MONITOR_SETTINGS = MonitorSettings()


def event_log_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users and total events in the event log."""
    return events.summarize_events(_events(spark, data_dir))


def event_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of events for each event name."""
    return value_counts(_events(spark, data_dir), "event_name", count_as="event_count")


def event_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one percent of the event log for inspection."""
    return events.sample(_events(spark, data_dir))


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last engagement, with bounce and churn labels."""
    return _load_lifecycles(spark, data_dir)


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's country, operating system and language from their latest engagement."""
    return users.select_demographics(
        users.build_user_profiles(_events(spark, data_dir))
    )


def churn_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users grouped by their bounce and churn labels."""
    return users.count_users_by_label(_load_lifecycles(spark, data_dir))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate among users who did not bounce."""
    return users.churn_rate(_load_lifecycles(spark, data_dir))


def first_day_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's game events up to a day after their first engagement."""
    return users.count_early_events(
        _events(spark, data_dir), _load_lifecycles(spark, data_dir)
    )


def churn_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled feature row per user who did not bounce, without writing tables."""
    return users.build_training_set(_events(spark, data_dir))


def churn_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the training set's numeric features."""
    return describe(churn_training_set(spark, data_dir), users.SERVED_FEATURES.numeric)


def churn_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four churn tables to a new namespace, and return the training table."""
    source = table_path(data_dir, "app_events")
    return jobs.build_churn_tables(
        spark, source, generate_run_name("churn"), run_folder(spark, "churn")
    )


def churn_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and export the logistic regression churn model, and return per-user predictions."""
    source = table_path(data_dir, "app_events")
    folder = run_folder(spark, "churn_model")
    predictions = jobs.train_churn_model(
        spark, source, generate_run_name("churn"), f"{folder}/model", f"{folder}/tables"
    )
    return predictions.select(
        users.USER_ID, users.LABEL, "probability", models.PREDICTION
    )


def churn_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user in the training set with the released model."""
    input_paths = table_paths(data_dir, "app_events", "model_weights")
    predictions = jobs.score_churn_users(
        spark, *input_paths, run_folder(spark, "churn_scores")
    )
    return predictions.select(
        users.USER_ID, users.LABEL, "logit", "probability", models.PREDICTION
    )


def churn_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual churn with the released model's predictions by country."""
    training_df = churn_training_set(spark, data_dir)
    return models.aggregate_churn_by(
        _load_released_model(spark, data_dir).classify(training_df, models.PREDICTION),
        "country",
    )


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the released model's features by their mean absolute attribution."""
    return models.feature_importance(
        churn_training_set(spark, data_dir), _load_released_model(spark, data_dir)
    )


def churn_sampled_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each user's churn probability to their raw features."""
    training_df = churn_training_set(spark, data_dir)
    return models.compute_probability_attributions(
        training_df, _load_released_model(spark, data_dir)
    )


def user_lifecycle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log into a table of current user labels and attributes."""
    source = table_path(data_dir, "app_events")
    return streams.track_users(spark, source, run_folder(spark, "user_tracking"))


def churn_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the churn request stream with the released model."""
    input_paths = table_paths(data_dir, "scoring_requests", "model_weights")
    folder = run_folder(spark, "churn_serving")
    return streams.serve_churn_requests(spark, *input_paths, folder).predictions


def hourly_feature_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the churn request stream into hourly histograms of the monitored features."""
    input_paths = table_paths(data_dir, "scoring_requests", "app_events")
    return monitor.profile_churn_requests(
        spark, *input_paths, run_folder(spark, "churn_profile")
    )


def churn_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four hourly skew and drift checks on the churn request stream, and return alerts."""
    input_paths = table_paths(
        data_dir, "scoring_requests", "app_events", "model_weights"
    )
    return monitor.monitor_churn_requests(
        spark, *input_paths, run_folder(spark, "churn_monitor")
    )


def feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving feature skew for each hour of churn requests."""
    counts, bins = _compute_hourly_counts(spark, data_dir)
    return _MONITOR_SETTINGS.with_alerts(
        drift.feature_skew(counts, bins), "feature_skew"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each hour of churn requests and the previous hour."""
    counts, bins = _compute_hourly_counts(spark, data_dir)
    distances = drift.feature_drift(counts, bins, _MONITOR_SETTINGS.windows)
    return _MONITOR_SETTINGS.with_alerts(distances, "feature_drift")


def attribution_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monitored feature's hourly attribution share with its training baseline."""
    sums, baseline = _compute_hourly_attributions(spark, data_dir)
    return _MONITOR_SETTINGS.with_alerts(
        drift.attribution_skew(sums, baseline.shares), "attribution_skew"
    )


def attribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hour-over-hour change in each monitored feature's attribution share."""
    sums, _ = _compute_hourly_attributions(spark, data_dir)
    distances = drift.attribution_drift(sums, _MONITOR_SETTINGS.windows)
    return _MONITOR_SETTINGS.with_alerts(distances, "attribution_drift")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "app_events")


def _load_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.build_user_lifecycles(_events(spark, data_dir))


def _load_released_model(spark: SparkSession, data_dir: str) -> LinearModel:
    return load_model(spark, table_path(data_dir, "model_weights"), models.MODEL_NAME)


def _load_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    request_log = load_table(spark, data_dir, "scoring_requests")
    return filter_valid_instances(
        streams.churn_instances(get_endpoint_requests(request_log, streams.ENDPOINT))
    )


def _compute_hourly_counts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TrainingBins]:
    rules = users.DEFAULT_RULES.counting_only(_MONITOR_SETTINGS.features)
    training_df = users.build_training_set(_events(spark, data_dir), rules)
    features_df = materialize(training_df.select(*_MONITOR_SETTINGS.features))
    bins = TrainingBins.fit(features_df, _MONITOR_SETTINGS.features)
    return (
        materialize(
            drift.bin_counts(
                _load_instances(spark, data_dir), _MONITOR_SETTINGS.windows, bins
            )
        ),
        bins,
    )


def _compute_hourly_attributions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TrainingAttributions]:
    training_df = materialize(churn_training_set(spark, data_dir))
    baseline = TrainingAttributions.fit(
        training_df, _load_released_model(spark, data_dir)
    )
    return (
        materialize(
            baseline.window_sums(_load_instances(spark, data_dir), _MONITOR_SETTINGS)
        ),
        baseline,
    )
