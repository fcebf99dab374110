from itertools import product
from math import factorial

import numpy as np
import pytest

from tabwright.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE
from tabwright.ml.explain import LinearExplainer, compute_baseline_row
from tabwright.ml.linear import load_model
from tabwright.plans.churn import expected_sql, jobs, queries, streams, users
from tabwright.runtime import default_settings
from tabwright.sources.schemas import APP_EVENTS
from tabwright.sources.tables import load_table, table_path
from tabwright.storage import generate_run_name
from tests.helpers import (
    area_under_curve,
    assert_binary_scores,
    assert_matches_sql,
    get_query_plan,
    collect_sorted_rows,
)

ENGAGEMENT_EVENT = "user_engagement"


def log(spark, *events):
    return spark.createDataFrame(
        [(*event, None, None, "20240101") for event in events], APP_EVENTS
    )


def test_bounce_and_churn_labels_at_threshold_boundaries(spark):
    durations = {
        "a": 0,
        "b": 10 * MICROS_PER_MINUTE,
        "c": 10 * MICROS_PER_MINUTE + 1,
        "d": MICROS_PER_DAY - 1,
        "e": MICROS_PER_DAY,
    }
    engagements = [
        (user_id, 5 + offset, ENGAGEMENT_EVENT)
        for user_id, duration in durations.items()
        for offset in (0, duration)
    ]
    events_df = log(
        spark,
        *engagements,
        ("f", 5, "post_score"),
        (None, 5, ENGAGEMENT_EVENT),
        ("g", None, ENGAGEMENT_EVENT),
    )
    labels_df = users.build_user_profiles(events_df).select(
        users.USER_ID, "bounced", "churned"
    )
    assert collect_sorted_rows(labels_df) == [
        ("a", 1, 1),
        ("b", 1, 1),
        ("c", 0, 1),
        ("d", 0, 1),
        ("e", 0, 0),
    ]
    assert collect_sorted_rows(
        users.build_training_set(events_df).select(users.USER_ID)
    ) == [("c",), ("d",), ("e",)]


def test_event_counts_include_all_events_through_one_day_after_first_engagement(spark):
    score_events = [
        ("a", timestamp, "post_score")
        for timestamp in (
            -9 * MICROS_PER_DAY,
            MICROS_PER_DAY,
            MICROS_PER_DAY,
            MICROS_PER_DAY + 1,
            None,
        )
    ]
    row = users.build_training_set(
        log(
            spark,
            ("a", 0, ENGAGEMENT_EVENT),
            ("a", 2 * MICROS_PER_DAY, ENGAGEMENT_EVENT),
            *score_events,
        )
    ).first()
    assert (row.cnt_post_score, row.cnt_user_engagement, row.cnt_ad_reward) == (3, 1, 0)


def test_churn_rules_are_configurable(spark):
    rules = users.ChurnRules(
        "view", 1, return_after=9, observe_for=3, counted_events=("buy",)
    )
    events_df = log(
        spark, ("a", 0, "view"), ("a", 5, "view"), ("a", 3, "buy"), ("a", 4, "buy")
    )
    assert collect_sorted_rows(
        users.build_training_set(events_df, rules).select("cnt_buy", "churned")
    ) == [(1, 1)]


def test_user_profile_uses_latest_country_when_user_returns_to_it(spark):
    country_history = [(1, "Peru"), (2, "Chad"), (3, "Peru"), (3, None), (3, "Togo")]
    rows = [
        ("a", timestamp, ENGAGEMENT_EVENT, (country,), None, "20240101")
        for timestamp, country in country_history
    ]
    row = users.build_user_profiles(spark.createDataFrame(rows, APP_EVENTS)).first()
    assert (row.user_first_engagement, row.user_last_engagement, row.country) == (
        1,
        3,
        "Peru",
    )


def test_user_lifecycle_pushes_down_event_filter_and_prunes_columns(spark, tiny_dir):
    plan = get_query_plan(queries.user_lifecycle(spark, tiny_dir))
    assert "EqualTo(event_name,user_engagement)" in plan
    assert (
        "struct<user_pseudo_id:string,event_timestamp:bigint,event_name:string>" in plan
    )


def test_event_sample_is_deterministic_and_samples_duplicates_independently(
    spark, damaged_dir
):
    events_df = load_table(spark, damaged_dir, "app_events")
    sample_df = queries.event_sample(spark, damaged_dir)
    assert sample_df.exceptAll(events_df).isEmpty()
    assert sample_df.count() == pytest.approx(events_df.count() / 100, rel=0.4)
    assert (
        5
        < max(
            row["count"]
            for row in sample_df.groupBy(sample_df.columns).count().collect()
        )
        < 40
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        rerun_rows = collect_sorted_rows(queries.event_sample(spark, damaged_dir))
    assert rerun_rows == collect_sorted_rows(sample_df)


def test_build_churn_tables_is_idempotent_on_date_partitioned_input(
    spark, tiny_dir, tmp_path
):
    events_path = f"{tmp_path}/shards"
    namespace = generate_run_name("test")
    load_table(spark, tiny_dir, "app_events").write.partitionBy("shard_date").parquet(
        events_path
    )
    for _ in range(2):
        jobs.build_churn_tables(spark, events_path, namespace)
    sql_by_view = {
        "user_lifecycle_view": expected_sql.USER_LIFECYCLE,
        "user_demographics_view": expected_sql.USER_DEMOGRAPHICS,
        "first_day_behavior_view": expected_sql.FIRST_DAY_BEHAVIOR,
        "training_view": expected_sql.CHURN_TRAINING_SET,
    }
    for view, sql in sql_by_view.items():
        assert_matches_sql(spark.table(f"{namespace}.{view}"), sql, tiny_dir)


def test_churn_model_meets_auc_threshold_and_is_calibrated(spark, data_dir):
    scores = queries.churn_model_job(spark, data_dir).toPandas()
    assert_binary_scores(scores, "predicted_churned")
    assert scores.user_pseudo_id.is_unique
    assert area_under_curve(scores.churned, scores.probability) > 0.7
    assert scores.probability.mean() == pytest.approx(scores.churned.mean(), abs=0.005)


def test_exported_model_can_be_served(spark, tiny_dir, tmp_path):
    namespace = generate_run_name("test")
    source = table_path(tiny_dir, "app_events")
    jobs.train_churn_model(
        spark, source, namespace, str(tmp_path), leave_out=["user_first_engagement"]
    )
    assert spark.table(f"{namespace}.evaluation").first().roc_auc > 0.5
    assert spark.table(f"{namespace}.feature_importance").count() == 17
    requests_path = table_path(tiny_dir, "scoring_requests")
    weights_path = f"{tmp_path}/weights"
    result = streams.serve_churn_requests(
        spark, requests_path, weights_path, f"{tmp_path}/serving"
    )
    assert 0.05 < result.predictions.toPandas().probability.mean() < 0.95


def test_sampled_shapley_values_are_additive_and_approximate_exact_values(
    spark, tiny_dir
):
    features = users.SERVED_FEATURES.names
    num_features = len(users.SERVED_FEATURES.names)
    training_df = queries.churn_training_set(spark, tiny_dir)
    model = load_model(spark, table_path(tiny_dir, "model_weights"), "churn")
    explainer = LinearExplainer.fit(
        model, compute_baseline_row(training_df, users.SERVED_FEATURES), features
    )
    logit_deltas_df = training_df.select(
        users.USER_ID, *explainer.attributions(training_df.schema).values()
    )
    sampled = (
        queries.churn_sampled_shapley(spark, tiny_dir)
        .toPandas()
        .set_index([users.USER_ID, "feature"])
    )

    coalitions = np.array(list(product((0, 1), repeat=num_features)))
    weight_by_size = np.array(
        [factorial(k) * factorial(num_features - 1 - k) for k in range(num_features)]
        + [0]
    )
    coalition_sizes = coalitions.sum(axis=1, keepdims=True)
    weights = np.where(
        coalitions,
        weight_by_size[coalition_sizes - 1],
        -weight_by_size[coalition_sizes],
    ) / factorial(num_features)
    errors = []
    for user_id, *logit_deltas in logit_deltas_df.collect():
        rows = sampled.loc[user_id].loc[list(features)]
        logit_deltas = np.array(logit_deltas)
        exact = (
            1
            / (1 + np.exp(-explainer.baseline_score - coalitions @ logit_deltas))
            @ weights
        )
        errors.append(np.abs(rows.attribution - exact).mean())
        np.testing.assert_allclose(
            rows.probability - rows.baseline_probability,
            rows.attribution.sum(),
            atol=1e-12,
        )
        assert (
            np.abs(rows.attribution - logit_deltas / 8)
            <= np.abs(logit_deltas) / 8 + 1e-12
        ).all()
    assert np.mean(errors) < 0.001
