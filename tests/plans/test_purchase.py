import json
from dataclasses import replace

import numpy as np
import pytest

from tabwright.plans.purchase import (
    expected_sql,
    logistic,
    queries,
    reports,
    shop,
    visits,
)
from tabwright.sources.schemas import WEB_SESSIONS
from tabwright.sources.tables import table_path, table_paths
from tabwright.sources.text_files import has_no_line_breaks, write_csv
from tests.helpers import (
    area_under_curve,
    assert_binary_scores,
    get_query_plan,
    collect_sorted_rows,
    run_duckdb,
)


def session(
    visitor_id,
    day="20170101",
    first=1,
    transactions=None,
    pageviews=1,
    codes=("0",),
    products=None,
):
    hits = None if codes is None else [((code,), products) for code in codes]
    return (
        visitor_id,
        1,
        day,
        None,
        (first, transactions, None, None, pageviews),
        None,
        None,
        None,
        hits,
    )


def sessions(spark, *rows):
    return spark.createDataFrame(list(rows), WEB_SESSIONS)


@pytest.fixture(scope="module")
def features(data_dir):
    return run_duckdb(expected_sql.SESSION_FEATURES, data_dir).to_pandas()


def test_positive_label_requires_purchase_on_return_visit(spark):
    df = sessions(
        spark,
        session("1", transactions=2),
        session("01", first=None, transactions=0),
        session("3"),
        session("3", day="20300101", first=None, transactions=1),
        session("4"),
    )
    assert collect_sorted_rows(visits.build_visitor_labels(df)) == [
        ("01", 0),
        ("1", 0),
        ("3", 1),
        ("4", 0),
    ]
    assert collect_sorted_rows(shop.conversion_rate(df)) == [(4, 3, 0.75)]
    assert collect_sorted_rows(shop.estimate_conversion_rate(df)) == [(4, 3, 0.75)]


def test_session_features_merge_duplicates_and_compare_action_codes_numerically(spark):
    df = sessions(
        spark,
        session("1", codes=["2", "n/a", None]),
        session("1", codes=["10", "", "99 ", "-99", "9" * 19]),
        session("2", pageviews=None, codes=["x"]),
        session("2", pageviews=0, codes=["x"]),
        session("3", codes=[]),
        session("4", codes=None),
        session("5", day="20170802"),
    )
    features_df = visits.build_keyed_session_features(df)
    progress_df = features_df.select(
        visits.SESSION_ID, "latest_ecommerce_progress", "pageviews"
    )
    assert collect_sorted_rows(progress_df) == [
        ("1-1", 10, 1),
        ("2-1", None, 0),
        ("2-1", None, 0),
    ]
    assert features_df.select(visits.ROW_KEY).distinct().count() == 3
    assert visits.build_first_visit_features(df).count() == 6


def test_top_products_avoids_revenue_overflow_and_sorts_nulls_last(spark):
    products = [
        ("shown", "a", None, None),
        (None, "a", 1, 5),
        ("b", None, 1, 4),
        ("big", "a", 1, 2**62),
    ]
    top_products_df = shop.get_top_products(
        sessions(spark, session("1", codes="000", products=products))
    )
    assert [(row.v2productname, row.revenue) for row in top_products_df.collect()] == [
        ("big", pytest.approx(3 * 2**62 / 1e6)),
        ("b", 0),
        (None, 0),
        ("shown", None),
    ]


def test_scans_prune_unused_nested_fields(spark, tiny_dir):
    assert "product" not in get_query_plan(queries.session_features(spark, tiny_dir))
    assert "action_type" not in get_query_plan(queries.top_products(spark, tiny_dir))
    plan = get_query_plan(queries.first_visit_features(spark, tiny_dir))
    assert "hits" not in plan and "GreaterThanOrEqual(visit_date,20160801)" in plan


def test_baseline_model_converges_to_minimum_log_loss(spark, data_dir):
    report = queries.purchase_baseline_model_job(spark, data_dir).first()
    rows = (
        run_duckdb(expected_sql.FIRST_VISIT_FEATURES, data_dir)
        .to_pandas()
        .assign(one=1)
    )
    feature_cols = ["one", "bounces", "time_on_site"]
    weights = np.array(report[2:5])
    train_rows = rows[rows.period == "train"]
    eval_rows = rows[rows.period == "eval"]
    x = train_rows[feature_cols].to_numpy()
    probability = 1 / (1 + np.exp(-x @ weights))
    gradient = x.T @ (probability - train_rows[visits.LABEL])
    hessian = x.T * (probability * (1 - probability)) @ x
    assert gradient @ np.linalg.solve(hessian, gradient) / len(x) < 1e-5
    assert (report.train_rows, report.eval_rows) == (len(train_rows), len(eval_rows))
    assert report.roc_auc == pytest.approx(
        area_under_curve(eval_rows[visits.LABEL], eval_rows[feature_cols] @ weights)
    )


def test_baseline_model_reports_nulls_for_empty_input(spark, empty_dir):
    report_df = queries.purchase_baseline_model_job(spark, empty_dir)
    assert collect_sorted_rows(report_df) == [(0, 0, None, None, None, None, "poor")]


def test_propensity_model_meets_auc_threshold_on_holdout_sessions(
    spark, data_dir, features, tmp_path
):
    source = table_path(data_dir, "web_sessions")
    scores = logistic.train_propensity_model(spark, source, str(tmp_path)).toPandas()
    assert sorted(scores[visits.SESSION_ID]) == sorted(
        features[features.period != "train"][visits.SESSION_ID]
    )
    assert_binary_scores(scores)
    assert area_under_curve(scores[visits.LABEL], scores.probability) > 0.75
    eval_scores = scores[scores.period == "eval"]
    saved_metrics = spark.read.parquet(f"{tmp_path}/evaluation").first()
    assert saved_metrics.roc_auc == pytest.approx(
        area_under_curve(eval_scores[visits.LABEL], eval_scores.probability)
    )


def test_report_binds_dates_as_parameters_and_overwrites_on_rerun(
    spark, tiny_dir, tmp_path
):
    job_args = spark, table_path(tiny_dir, "web_sessions"), f"{tmp_path}/report"
    sql = "SELECT count(*) AS n FROM sessions WHERE visit_date BETWEEN :start_date AND :end_date"
    reports.report_sessions(*job_args)
    # Synthetic test data: a SQL injection attempt passed as a date.
    date_ranges = {"all": ("0", "9"), "attack": ("9' OR '1' = '1", "9")}
    total_count = spark.read.parquet(job_args[1]).count()
    report_df = reports.report_sessions(*job_args, sql, date_ranges)
    assert collect_sorted_rows(report_df) == [("all", total_count), ("attack", 0)]


def test_buyer_ranking_supports_pagination_and_tail_reads(spark, data_dir, tmp_path):
    sources = table_paths(data_dir, "web_sessions", "model_weights")
    path = f"{tmp_path}/ranking"
    ranking = sorted(
        reports.rank_buyers(spark, *sources, path, page_size=7, tail=3).collect()
    )

    def read_page(limit, offset):
        return reports.read_buyer_ranking(spark, path, limit, offset).collect()

    assert (
        read_page(7, 14) == [row for row in ranking if row.page == 3] == ranking[14:21]
    )
    assert read_page(3, None) == [row for row in ranking if row.in_tail] == ranking[-3:]
    assert (read_page(9, len(ranking) - 2), read_page(9, len(ranking))) == (
        ranking[-2:],
        [],
    )
    assert read_page(len(ranking) + 9, None) == ranking
