import math

import pytest
from pyspark.sql import functions as F

from tabwright.operators import metrics
from tests.helpers import area_under_curve, collect_sorted_rows


def create_scores_df(spark, labels, scores):
    return spark.createDataFrame(
        list(zip(labels, map(float, scores))), "label int, score double"
    )


@pytest.mark.parametrize(
    "labels, scores, area, grade",
    [
        ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], 0.75, "decent"),
        ([0, 1, 0, 1], [2, 2, 2, 2], 0.5, "poor"),
        ([0, 1], [-1, 1], 1.0, "good"),
        ([1, 1], [-1, 1], None, "poor"),
        ([], [], None, "poor"),
    ],
)
def test_roc_auc_and_model_quality(spark, labels, scores, area, grade):
    df = create_scores_df(spark, labels, scores)
    row = metrics.compare_classifiers(df, "label", {"model": df.score}).first()
    assert (row.eval_rows, row.roc_auc, row.model_quality) == (len(labels), area, grade)


def test_roc_auc_with_ties_matches_for_raw_and_weighted_rows(spark):
    df = spark.range(2000).selectExpr(
        "int(id % 3 = 0) AS label", "id % 41 + id % 3 AS score"
    )
    expected = pytest.approx(area_under_curve(*zip(*df.collect())))
    assert metrics.roc_auc(df, "label", F.col("score")).first().roc_auc == expected
    counts_df = df.groupBy("label", "score").count()
    assert (
        metrics.roc_auc(counts_df, "label", F.col("score"), weight="count").first()[0]
        == expected
    )


def test_zero_logit_predicts_negative_class(spark):
    df = create_scores_df(spark, [0, 0, 1], [0, 0, 0])
    row = metrics.compare_classifiers(df, "label", {"model": df.score}).first()
    assert (row.accuracy, row.log_loss) == pytest.approx((2 / 3, math.log(2)))


def test_roc_curve_has_one_point_per_distinct_score(spark):
    curve_df = metrics.roc_curve(
        create_scores_df(spark, [1, 0, 1, 0], [3, 2, 2, 1]), "label", F.col("score")
    )
    assert collect_sorted_rows(curve_df) == [
        (0, None, 0, 0),
        (1, 3, 0, 0.5),
        (2, 2, 0.5, 1),
        (3, 1, 1, 1),
    ]


def test_roc_curve_rate_is_null_for_missing_class(spark):
    curve_df = metrics.roc_curve(
        create_scores_df(spark, [1], [3]), "label", F.col("score")
    )
    assert collect_sorted_rows(curve_df) == [(0, None, 0, 0), (1, 3, None, 1)]


def test_confusion_matrix_includes_zero_count_cells(spark):
    df = spark.createDataFrame([(0, 1), (0, 1), (1, 1)], "label int, guess int")
    matrix_df = metrics.confusion_matrix(df, "label", "guess", classes=2)
    assert collect_sorted_rows(matrix_df) == [
        (0, 0, 0),
        (0, 1, 2),
        (1, 0, 0),
        (1, 1, 1),
    ]


def test_compare_regressors_reports_mae_and_mse(spark):
    df = create_scores_df(spark, [1, 2], [2, -1])
    predictions = {"a": F.col("score"), "b": F.lit(1.0)}
    metrics_df = metrics.compare_regressors(df, "label", predictions)
    assert collect_sorted_rows(metrics_df) == [("a", 2, 2.0, 5.0), ("b", 2, 0.5, 0.5)]
    empty_input_metrics_df = metrics.compare_regressors(
        df.limit(0), "label", predictions
    )
    assert collect_sorted_rows(empty_input_metrics_df) == [
        ("a", 0, None, None),
        ("b", 0, None, None),
    ]
