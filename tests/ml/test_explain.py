from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.ml.encoders import FeatureRoles
from tabwright.ml.explain import LinearExplainer, sampled_shapley, compute_baseline_row
from tabwright.ml.linear import LinearModel
from tests.helpers import get_query_plan, collect_sorted_rows

FEATURE_SCHEMA = "x int, word string"


def test_baseline_row_ignores_nulls_and_breaks_ties_lexicographically(spark):
    df = spark.createDataFrame(
        [(1, "b"), (2, "a"), (None, None), (None, None)], FEATURE_SCHEMA
    )
    roles = FeatureRoles(("x",), ("word",))
    assert collect_sorted_rows(compute_baseline_row(df, roles)) == [(1.5, "a")]
    assert collect_sorted_rows(compute_baseline_row(df.limit(0), roles)) == [
        (None, None)
    ]


def test_linear_attributions_are_centred_and_break_ties_by_name(spark):
    df = spark.createDataFrame([(1, "a"), (3, None)], FEATURE_SCHEMA)
    explainer = LinearExplainer.fit(
        LinearModel(1.0, {"x": 1.0}, {"word": {"a": 2.0}}), df, df.columns
    )
    assert explainer.baseline_score == 4
    top_features = df.select(explainer.strongest(df.schema, 2).alias("top")).select(
        "top.feature", "top.attribution"
    )
    assert top_features.collect() == [
        (["word", "x"], [1, -1]),
        (["word", "x"], [-1, 1]),
    ]
    assert collect_sorted_rows(explainer.importance(df)) == [
        ("word", 1, 0.5),
        ("x", 1, 0.5),
    ]


def test_sampled_shapley_converges_to_exact_values(spark):
    baseline = np.array([0.5, 1.0, 0.0, -1.0, 0.0])
    feature_indices = np.array([0, 1, 1, 2, 3])

    def predict(x):
        return np.tanh(x[:, 0] * x[:, 2] + x[:, 3]) + x[:, 1] * x[:, 4]

    def exact_shapley(x):
        sums = np.zeros(4)
        orders = list(permutations(range(4)))
        for order in orders:
            coalition_inputs = np.array(
                [
                    np.where(np.isin(feature_indices, order[:k]), x, baseline)
                    for k in range(5)
                ]
            )
            sums[list(order)] += np.diff(predict(coalition_inputs))
        return sums / len(orders)

    points = [[2.0, 0.0, 1.0, 0.5, 1.0], [0.5, 0.0, 1.0, 1.0, -2.0], baseline.tolist()]
    df = spark.createDataFrame([(point,) for point in points], "x array<double>")
    coarse_col, fine_col = (
        sampled_shapley(F.col("x"), predict, baseline, feature_indices, n)
        for n in (3, 600)
    )
    explained = df.select("x", coarse_col, fine_col)
    assert "Exchange" not in get_query_plan(explained)
    for x, coarse_values, fine_values in explained.collect():
        np.testing.assert_allclose(fine_values, exact_shapley(x), atol=0.02)
        assert sum(coarse_values) == pytest.approx(exact_shapley(x).sum())
        assert (coarse_values[0] == 0) == (x[0] == baseline[0])
    assert collect_sorted_rows(
        df.repartition(2).select(coarse_col)
    ) == collect_sorted_rows(df.select(coarse_col))
