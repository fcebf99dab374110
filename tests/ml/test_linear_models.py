import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tabwright.ml.encoders import FeatureRoles
from tabwright.ml.external import score_with_saved_model
from tabwright.ml.linear import LinearModel, class_scores, load_model
from tabwright.ml.logistic import fit_logistic

MODEL = LinearModel(
    0.5, {"x": 2.0, "word": 9.0, "absent": 9.0}, {"word": {"a": -0.5, "": 3.0}}
)


def test_score_ignores_missing_and_unmatched_values(spark):
    rows = [(1.0, ""), (None, "a"), (math.nan, "A"), (0.0, "7"), (0.0, None)]
    scored = MODEL.classify(
        spark.createDataFrame(rows, "x double, word string")
    ).collect()
    assert [row.logit for row in scored] == [5.5, 0.0, 0.5, 0.5, 0.5]
    assert [row.prediction for row in scored] == [1, 0, 1, 1, 1]


def test_class_scores_match_individual_model_scores(spark):
    df = spark.createDataFrame([(1, 4), (None, -2)], "x int, y int")
    models = [MODEL, LinearModel(-1.0, {"y": 0.25})]
    individual_scores = F.array(*[model.score(df.schema) for model in models])
    assert all(
        a == b
        for a, b in df.select(
            class_scores(models, df.columns), individual_scores
        ).collect()
    )


def test_model_save_and_load_round_trip(spark, tmp_path):
    MODEL.save(spark, str(tmp_path), "mine")
    assert load_model(spark, str(tmp_path), "mine") == MODEL
    with pytest.raises(ValueError, match="no model called 'other'"):
        load_model(spark, str(tmp_path), "other")


def test_require_inputs_raises_on_missing_feature():
    with pytest.raises(ValueError, match="absent"):
        MODEL.require_inputs(["x", "word"])


def test_logistic_regression_recovers_true_weights_in_original_scale(spark):
    rng = np.random.default_rng(0)
    x = 1e12 + rng.normal(0, 1000, 20_000)
    word = rng.choice(["a", "b", None], 20_000)
    logit = 0.001 * (x - 1e12) + 1.0 * (word == "a") - 0.5 * (word == "b")
    label = (rng.logistic(size=20_000) < logit).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"x": x, "word": word, "label": label}))
    df = df.withColumn("blank", F.lit(None).cast("string"))
    model = fit_logistic(df, "label", FeatureRoles(("x",), ("word", "blank")))
    assert model.slopes["x"] == pytest.approx(0.001, rel=0.1)
    assert model.categories["word"] == pytest.approx({"a": 1.0, "b": -0.5}, abs=0.12)
    mean_probability = model.classify(df).agg(F.avg("probability")).first()[0]
    assert mean_probability == pytest.approx(label.mean(), abs=1e-3)


def test_fits_weight_for_rare_category_in_high_cardinality_feature(spark, monkeypatch):
    counts = [(f"common {n}", label, 50) for n in range(1500) for label in (0, 1)]
    counts += [("rare", 0, 8), ("rare", 1, 72)]
    df = spark.createDataFrame(counts, "word string, label int, rows int")
    roles = FeatureRoles(categorical=("word",))
    scored = fit_logistic(df, "label", roles, weight="rows").classify(df)
    probabilities = dict(scored.select("word", "probability").collect())
    assert (probabilities["rare"], probabilities["common 1499"]) == pytest.approx(
        (0.9, 0.5), abs=0.01
    )
    monkeypatch.setattr("tabwright.ml.logistic.MAX_WEIGHTS", 1000)
    with pytest.raises(ValueError, match="at most 999 categories"):
        fit_logistic(df, "label", roles, weight="rows")


@pytest.mark.parametrize("size", [0, 9])
def test_single_class_or_empty_input_gives_finite_intercept_only_model(spark, size):
    df = spark.range(size).withColumn("label", F.lit(0))
    model = fit_logistic(df, "label", FeatureRoles(("id",)))
    assert model == LinearModel(math.log(0.5 / (size + 0.5)))


def test_external_model_loads_once_per_task_and_skips_non_finite_rows(spark, tmp_path):
    (tmp_path / "model.json").write_text('{"factor": 3}')
    load_count = spark.sparkContext.accumulator(0)

    def load(contents):
        load_count.add(1)
        return json.loads(contents)

    def predict(model, rows):
        return model["factor"] * np.asarray_chkfinite(rows)[:, 0]

    invalid_value = F.get(F.lit([None, math.nan, math.inf]), F.col("id").cast("int"))
    df = spark.range(0, 60_000, numPartitions=2).withColumn(
        "x", F.when(F.col("id") < 3, invalid_value).otherwise(1.0)
    )
    scored = score_with_saved_model(df, ["x"], f"{tmp_path}/model.json", load, predict)
    assert dict(scored.groupBy("score").count().collect()) == {3.0: 59_997, None: 3}
    assert load_count.value == 2
