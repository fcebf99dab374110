import math

import pytest

from tabwright.ml.encoders import (
    FeatureRoles,
    Scaling,
    build_bucketizer,
    fit_encoder,
    fit_scales,
    scale_columns,
)
from tabwright.ml.labels import LabelIndex
from tabwright.ml.stages import load_pipeline, save_and_reload
from tabwright.storage import write_document
from tests.helpers import collect_sorted_rows


@pytest.mark.parametrize(
    "scaling, expected",
    [
        (Scaling.SAMPLE_DEVIATION, [-1, 0, 1]),
        (Scaling.POPULATION_DEVIATION, [-math.sqrt(1.5), 0, math.sqrt(1.5)]),
        (Scaling.MAXIMUM, [1 / 3, 2 / 3, 1]),
    ],
)
def test_scaling_ignores_non_finite_values(spark, scaling, expected):
    rows = [(x, 0) for x in (1.0, 2.0, 3.0, None, math.nan, math.inf)]
    df = spark.createDataFrame(rows, "x double, flat int")
    result = df.withColumns(
        scale_columns(fit_scales(df, df.columns, scaling))
    ).collect()
    assert [row.x for row in result] == pytest.approx([*expected, None, None, None])
    assert {row.flat for row in result} == {0}


def test_infers_feature_roles_from_column_types(spark):
    df = spark.createDataFrame(
        [], "id string, a int, b float, c string, d date, label int"
    )
    assert FeatureRoles.from_types(df, ignore=["id", "label"]) == FeatureRoles(
        ("a", "b"), ("c",)
    )


def test_reloaded_encoder_maps_rare_null_and_unseen_values_to_slot_zero(
    spark, tmp_path
):
    words = ["z", "z", "", "a", None, None, None]
    train_df = spark.createDataFrame(
        [(None, word) for word in words], "x double, word string"
    )
    encoder = fit_encoder(train_df, FeatureRoles(("x",), ("word",)), slots=3)
    test_df = spark.createDataFrame(
        [(9.0, word) for word in (None, "", "Z", "a", "z")], train_df.schema
    )
    encoded = save_and_reload([encoder], str(tmp_path)).transform(test_df)
    assert dict(encoded.select("word", "features").collect()) == {
        "z": [0, 0, 1, 0],
        "": [0, 0, 0, 1],
        **dict.fromkeys([None, "Z", "a"], [0, 1, 0, 0]),
    }


def test_reloaded_bucketizer_bins_values_outside_training_range(spark, tmp_path):
    model = save_and_reload(
        [build_bucketizer({"x": [1, 4, 9], "flat": [7]})], str(tmp_path)
    )
    df = spark.createDataFrame([(-5, 0), (3, 7), (4, 7), (99, 99)], "x int, flat int")
    assert collect_sorted_rows(model.transform(df).select("x_bin", "flat_bin")) == [
        (0, 0),
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_labels_are_indexed_by_first_appearance(spark):
    df = spark.createDataFrame(
        [(5, "a"), (2, "b"), (1, None), (3, "B"), (9, "b")], "id long, y string"
    )
    index = LabelIndex.fit(df, "y", order="id")
    assert index.names() == ["b", "B", "a"]
    assert collect_sorted_rows(index.attach(df).select("id", "label_index")) == [
        (2, 0),
        (3, 1),
        (5, 2),
        (9, 0),
    ]


def test_load_pipeline_rejects_incomplete_model_or_disallowed_module(spark, tmp_path):
    write_document(spark, f"{tmp_path}/model.json", None)
    with pytest.raises(FileNotFoundError):
        load_pipeline(str(tmp_path))
    write_document(
        spark, f"{tmp_path}/model.json", [{"module": "json", "class": "JSONDecoder"}]
    )
    with pytest.raises(ValueError, match="not a source of model stages"):
        load_pipeline(str(tmp_path))
