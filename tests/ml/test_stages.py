import pytest
from pyspark.ml.feature import Binarizer

from tabwright.ml.stages import load_pipeline, publish_pipeline, save_pipeline
from tabwright.storage import copy_folder


def load_threshold(path):
    return load_pipeline(path).stages[0].getThreshold()


def test_published_model_is_unchanged_until_republished(spark, tmp_path):
    model_path = f"{tmp_path}/model"
    published_path = f"{tmp_path}/released"
    save_pipeline([Binarizer(threshold=1.0)], model_path)
    publish_pipeline(model_path, published_path)
    save_pipeline([Binarizer(threshold=2.0)], model_path)
    assert (load_threshold(model_path), load_threshold(published_path)) == (2, 1)
    publish_pipeline(model_path, published_path)
    assert load_threshold(published_path) == 2


def test_failed_save_preserves_previous_model(spark, tmp_path):
    save_pipeline([Binarizer(threshold=1.0)], str(tmp_path))
    with pytest.raises(AttributeError):
        save_pipeline([Binarizer(threshold=2.0), object()], str(tmp_path))
    assert load_threshold(str(tmp_path)) == 1


def test_copy_folder_raises_if_destination_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        copy_folder(spark, f"{tmp_path}/anything", str(tmp_path))
