"""Base classes, persistence and shared helpers for this library's ML pipeline stages."""

from __future__ import annotations

import importlib
from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession

from tabwright.runtime import parallel_map
from tabwright.storage import (
    copy_folder,
    read_document,
    generate_run_name,
    write_document,
)

VECTOR_COLUMN = "_vector"

_STAGE_PACKAGES = ("pyspark.ml.", "tabwright.ml.")


class FittedStage(Transformer):
    """A transformer whose entire fitted state is JSON-serialisable."""

    def __init__(self, **state: Any):
        super().__init__()
        self.state = state


class FeatureVector(FittedStage):
    """Converts the ``features`` array to the vector column that MLlib models expect."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(VECTOR_COLUMN, array_to_vector("features"))


def save_pipeline(stages: Sequence[Transformer], path: str) -> None:
    """Save the encoders and model together, replacing any previously saved pipeline.

    MLlib stages are saved in parallel to a new subdirectory. The ``model.json`` manifest lists all
    stages and holds the state of each :class:`FittedStage`. It is written last, so an interrupted
    run leaves the previous model intact.
    """
    spark = SparkSession.active()
    version = generate_run_name("stages")

    def save_stage(index: int) -> dict[str, Any]:
        stage = stages[index]
        entry = {"module": type(stage).__module__, "class": type(stage).__name__}
        if isinstance(stage, FittedStage):
            return {**entry, "state": stage.state}
        stage.save(f"{path}/{version}/{index}")
        return {**entry, "folder": f"{version}/{index}"}

    write_document(
        spark, f"{path}/model.json", parallel_map(spark, save_stage, range(len(stages)))
    )


def publish_pipeline(source: str, target: str) -> None:
    """Copy a saved model, so the released artifacts are identical to those evaluated."""
    spark = SparkSession.active()
    version = generate_run_name("stages")
    entries = _read_stage_manifest(spark, source)

    def copy_stage(index: int) -> dict[str, Any]:
        entry = entries[index]
        if "folder" not in entry:
            return entry
        copy_folder(spark, f"{source}/{entry['folder']}", f"{target}/{version}/{index}")
        return {**entry, "folder": f"{version}/{index}"}

    write_document(
        spark,
        f"{target}/model.json",
        parallel_map(spark, copy_stage, range(len(entries))),
    )


def load_pipeline(path: str) -> PipelineModel:
    """Load a model saved by :func:`save_pipeline` for batch or streaming scoring."""
    spark = SparkSession.active()

    def load_stage(entry: dict[str, Any]) -> Transformer:
        if not entry["module"].startswith(_STAGE_PACKAGES):
            raise ValueError(f"{entry['module']} is not a source of model stages.")
        stage_class = getattr(importlib.import_module(entry["module"]), entry["class"])
        if issubclass(stage_class, FittedStage):
            return stage_class(**entry["state"])
        return stage_class.load(f"{path}/{entry['folder']}")

    return PipelineModel(
        parallel_map(spark, load_stage, _read_stage_manifest(spark, path))
    )


def save_and_reload(stages: Sequence[Transformer], path: str) -> PipelineModel:
    """Save a model and reload it, so that a job's metrics describe the persisted model."""
    save_pipeline(stages, path)
    return load_pipeline(path)


def nominal(index: Column, name: str, num_levels: int) -> Column:
    """Attach cardinality metadata to an index column, saving MLlib a pass over the data."""
    attribute = {"type": "nominal", "num_vals": num_levels}
    return index.cast("double").alias(name, metadata={"ml_attr": attribute})


def arrow_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length numeric lists to a matrix with one row per list."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _read_stage_manifest(spark: SparkSession, path: str) -> list[dict[str, Any]]:
    entries = read_document(spark, f"{path}/model.json")
    if entries is None:
        raise FileNotFoundError(f"{path} holds no completely saved model.")
    return entries
