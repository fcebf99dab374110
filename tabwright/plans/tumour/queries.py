"""Tumour queries and jobs over a data directory. Jobs write to a new shared run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.ml.linear import LinearModel, load_model
from tabwright.operators.metrics import confusion_matrix
from tabwright.operators.splits import shuffle_into_batches
from tabwright.plans.tumour import linear
from tabwright.sources.tables import load_table, table_path, table_paths
from tabwright.storage import run_folder

# Run full-length trials, but fewer than the job's 20, since each can take thousands of rounds.
SEARCH_BUDGET = 4


def tumour_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of the released model."""
    return linear.compute_full_roc_curve(_score_samples(spark, data_dir))


def external_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the released model to a file and score all samples with it as a black-box model."""
    model_path = f"{run_folder(spark, 'tumour_export')}/model.json"
    linear.export_portable_model(
        spark, _load_released_model(spark, data_dir), model_path
    )
    return linear.score_with_portable_model(_load_samples(spark, data_dir), model_path)


def tumour_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the tumour request stream with the released model."""
    sources = table_paths(data_dir, "scoring_requests", "model_weights")
    folder = run_folder(spark, "tumour_serving")
    return linear.serve_tumour_requests(spark, *sources, folder).predictions


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "tumour_samples")


def _load_released_model(spark: SparkSession, data_dir: str) -> LinearModel:
    return load_model(spark, table_path(data_dir, "model_weights"), linear.MODEL_NAME)


def _score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.score_valid_samples(
        _load_samples(spark, data_dir), _load_released_model(spark, data_dir)
    )
