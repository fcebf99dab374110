"""Image jobs over a directory of tables. Each run writes to a new shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.plans.images import photos
from tabwright.sources.tables import table_paths
from tabwright.storage import run_folder


def image_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the manifest to base64 requests and report the rejected lines."""
    source_paths = table_paths(data_dir, "image_manifest", "image_files")
    return photos.write_image_requests(
        spark, *source_paths, run_folder(spark, "image_requests")
    )


def image_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the image classifier, and return its predicted label for each image."""
    source_paths = table_paths(data_dir, "image_manifest", "image_files")
    return photos.train_image_classifier(
        spark, *source_paths, run_folder(spark, "image_classifier")
    )


def image_request_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the image classifier, then score the base64 requests built from the manifest."""
    source_paths = table_paths(data_dir, "image_manifest", "image_files")
    folder = run_folder(spark, "image_labels")
    photos.train_image_classifier(spark, *source_paths, folder)
    photos.write_image_requests(spark, *source_paths, folder)
    return photos.label_image_requests(
        spark, f"{folder}/requests", f"{folder}/model", folder
    )
