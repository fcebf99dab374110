"""Cover queries and jobs over a data directory. Outputs are written to a new shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.ml.linear import load_class_models
from tabwright.operators.correlation import correlation_matrix
from tabwright.operators.distributions import histograms, pair_counts
from tabwright.operators.metrics import confusion_matrix
from tabwright.operators.profile import box_stats, describe_approx
from tabwright.operators.splits import TRAIN_VALIDATION_BOUNDARIES, shuffle_and_split
from tabwright.plans.cover import linear
from tabwright.runtime import ensure_min_partitions
from tabwright.sources.schemas import COVER_FEATURES, TERRAIN_MEASURES
from tabwright.sources.tables import load_table, table_path, table_paths
from tabwright.storage import run_folder


def terrain_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each terrain measure."""
    return histograms(_load_cells(spark, data_dir), TERRAIN_MEASURES)


def terrain_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each terrain measure."""
    int_casts = {
        name: F.col(name).cast("int") for name in ("lower_whisker", "upper_whisker")
    }
    return box_stats(_load_cells(spark, data_dir), TERRAIN_MEASURES).withColumns(
        int_casts
    )


def terrain_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram with 10x10 bins for every pair of terrain measures."""
    return pair_counts(_load_cells(spark, data_dir), TERRAIN_MEASURES)


def cover_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cover request stream with the released model."""
    input_paths = table_paths(data_dir, "scoring_requests", "model_weights")
    folder = run_folder(spark, "cover_serving")
    return linear.serve_cover_requests(spark, *input_paths, folder).predictions


def _load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "cover_cells")
