"""Dataset splits and persisted feature statistics for training and serving fuel models."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.randomness import DEFAULT_SEED
from tabwright.functions.scalars import recode
from tabwright.ml.encoders import Scales, scale_columns
from tabwright.operators.profile import describe
from tabwright.operators.splits import filter_by_split, share, assign_exact_splits
from tabwright.plans.fuel.records import (
    FEATURES,
    KEY,
    LABEL,
    prepare_complete_cars,
    ingest_fuel_records,
)
from tabwright.runtime import collect_bounded
from tabwright.sources.text_files import read_csv, write_csv

STATISTICS_SCHEMA = (
    "column_name string, value_count bigint, mean double, std double, "
    "min_value double, q25 double, q50 double, q75 double, max_value double"
)

_TEST_BOUNDARY = share(0.8, round)
_SPLIT_BOUNDARIES = {
    "train": lambda size: share(0.8)(_TEST_BOUNDARY(size)),
    "validation": _TEST_BOUNDARY,
}


class PreparedCars(NamedTuple):
    """Unscaled, complete car records with a ``split`` column, and their scaling parameters."""

    cars: DataFrame
    scales: Scales


def write_statistics(train_df: DataFrame, path: str) -> None:
    """Write each feature's count, mean, standard deviation, min, max and quartiles to CSV."""
    stats_df = describe(train_df, FEATURES).drop("null_count", "skewness")
    write_csv(stats_df.coalesce(1), path)


def read_scales(spark: SparkSession, path: str) -> Scales:
    """Read each feature's mean and standard deviation from the saved statistics."""
    rows = collect_bounded(
        read_csv(spark, path, STATISTICS_SCHEMA), len(FEATURES), "feature statistics"
    )
    scales = {row.column_name: (row.mean or 0.0, row.std or 0.0) for row in rows}
    return {name: scales[name] for name in FEATURES}


def prepare_cars(
    spark: SparkSession, source: str, folder: str, seed: int = DEFAULT_SEED
) -> PreparedCars:
    """Hold out 20% of the complete records for testing and 20% of the remainder for validation.

    Statistics of the train and validation splits are written to ``folder/statistics``. The scaling
    parameters are read back from there, so training and serving use identical values.
    """
    complete_df = prepare_complete_cars(ingest_fuel_records(spark, source, folder))
    cars_df = assign_exact_splits(complete_df, KEY, _SPLIT_BOUNDARIES, "test", seed)
    stats_path = f"{folder}/statistics"
    write_statistics(filter_by_split(cars_df, "train", "validation"), stats_path)
    return PreparedCars(cars_df, read_scales(spark, stats_path))


def standardize_features(prepared: PreparedCars) -> DataFrame:
    """Return the label and nine standardized features, merging the validation split into train."""
    split = recode(F.col("split"), {"validation": "train"}, keep_other=True)
    standardized_df = prepared.cars.withColumns(
        {"split": split, **scale_columns(prepared.scales)}
    )
    return standardized_df.select(*KEY, "split", LABEL, *FEATURES)
