"""Batch scoring with user-defined preprocessing."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.ml.encoders import Scales
from tabwright.ml.linear import load_model
from tabwright.plans.fuel.linear import MODEL_NAME
from tabwright.plans.fuel.preparation import read_scales, write_statistics
from tabwright.plans.fuel.records import (
    FEATURES,
    KEY,
    LABEL,
    REGIONS,
    prepare_complete_cars,
    ingest_fuel_records,
    parse_records,
)
from tabwright.sources.schemas import TEXT_LINES, build_columns_ddl
from tabwright.sources.tables import read_source, write_table

BatchTransform = Callable[[pd.DataFrame], pd.DataFrame]

STANDARDIZED_CARS_SCHEMA = f"line_id bigint, {build_columns_ddl(FEATURES, 'double')}"


def score_transformed_cars(
    spark: SparkSession,
    source: str,
    transform: BatchTransform,
    schema: str,
    weights: str,
    folder: str,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Apply ``transform`` to all valid records in pandas batches, and score the resulting rows.

    ``schema`` is the transform's output schema and must include every feature of the stored model.
    The ``folder/predictions`` table is overwritten with the non-feature columns, a ``features``
    array in schema order, and ``predicted_mpg``.
    """
    model = load_model(spark, weights, model_name)
    records = ingest_fuel_records(spark, source, folder)
    transformed_df = records.mapInPandas(
        lambda batches: map(transform, batches), schema
    )
    model.require_inputs(transformed_df.columns)
    feature_columns = [name for name in transformed_df.columns if name in model.slopes]
    predictions = transformed_df.select(
        *transformed_df.drop(*feature_columns).columns,
        F.array(*feature_columns).alias("features"),
        model.score(transformed_df.schema).alias("predicted_mpg"),
    )
    return write_table(predictions, f"{folder}/predictions")


def score_standardized_cars(
    spark: SparkSession, source: str, weights: str, folder: str
) -> DataFrame:
    """Write statistics for all complete records, then standardise with them and score the cars."""
    statistics_path = f"{folder}/statistics"
    records = parse_records(read_source(spark, source, TEXT_LINES)).records
    write_statistics(prepare_complete_cars(records), statistics_path)
    transform = make_standardizer(read_scales(spark, statistics_path))
    return score_transformed_cars(
        spark, source, transform, STANDARDIZED_CARS_SCHEMA, weights, folder
    )


def make_standardizer(scales: Scales) -> BatchTransform:
    """Build a transform that drops cars with null features, one-hot encodes regions and standardises."""

    def standardize(batch: pd.DataFrame) -> pd.DataFrame:
        cars = batch.drop(columns=LABEL).dropna()
        region_flags = {
            region.lower(): cars.origin == code for code, region in REGIONS.items()
        }
        features = cars.assign(**region_flags)[list(scales)].astype(float)
        for name, (mean, stddev) in scales.items():
            features[name] = (features[name] - mean) / stddev if stddev else 0.0
        return pd.concat([cars[KEY], features], axis=1)

    return standardize
