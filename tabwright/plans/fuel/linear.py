"""Linear fuel models: robust regression, learning curves and serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.scalars import recode
from tabwright.ml.absolute_error import CONVERGENCE_TOLERANCE, fit_absolute_error
from tabwright.ml.encoders import scale_columns
from tabwright.ml.linear import INTERCEPT, LinearModel, load_model
from tabwright.operators.distributions import histograms
from tabwright.operators.splits import split_tail
from tabwright.plans.fuel.preparation import read_scales
from tabwright.plans.fuel.records import (
    FEATURES,
    KEY,
    LABEL,
    MEASURES,
    REGIONS,
    with_region_flags,
)
from tabwright.runtime import materialize, create_local_dataframe
from tabwright.sources.requests import parse_flat_instances
from tabwright.streaming.requests import (
    Answers,
    RequestStream,
    run_scoring_stream,
    read_request_stream,
)
from tabwright.streaming.runner import StreamOptions

ENDPOINT = "fuel"
MODEL_NAME = "fuel"


def fit_robust_coefficients(cars: DataFrame) -> DataFrame:
    """Fit mpg by least absolute error, and return coefficients in the features' original units."""
    train_rows, epochs = fit_absolute_error(
        cars, LABEL, FEATURES, tolerance=CONVERGENCE_TOLERANCE
    )
    rows = [
        (feature, coefficient, train_rows, last_epoch.train_mae)
        for last_epoch in epochs[-1:]
        for feature, coefficient in {
            INTERCEPT: last_epoch.model.intercept,
            **last_epoch.model.slopes,
        }.items()
    ]
    schema = "feature string, coefficient double, train_rows bigint, train_mae double"
    return create_local_dataframe(cars.sparkSession, rows, schema)


def compute_learning_curve(
    cars: DataFrame, feature: str = "horsepower", epochs: int = 100
) -> DataFrame:
    """Return a single-feature model's coefficients and MAE per epoch, validating on the last 20%."""
    split_df = split_tail(cars.select(*KEY, feature, LABEL), KEY)
    fit_result = fit_absolute_error(
        split_df, LABEL, [feature], F.col("is_validation"), epochs
    )
    curve = [
        (epoch, model.intercept, model.slopes[feature], train_mae, validation_mae)
        for epoch, (model, train_mae, validation_mae) in enumerate(fit_result.epochs)
    ]
    schema = "epoch int, intercept double, slope double, train_mae double, validation_mae double"
    return create_local_dataframe(cars.sparkSession, curve, schema)


def compute_residual_histogram(
    cars: DataFrame, model: LinearModel, num_bins: int = 25
) -> DataFrame:
    """Compute a histogram of the model's residuals (predicted minus actual mpg)."""
    residuals = cars.select((model.score(cars.schema) - F.col(LABEL)).alias("residual"))
    return histograms(materialize(residuals), ["residual"], num_bins).drop("feature")


def build_request_stream(
    spark: SparkSession, source: str, options: StreamOptions
) -> RequestStream:
    """Build the fuel request stream. Each car is a flat list of six measures and a region name."""

    def parse_requests(requests: DataFrame) -> DataFrame:
        cars = parse_flat_instances(requests, MEASURES, "region")
        region_codes = {region: code for code, region in REGIONS.items()}
        return with_region_flags(
            cars.withColumn("origin", recode(F.col("region"), region_codes))
        )

    return read_request_stream(spark, source, ENDPOINT, parse_requests, options)


def serve_fuel_requests(
    spark: SparkSession,
    source: str,
    statistics: str,
    weights: str,
    folder: str,
    options: StreamOptions = StreamOptions(),
) -> Answers:
    """Standardise fuel requests with the stored training statistics, then score them."""
    scales = read_scales(spark, statistics)
    model = load_model(spark, weights, MODEL_NAME)

    def score(cars: DataFrame) -> DataFrame:
        standardized_df = cars.withColumns(scale_columns(scales))
        return standardized_df.withColumn(
            "predicted_mpg", model.score(standardized_df.schema)
        )

    request_stream = build_request_stream(spark, source, options)
    return run_scoring_stream(request_stream, score, ["predicted_mpg"], folder, options)
