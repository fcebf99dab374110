"""Neural network regressors for fuel economy."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.ml.absolute_error import CONVERGENCE_TOLERANCE, fit_absolute_error
from tabwright.ml.encoders import (
    FeatureEncoder,
    FeatureRoles,
    Scaling,
    fit_encoder,
    fit_scales,
)
from tabwright.ml.linear import LinearModel
from tabwright.ml.network import NetworkSpec, history_table, train_networks
from tabwright.ml.reports import Report, write_report
from tabwright.ml.shards import build_shards
from tabwright.ml.stages import load_pipeline, save_and_reload
from tabwright.operators.metrics import compare_regressors
from tabwright.operators.splits import filter_by_split, share, assign_exact_splits
from tabwright.plans.fuel.linear import build_request_stream
from tabwright.plans.fuel.preparation import prepare_cars
from tabwright.plans.fuel.records import (
    FEATURES,
    KEY,
    LABEL,
    MEASURES,
    prepare_complete_cars,
    ingest_fuel_records,
)
from tabwright.runtime import materialize, run_concurrently
from tabwright.sources.tables import write_table
from tabwright.storage import write_document
from tabwright.streaming.requests import Answers, run_scoring_stream
from tabwright.streaming.runner import StreamOptions

NETWORK_SPEC = NetworkSpec((64, 64), "mse", "rmsprop", epochs=1000, patience=10)
WIDE_NETWORK_SPEC = NetworkSpec(
    (128, 128), "mse", "rmsprop", learning_rate=0.01, batch_size=16, epochs=5
)
ROBUST_NETWORK_SPEC = NetworkSpec((64, 64), "mae", epochs=100)

_ROBUST_LINEAR_SPEC = replace(ROBUST_NETWORK_SPEC, hidden=(), learning_rate=0.1)
_HORSEPOWER_ONLY = (FEATURES.index("horsepower"),)
COMPARED_MODELS = {
    "horsepower_model": replace(_ROBUST_LINEAR_SPEC, inputs=_HORSEPOWER_ONLY),
    "linear_model": _ROBUST_LINEAR_SPEC,
    "dnn_horsepower_model": replace(ROBUST_NETWORK_SPEC, inputs=_HORSEPOWER_ONLY),
    "dnn_model": ROBUST_NETWORK_SPEC,
}


def train_fuel_network(
    spark: SparkSession, source: str, folder: str, spec: NetworkSpec = NETWORK_SPEC
) -> DataFrame:
    """Ingest raw text, train a network with early stopping, and save it with its statistics."""
    cars_df, scales = prepare_cars(spark, source, folder, spec.seed)
    return _train_and_report(
        cars_df, FeatureEncoder.of(scales), spec, folder
    ).predictions


def train_max_scaled_network(
    spark: SparkSession, source: str, folder: str, spec: NetworkSpec = WIDE_NETWORK_SPEC
) -> DataFrame:
    """Scale the raw columns by their training maxima, then train and save a wide network."""
    complete_df = prepare_complete_cars(ingest_fuel_records(spark, source, folder))
    cars_df = assign_exact_splits(
        complete_df, KEY, {"train": share(0.8)}, "test", spec.seed
    )
    scales = fit_scales(
        filter_by_split(cars_df, "train"), [*MEASURES, "origin"], Scaling.MAXIMUM
    )
    write_document(
        spark,
        f"{folder}/maxima.json",
        {name: maximum for name, (_, maximum) in scales.items()},
    )
    report = _train_and_report(cars_df, FeatureEncoder.of(scales), spec, folder)
    return report.with_metric("train", "mse")


def compare_fuel_models(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Compare the test MAE of linear and neural models, using horsepower only or all features.

    All four models are trained in the same passes over the data. The ``reloaded`` result comes
    from saving ``dnn_model`` and loading it back.
    """
    cars_df, scales = prepare_cars(spark, source, folder)
    encoder = FeatureEncoder.of(scales)
    shards = build_shards(encoder.transform(cars_df), LABEL, KEY)
    models = dict(
        zip(COMPARED_MODELS, train_networks(shards, list(COMPARED_MODELS.values())))
    )
    write_table(history_table(spark, models), f"{folder}/history")

    reloaded_model = save_and_reload(
        [encoder, models["dnn_model"].network], f"{folder}/model"
    )
    predictions_df = reloaded_model.transform(filter_by_split(cars_df, "test")).select(
        *KEY,
        LABEL,
        *[model.network.output().alias(name) for name, model in models.items()],
        F.col("prediction").alias("reloaded"),
    )
    saved_df = write_table(predictions_df, f"{folder}/test_predictions")
    metrics_df = compare_regressors(
        saved_df, LABEL, {name: F.col(name) for name in [*models, "reloaded"]}
    )
    return metrics_df.selectExpr(
        "model_name", "eval_rows AS test_rows", "mae AS test_mae"
    )


def compute_response_curves(cars_df: DataFrame, max_horsepower: int = 250) -> DataFrame:
    """Fit horsepower-only linear and neural models and predict MPG from 0 to ``max_horsepower``."""
    spark = cars_df.sparkSession
    cars_df = materialize(cars_df.select(*KEY, "horsepower", LABEL))
    encoder = fit_encoder(cars_df, FeatureRoles(numeric=("horsepower",)))
    shards = build_shards(
        encoder.transform(cars_df).withColumn("split", F.lit("train")), LABEL, KEY
    )
    epochs, (dnn_model,) = run_concurrently(
        spark,
        lambda: fit_absolute_error(
            cars_df, LABEL, ["horsepower"], tolerance=CONVERGENCE_TOLERANCE
        ).epochs,
        lambda: train_networks(shards, [ROBUST_NETWORK_SPEC]),
    )
    linear_model = epochs[-1].model if epochs else LinearModel()
    grid_df = spark.range(0, max_horsepower + 1, numPartitions=1).selectExpr(
        "int(id) AS horsepower"
    )
    curves_df = encoder.transform(grid_df).select(
        "horsepower",
        linear_model.score(grid_df.schema).alias("horsepower_model"),
        dnn_model.network.output().alias("dnn_horsepower_model"),
    )
    unpivoted_df = curves_df.unpivot("horsepower", None, "model_name", "predicted_mpg")
    return unpivoted_df.select("model_name", "horsepower", "predicted_mpg")


def serve_fuel_network(
    spark: SparkSession,
    source: str,
    model: str,
    folder: str,
    options: StreamOptions = StreamOptions(),
) -> Answers:
    """Score streaming fuel requests with a saved pipeline that includes its training statistics."""
    pipeline = load_pipeline(model)
    return run_scoring_stream(
        build_request_stream(spark, source, options),
        lambda df: pipeline.transform(df).withColumnRenamed(
            "prediction", "predicted_mpg"
        ),
        ["predicted_mpg"],
        folder,
        options,
    )


def _train_and_report(
    cars_df: DataFrame, encoder: FeatureEncoder, spec: NetworkSpec, folder: str
) -> Report:
    shards = build_shards(encoder.transform(cars_df), LABEL, KEY, spec.rows_per_shard)
    (model,) = train_networks(shards, [spec])
    scored_df = model.store(encoder, folder).transform(cars_df)
    predictions_df = scored_df.select(
        *KEY, LABEL, "split", F.col("prediction").alias("predicted_mpg")
    )
    error = F.col("predicted_mpg") - F.col(LABEL)
    return write_report(
        predictions_df, folder, mae=F.avg(F.abs(error)), mse=F.avg(error * error)
    )
