"""Fuel queries and jobs over a directory of tables. Each run writes to a new shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.ml.linear import LinearModel, load_model
from tabwright.operators.correlation import correlation_matrix
from tabwright.operators.distributions import densities, pair_counts
from tabwright.operators.metrics import compare_regressors
from tabwright.operators.splits import split_tail
from tabwright.plans.fuel import batch_scoring, linear, networks, preparation, records
from tabwright.runtime import materialize
from tabwright.sources.delimited import ParsedLines
from tabwright.sources.tables import load_table, table_path, table_paths
from tabwright.storage import run_folder

PLOTTED_COLUMNS = ("mpg", "cylinders", "displacement", "weight")


def fuel_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text lines into typed records and quarantine invalid lines."""
    return records.ingest_fuel_records(spark, *_get_job_paths(spark, data_dir))


def fuel_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that failed parsing, with the failure reason."""
    return _load_parsed_lines(spark, data_dir).quarantine


def fuel_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fuel records and return summary statistics for each column."""
    return records.explore_fuel_records(spark, *_get_job_paths(spark, data_dir))


def fuel_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the fuel records."""
    return correlation_matrix(
        _load_parsed_lines(spark, data_dir).records, list(records.FIELD_TYPES)
    )


def fuel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of each plotted column for the diagonal of a scatter matrix."""
    return densities(_load_plot_data(spark, data_dir), PLOTTED_COLUMNS)


def fuel_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram per column pair for the off-diagonal panels of a scatter matrix."""
    return pair_counts(_load_plot_data(spark, data_dir), PLOTTED_COLUMNS)


def validation_tail_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 20% of the complete records for validation."""
    return split_tail(
        _load_complete_cars(spark, data_dir).select(records.KEY), records.KEY
    )


def fuel_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete records 80/20 and standardize them with saved training statistics."""
    prepared = preparation.prepare_cars(spark, *_get_job_paths(spark, data_dir))
    return preparation.standardize_features(prepared)


def fuel_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the regression network, and return its prediction for every car."""
    return networks.train_fuel_network(spark, *_get_job_paths(spark, data_dir))


def max_scaled_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the wide network on features scaled by their maxima."""
    return networks.train_max_scaled_network(spark, *_get_job_paths(spark, data_dir))


def fuel_model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test MAE of linear and neural models, using horsepower only or all features."""
    return networks.compare_fuel_models(spark, *_get_job_paths(spark, data_dir))


def horsepower_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict MPG over a horsepower grid with single-feature linear and neural models."""
    return networks.compute_response_curves(_load_complete_cars(spark, data_dir))


def fuel_absolute_error_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model that is robust to outliers and return its coefficients."""
    return linear.fit_robust_coefficients(_load_complete_cars(spark, data_dir))


def fuel_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the training and validation error of the horsepower model over 100 epochs."""
    return linear.compute_learning_curve(_load_complete_cars(spark, data_dir))


def fuel_regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the released linear models by mean absolute and mean squared error."""
    cars_df = _load_complete_cars(spark, data_dir)
    model_names = ("fuel_horsepower", "fuel_linear")
    predictions = {
        name: _load_released_model(spark, data_dir, name).score(cars_df.schema)
        for name in model_names
    }
    return compare_regressors(cars_df, records.LABEL, predictions)


def fuel_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the released linear model's residuals."""
    return linear.compute_residual_histogram(
        _load_complete_cars(spark, data_dir),
        _load_released_model(spark, data_dir, "fuel_linear"),
    )


def custom_transform_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all records with a pandas function and score them with the released model."""
    source_paths = table_paths(data_dir, "fuel_lines", "model_weights")
    return batch_scoring.score_standardized_cars(
        spark, *source_paths, run_folder(spark, "fuel_batch")
    )


def fuel_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feature statistics for all complete records, then score the request stream."""
    requests_path, weights_path = table_paths(
        data_dir, "scoring_requests", "model_weights"
    )
    folder = run_folder(spark, "fuel_serving")
    stats_path = f"{folder}/statistics"
    preparation.write_statistics(_load_complete_cars(spark, data_dir), stats_path)
    outputs = linear.serve_fuel_requests(
        spark, requests_path, stats_path, weights_path, folder
    )
    return outputs.predictions.drop("instance_index")


def fuel_network_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the regression network, then score the request stream with the saved model."""
    source, folder = _get_job_paths(spark, data_dir)
    networks.train_fuel_network(spark, source, folder)
    requests_path = table_path(data_dir, "scoring_requests")
    return networks.serve_fuel_network(
        spark, requests_path, f"{folder}/model", folder
    ).predictions


def _get_job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "fuel_lines"), run_folder(spark, "fuel")


def _load_parsed_lines(spark: SparkSession, data_dir: str) -> ParsedLines:
    return records.parse_records(load_table(spark, data_dir, "fuel_lines"))


def _load_plot_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _load_parsed_lines(spark, data_dir).records.select(*PLOTTED_COLUMNS)
    )


def _load_complete_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.prepare_complete_cars(_load_parsed_lines(spark, data_dir).records)


def _load_released_model(spark: SparkSession, data_dir: str, name: str) -> LinearModel:
    return load_model(spark, table_path(data_dir, "model_weights"), name)
