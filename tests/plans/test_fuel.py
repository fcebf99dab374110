from dataclasses import replace

import numpy as np
import pytest

from tabwright.plans.fuel import batch_scoring, expected_sql, networks, queries
from tabwright.plans.fuel.records import FEATURES
from tabwright.sources.tables import table_path, table_paths
from tests.helpers import run_duckdb


@pytest.fixture(scope="module")
def cars(data_dir):
    records = run_duckdb(expected_sql.FUEL_RECORDS, data_dir).to_pandas().dropna()
    origin_one_hot = {
        name: (records.origin == code) * 1
        for code, name in enumerate(FEATURES[-3:], start=1)
    }
    return (
        records.assign(**origin_one_hot, intercept=1).set_index("line_id").sort_index()
    )


@pytest.fixture(scope="module")
def median_error(cars):
    return (cars.mpg - cars.mpg.median()).abs().mean()


def mae_lower_bound(x, y):
    """Return a lower bound on any linear model's mean absolute error, using the dual problem."""
    x, y, residuals = x.to_numpy(float), y.to_numpy(), np.ones(len(y))
    for _ in range(500):
        sqrt_weights = 1 / np.sqrt(np.maximum(np.abs(residuals), 1e-7))
        residuals = (
            y - x @ np.linalg.lstsq(x * sqrt_weights[:, None], y * sqrt_weights)[0]
        )
    dual = residuals * sqrt_weights**2
    return dual @ y / np.abs(dual).max() / len(y)


def test_features_are_standardised_with_training_statistics(spark, data_dir, cars):
    prepared = queries.fuel_training_features(spark, data_dir).toPandas()
    prepared = prepared.set_index("line_id").sort_index()
    raw = cars[list(FEATURES)]
    train = raw[prepared.split == "train"]
    assert len(train) == round(0.8 * len(cars)) and set(prepared.split) == {
        "train",
        "test",
    }
    np.testing.assert_allclose(
        prepared[list(FEATURES)], (raw - train.mean()) / train.std(), atol=1e-9
    )
    assert prepared.mpg.equals(cars.mpg)


def test_network_outperforms_median_baseline(spark, data_dir, cars, median_error):
    scores = queries.fuel_training_job(spark, data_dir).toPandas()
    train_validation_count = round(0.8 * len(cars))
    split_boundaries = scores.split.value_counts()[
        ["train", "validation", "test"]
    ].cumsum()
    assert split_boundaries.tolist() == [
        train_validation_count * 8 // 10,
        train_validation_count,
        len(cars),
    ]
    test = scores[scores.split == "test"]
    assert (test.predicted_mpg - test.mpg).abs().mean() < 0.4 * median_error


def test_network_stays_accurate_with_many_shards(
    spark, data_dir, tmp_path, median_error
):
    spec = replace(networks.NETWORK_SPEC, rows_per_shard=100, epochs=40)
    source = table_path(data_dir, "fuel_lines")
    scores = networks.train_fuel_network(spark, source, str(tmp_path), spec).toPandas()
    test = scores[scores.split == "test"]
    assert (scores.split == "train").sum() > 15 * spec.rows_per_shard
    assert (test.predicted_mpg - test.mpg).abs().mean() < 0.45 * median_error


def test_custom_transform_can_change_row_count(spark, tiny_dir, tmp_path):
    def add_higher_horsepower_variants(batch):
        cars = batch[["line_id", "horsepower"]].dropna()
        return cars.merge(cars.assign(horsepower=cars.horsepower + 50), how="outer")

    source, weights_path = table_paths(tiny_dir, "fuel_lines", "model_weights")
    job_args = (
        spark,
        source,
        add_higher_horsepower_variants,
        "line_id long, horsepower double",
        weights_path,
    )
    scores = batch_scoring.score_transformed_cars(
        *job_args, str(tmp_path), "fuel_horsepower"
    ).toPandas()
    mpg_by_car = scores.groupby("line_id").predicted_mpg
    assert (
        set(mpg_by_car.size()) == {2}
        and (mpg_by_car.max() - mpg_by_car.min()).std() < 1e-9
    )
    with pytest.raises(ValueError, match="weight"):
        batch_scoring.score_transformed_cars(*job_args, str(tmp_path))


def test_max_scaled_network_predictions_correlate_with_mpg(spark, data_dir, cars):
    scores = queries.max_scaled_network_job(spark, data_dir).toPandas()
    train = scores[scores.split == "train"]
    test = scores[scores.split == "test"]
    assert (len(train), len(scores)) == (len(cars) * 8 // 10, len(cars))
    np.testing.assert_allclose(
        scores.train_mse, ((train.predicted_mpg - train.mpg) ** 2).mean()
    )
    assert test.predicted_mpg.corr(test.mpg) > 0.85


def test_multi_feature_models_meet_tighter_mae_threshold(
    spark, data_dir, cars, median_error
):
    models = (
        queries.fuel_model_comparison_job(spark, data_dir)
        .toPandas()
        .set_index("model_name")
    )
    relative_mae = models.test_mae / median_error
    assert set(models.test_rows) == {len(cars) - round(0.8 * len(cars))}
    assert relative_mae["reloaded"] == relative_mae["dnn_model"]
    assert relative_mae[["horsepower_model", "dnn_horsepower_model"]].max() < 0.7
    assert relative_mae[["linear_model", "dnn_model"]].max() < 0.45


def test_absolute_error_fit_is_near_mae_lower_bound(spark, data_dir, cars):
    fit = (
        queries.fuel_absolute_error_fit(spark, data_dir).toPandas().set_index("feature")
    )
    x = cars[fit.index]
    mae = (x @ fit.coefficient - cars.mpg).abs().mean()
    np.testing.assert_allclose(
        fit[["train_rows", "train_mae"]], [[len(cars), mae]] * 10
    )
    assert mae < 1.005 * mae_lower_bound(x, cars.mpg)


def test_learning_curve_reports_exact_mae_per_epoch(spark, data_dir, cars):
    curve = queries.fuel_learning_curve(spark, data_dir).toPandas()
    train = cars.iloc[: len(cars) * 8 // 10]
    validation = cars.iloc[len(cars) * 8 // 10 :]
    assert curve.epoch.tolist() == list(range(100))
    for epoch in curve.itertuples():
        for rows, reported_mae in (
            (train, epoch.train_mae),
            (validation, epoch.validation_mae),
        ):
            residuals = epoch.intercept + epoch.slope * rows.horsepower - rows.mpg
            assert reported_mae == pytest.approx(residuals.abs().mean(), rel=1e-10)
    lower_bound = mae_lower_bound(train[["intercept", "horsepower"]], train.mpg)
    assert curve.train_mae.iloc[-1] < 1.01 * lower_bound


def test_fits_return_no_rows_for_empty_input(spark, empty_dir):
    assert queries.fuel_absolute_error_fit(spark, empty_dir).isEmpty()
    assert queries.fuel_learning_curve(spark, empty_dir).isEmpty()


def test_response_curves_approximate_observed_mpg(spark, data_dir, cars, median_error):
    points = queries.horsepower_response_curve(spark, data_dir).toPandas()
    curves = points.pivot(
        index="horsepower", columns="model_name", values="predicted_mpg"
    )
    assert curves.index.tolist() == list(range(251))
    np.testing.assert_allclose(np.diff(curves.horsepower_model, 2), 0, atol=1e-9)
    cars_in_range = cars[cars.horsepower.between(0, 250)]
    residuals = curves.loc[cars_in_range.horsepower.round()].sub(
        cars_in_range.mpg.to_numpy(), axis=0
    )
    assert residuals.abs().mean().max() < 0.7 * median_error


def test_served_network_agrees_with_released_linear_model(spark, data_dir):
    network_scores = queries.fuel_network_scoring_stream(spark, data_dir).toPandas()
    linear_scores = run_duckdb(expected_sql.FUEL_REQUEST_SCORES, data_dir).to_pandas()
    joined = network_scores.merge(linear_scores, on="request_id")
    assert len(joined) == len(network_scores) == len(linear_scores)
    assert (joined.predicted_mpg_x - joined.predicted_mpg_y).abs().median() < 3
