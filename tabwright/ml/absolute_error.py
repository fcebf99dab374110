"""Least absolute deviations (L1) linear regression, which is robust to outliers.

MLlib does not provide this loss, so it is fitted by iteratively reweighted least squares (IRLS).
Each epoch is a single pass that weights every row by its inverse absolute residual and aggregates
the normal equations, a few dozen values, which are then solved on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.ml.encoders import FeatureEncoder
from tabwright.ml.linear import LinearModel
from tabwright.ml.shards import Block, Shards, shards_in_place
from tabwright.runtime import cached

CONVERGENCE_TOLERANCE = 1e-5

# Smaller absolute residuals are clipped to this value, which caps the sample weights.
_MIN_RESIDUAL = 1e-6
# Over-relaxation factor. An IRLS step still reduces the error when scaled by any factor below 2,
# and the larger step halves the number of passes.
_STEP_SIZE = 1.8


class Epoch(NamedTuple):
    """The model at the end of an epoch, with its exact mean absolute errors."""

    model: LinearModel
    train_mae: float
    validation_mae: float | None


class AbsoluteErrorFit(NamedTuple):
    """The training row count and epoch history. ``epochs`` is empty without training rows."""

    train_rows: int
    epochs: list[Epoch]


def fit_absolute_error(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    is_validation: Column | None = None,
    max_epochs: int = 100,
    tolerance: float | None = None,
) -> AbsoluteErrorFit:
    """Fit an L1 regression of ``label`` on rows without missing values, with no shuffle.

    Starting from the least squares solution, each epoch evaluates one full-batch step. A step that
    increases the training error is rejected, and the next epoch retries with half the step. If
    ``tolerance`` is set, training stops at the first epoch whose relative improvement is below it.
    """
    is_holdout = F.lit(False) if is_validation is None else is_validation
    split_df = df.withColumn(
        "split", F.when(is_holdout, "validation").otherwise("train")
    )
    shards = shards_in_place(
        FeatureEncoder.unscaled(features).transform(split_df), label
    )
    history: list[Epoch] = []
    if shards.train_rows == 0:
        return AbsoluteErrorFit(0, history)

    with cached(shards.blocks):
        *_, weights = _run_pass(shards, None)
        best_weights, best_mae = weights, np.inf
        while len(history) < max_epochs:
            train_mae, validation_mae, next_weights = _run_pass(shards, weights)
            if train_mae <= best_mae:
                model = LinearModel(
                    float(weights[0]), dict(zip(features, weights[1:].tolist()))
                )
                history.append(Epoch(model, train_mae, validation_mae))
                best_weights, weights = weights, next_weights
            else:
                history.append(history[-1])
                weights = (best_weights + weights) / 2
            if tolerance is not None and train_mae >= best_mae * (1 - tolerance):
                break
            best_mae = history[-1].train_mae
    return AbsoluteErrorFit(shards.train_rows, history)


def _run_pass(
    shards: Shards, weights: np.ndarray | None
) -> tuple[float, float | None, np.ndarray]:
    """Return the training and validation MAE of ``weights``, and the next IRLS weights."""
    num_params = shards.width + 1

    def aggregate_shard(_: int, blocks: Iterator[Block]) -> np.ndarray:
        sums = np.zeros(2 + num_params * (num_params + 1))
        for x, y, is_validation in blocks:
            rows = np.column_stack([np.ones(len(y)), x, y])
            errors = (
                np.ones(len(y))
                if weights is None
                else np.abs(rows[:, :-1] @ weights - y)
            )
            sample_weights = ~is_validation / np.maximum(errors, _MIN_RESIDUAL)
            equations = (rows[:, :-1].T * sample_weights) @ rows
            sums += [
                errors[~is_validation].sum(),
                errors[is_validation].sum(),
                *equations.flat,
            ]
        return sums

    train_error, validation_error, *equations = shards.add_up(aggregate_shard).tolist()
    solution = _solve_normal_equations(
        np.reshape(equations, (num_params, num_params + 1))
    )
    return (
        train_error / shards.train_rows,
        validation_error / shards.validation_rows if shards.validation_rows else None,
        solution if weights is None else weights + _STEP_SIZE * (solution - weights),
    )


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    """Solve the normal equations, tolerating poorly scaled or collinear features."""
    gram, target = equations[:, :-1], equations[:, -1]
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    solution, *_ = np.linalg.lstsq(
        gram / np.outer(scale, scale), target / scale, rcond=1e-14
    )
    return solution / scale
