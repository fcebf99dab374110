"""Column expressions that convert model scores to probabilities, class predictions and losses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PROBABILITY = 1e-15


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability. The result stays in [0, 1] even for extreme logits."""
    return 1.0 / (1.0 + F.exp(-logit))


def normalize_weights(weights: Column) -> Column:
    """Scale an array of positive weights to sum to 1."""
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda acc, weight: acc + weight,
        lambda total: F.transform(weights, lambda weight: weight / total),
    )


def softmax(scores: Column) -> Column:
    """Convert an array of scores to class probabilities, subtracting the max to avoid overflow."""
    max_scores = F.array_repeat(F.array_max(scores), F.size(scores))
    return normalize_weights(
        F.zip_with(
            scores, max_scores, lambda score, max_score: F.exp(score - max_score)
        )
    )


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of an array's maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def binary_log_loss(label: Column, probability: Column) -> Column:
    """Compute per-row log loss from the predicted probability of label 1."""
    return _negative_log_prob(
        F.when(label == 1, probability).otherwise(1.0 - probability)
    )


def logit_log_loss(label: Column, logit: Column) -> Column:
    """Compute per-row log loss from a logit, preserving precision for confident errors."""
    return _negative_log_prob(sigmoid(F.when(label == 1, logit).otherwise(-logit)))


def class_log_loss(label: Column, probabilities: Column) -> Column:
    """Compute per-row log loss from an array of probabilities indexed by class."""
    return _negative_log_prob(F.get(probabilities, label.cast("int")))


def _negative_log_prob(probability: Column) -> Column:
    return -F.log(F.greatest(probability, F.lit(MIN_PROBABILITY)))
