"""Model-agnostic evaluation metrics computed from scored rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.probability import logit_log_loss
from tabwright.functions.scalars import bucket_by_thresholds, flag
from tabwright.operators.ordering import add_running_totals
from tabwright.runtime import create_local_dataframe

# (threshold, grade) pairs. A grade applies when the ROC AUC exceeds its threshold.
QUALITY_GRADES = ((0.9, "good"), (0.8, "fair"), (0.7, "decent"), (0.6, "not great"))
LOWEST_GRADE = "poor"

# Round logits to this many decimals so floating-point summation order does not break ties.
LOGIT_DECIMALS = 9


def accuracy(label: str, prediction: str | Column = "prediction") -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    prediction_col = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.avg((prediction_col == F.col(label)).cast("int"))


def quality_grade(roc_auc: Column) -> Column:
    return bucket_by_thresholds(roc_auc, QUALITY_GRADES, LOWEST_GRADE)


def roc_curve(scored_df: DataFrame, label: str, score: Column) -> DataFrame:
    """Compute ``fpr`` and ``tpr`` at each distinct score (``threshold``).

    Points are numbered by descending score, and ``point`` 0 is the origin. A rate is null if
    its class is absent.
    """
    counts_df = _cumulative_counts_by_score(scored_df, label, score, groups=())
    origin_df = create_local_dataframe(
        scored_df.sparkSession,
        [(0, None, 0.0, 0.0)],
        "point bigint, threshold double, fpr double, tpr double",
    )
    return origin_df.union(
        counts_df.select(
            "levels_through",
            "score",
            F.try_divide("negatives_through", "negatives_total"),
            F.try_divide("positives_through", "positives_total"),
        )
    )


def roc_auc(
    scored_df: DataFrame,
    label: str,
    score: Column,
    groups: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC: the probability that a positive scores above a negative.

    Ties count as half. ``weight`` names a column of row counts.
    """
    higher_positives = F.col("positives_through") - F.col("positives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    auc = F.try_divide(F.sum(F.col("negatives") * higher_positives), pair_count)
    counts_df = _cumulative_counts_by_score(scored_df, label, score, groups, weight)
    return counts_df.groupBy(*groups).agg(auc.alias("roc_auc"))


def confusion_counts(scored_df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return the ``row_count`` for each observed pair of ``actual`` and ``predicted`` classes."""
    grouped = scored_df.groupBy(
        F.col(label).alias("actual"), F.col(prediction).alias("predicted")
    )
    return grouped.agg(F.count("*").alias("row_count"))


def confusion_matrix(
    scored_df: DataFrame, label: str, prediction: str, classes: int
) -> DataFrame:
    """Return :func:`confusion_counts` with zero counts included. ``classes`` should be small."""
    class_pairs_df = scored_df.sparkSession.range(
        0, classes**2, numPartitions=1
    ).selectExpr(
        f"int(id div {classes:d}) AS actual", f"int(id % {classes:d}) AS predicted"
    )
    counts_df = confusion_counts(scored_df, label, prediction)
    return class_pairs_df.join(counts_df, ["actual", "predicted"], "left").fillna(
        0, "row_count"
    )


def compare_classifiers(
    df: DataFrame, label: str, logits: Mapping[str, Column]
) -> DataFrame:
    """Compute ROC AUC, quality grade, accuracy and log loss for each model in ``logits``."""
    scored_df = _unpivot_scores(df, label, logits)
    logit = F.col("score")
    auc_df = roc_auc(scored_df, label, F.round(logit, LOGIT_DECIMALS), ["model_name"])
    metrics_df = scored_df.groupBy("model_name").agg(
        F.count("*").alias("eval_rows"),
        accuracy(label, (logit > 0).cast("int")).alias("accuracy"),
        F.avg(logit_log_loss(F.col(label), logit)).alias("log_loss"),
    )
    return _fill_missing_models(metrics_df.join(auc_df, "model_name"), logits).select(
        "model_name",
        "eval_rows",
        "roc_auc",
        quality_grade(F.col("roc_auc")).alias("model_quality"),
        "accuracy",
        "log_loss",
    )


def compare_regressors(
    df: DataFrame, label: str, predictions: Mapping[str, Column]
) -> DataFrame:
    """Compute MAE and MSE for each model in ``predictions`` in a single pass."""
    error = F.col("score") - F.col(label)
    metrics_df = (
        _unpivot_scores(df, label, predictions)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("eval_rows"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error * error).alias("mse"),
        )
    )
    return _fill_missing_models(metrics_df, predictions)


def _cumulative_counts_by_score(
    scored_df: DataFrame,
    label: str,
    score: Column,
    groups: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Compute class counts per distinct score, with running totals in descending score order."""
    row_weight = F.col(weight) if weight else F.lit(1)
    counts_df = scored_df.groupBy(*groups, score.alias("score")).agg(
        F.sum(row_weight * flag(F.col(label) == 1)).alias("positives"),
        F.sum(row_weight * flag(F.col(label) == 0)).alias("negatives"),
        F.lit(1).alias("levels"),
    )
    return add_running_totals(
        counts_df, [F.desc("score")], ["positives", "negatives", "levels"], groups
    )


def _unpivot_scores(
    df: DataFrame, label: str, scores: Mapping[str, Column]
) -> DataFrame:
    score_structs = [
        F.struct(F.lit(name).alias("model_name"), score.alias("score"))
        for name, score in scores.items()
    ]
    return df.select(label, F.inline(F.array(*score_structs)))


def _fill_missing_models(
    metrics_df: DataFrame, models: Mapping[str, Column]
) -> DataFrame:
    """Return one row per model, even if no rows were scored."""
    models_df = create_local_dataframe(
        metrics_df.sparkSession, [(name,) for name in models], "model_name string"
    )
    return models_df.join(metrics_df, "model_name", "left").fillna(0, "eval_rows")
