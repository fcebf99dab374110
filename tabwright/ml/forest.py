"""Random forest training on MLlib, with out-of-bag evaluation."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.probability import argmax, class_log_loss, normalize_weights
from tabwright.functions.randomness import DEFAULT_SEED, bootstrap_count
from tabwright.functions.scalars import evaluate_once
from tabwright.ml.stages import VECTOR_COLUMN, FeatureVector, nominal
from tabwright.ml.trees import ClassOutcome
from tabwright.operators.metrics import accuracy
from tabwright.runtime import parallel_map


def fit_forest(
    train_df: DataFrame,
    num_classes: int,
    num_trees: int = 50,
    max_depth: int = 8,
    seed: int = DEFAULT_SEED,
) -> list[Transformer]:
    """Fit a forest on the output of ``prepare_rows`` and return stages that score encoded rows."""
    estimator = _build_classifier(
        "forest", numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    model = estimator.fit(_with_label_metadata(train_df, num_classes))
    sources = [[model.getProbabilityCol(), index] for index in range(num_classes)]
    return [FeatureVector(), model, ClassOutcome(sources=sources)]


def out_of_bag_curve(
    df: DataFrame,
    num_classes: int,
    num_trees: int = 16,
    max_depth: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute out-of-bag ``accuracy`` and ``log_loss`` for each ensemble size up to ``num_trees``.

    Each row is scored only by trees that were not trained on it. MLlib does not expose its
    bootstrap samples, so a row's count in each sample is derived deterministically from its key.
    The samples can therefore be recomputed at scoring time instead of being stored.
    """
    labelled_df = _with_label_metadata(df, num_classes)

    def in_bag_count(tree_index: int) -> Column:
        return bootstrap_count(["draw"], f"{seed}:{tree_index}")

    def fit_tree(tree_index: int) -> Transformer:
        estimator = _build_classifier(
            f"tree_{tree_index}",
            numTrees=1,
            bootstrap=False,
            maxDepth=max_depth,
            seed=seed + tree_index,
        )
        sample_df = labelled_df.select(
            "*", evaluate_once(copies=in_bag_count(tree_index))
        ).filter("copies > 0")
        return estimator.setWeightCol("copies").fit(sample_df)

    models = parallel_map(df.sparkSession, fit_tree, range(num_trees))
    for model in models:
        df = model.transform(df)
    zero_vector = F.array_repeat(F.lit(0.0), max(num_classes, 2))
    oob_votes = [
        F.when(
            in_bag_count(tree_index) == 0, vector_to_array(model.getProbabilityCol())
        ).otherwise(zero_vector)
        for tree_index, model in enumerate(models)
    ]
    cumulative_votes = F.aggregate(
        "votes",
        F.array(zero_vector).cast("array<array<double>>"),
        lambda acc, vote: F.array_append(
            acc, F.zip_with(F.element_at(acc, -1), vote, lambda a, b: a + b)
        ),
    )
    vote_totals = F.col("tally")
    predictions_df = (
        df.select("label", F.array(*oob_votes).alias("votes"))
        .select("label", F.posexplode(cumulative_votes).alias("num_trees", "tally"))
        .filter(F.col("num_trees") > 0)
        .withColumn(
            "chances",
            F.when(F.array_max(vote_totals) > 0, normalize_weights(vote_totals)),
        )
    )
    probabilities = F.col("chances")
    loss = F.when(
        probabilities.isNotNull(), class_log_loss(F.col("label"), probabilities)
    )
    return predictions_df.groupBy("num_trees").agg(
        F.count(probabilities).alias("oob_rows"),
        accuracy("label", argmax(probabilities)).alias("accuracy"),
        F.avg(loss).alias("log_loss"),
    )


def _build_classifier(name: str, **params) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=VECTOR_COLUMN,
        featureSubsetStrategy="sqrt",
        predictionCol=f"_{name}_class",
        probabilityCol=f"_{name}_chances",
        rawPredictionCol=f"_{name}_votes",
        **params,
    )


def _with_label_metadata(df: DataFrame, num_classes: int) -> DataFrame:
    """Declare all classes in the label metadata, including those absent from ``df``.

    MLlib requires at least two classes.
    """
    return df.select(
        "draw", VECTOR_COLUMN, nominal(F.col("label"), "label", max(num_classes, 2))
    )
