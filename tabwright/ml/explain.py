"""Feature attributions: each raw feature's contribution to a score, relative to a baseline."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.functions.probability import sigmoid
from tabwright.functions.randomness import DEFAULT_SEED, Seed, seeded_hash
from tabwright.ml.encoders import FeatureEncoder, FeatureRoles, fit_vocabularies
from tabwright.ml.linear import LinearModel
from tabwright.ml.network import Network
from tabwright.ml.stages import matrix_to_arrow, arrow_to_matrix
from tabwright.operators.metrics import LOGIT_DECIMALS
from tabwright.operators.quantiles import compute_column_medians, column_name
from tabwright.runtime import run_concurrently, create_local_dataframe

# Each row samples its feature permutations from a seeded pool of this size.
_PERMUTATION_POOL_SIZE = 4096


def compute_baseline_row(train_df: DataFrame, roles: FeatureRoles) -> DataFrame:
    """Return one row of exact medians for numeric features and modes for categorical features."""
    medians, modes = run_concurrently(
        train_df.sparkSession,
        lambda: compute_column_medians(train_df, roles.numeric),
        lambda: fit_vocabularies(train_df, roles.categorical, size=1),
    )
    schema = StructType()
    for name in roles.names:
        schema.add(name, "double" if name in medians else "string")
    values = [
        *medians.values(),
        *(vocab[0] if vocab else None for vocab in modes.values()),
    ]
    return create_local_dataframe(train_df.sparkSession, [values], schema)


@dataclass(frozen=True)
class LinearExplainer:
    """Exact Shapley values for a linear model: each term minus its mean over a background set."""

    model: LinearModel
    centres: Mapping[str, float]

    @classmethod
    def fit(
        cls, model: LinearModel, background_df: DataFrame, features: Sequence[str]
    ) -> LinearExplainer:
        """Compute each term's mean over ``background_df``, defaulting to 0 if it is empty.

        The background can be the training data or the result of :func:`compute_baseline_row`.
        """
        means = background_df.agg(
            *[F.avg(model.term(name, background_df.schema)) for name in features]
        )
        return cls(
            model, {name: mean or 0.0 for name, mean in zip(features, means.first())}
        )

    @property
    def baseline_score(self) -> float:
        """The base value. Adding a row's attributions to it gives that row's score."""
        return self.model.intercept + sum(self.centres.values())

    def attributions(self, schema: StructType) -> dict[str, Column]:
        return {
            name: self.model.term(name, schema) - mean
            for name, mean in self.centres.items()
        }

    def strongest(self, schema: StructType, k: int) -> Column:
        """Return the top ``k`` attributions by magnitude.

        Each entry is a struct of ``rank`` (the sort key), ``feature`` and ``attribution``.
        """
        entries = [
            F.struct(
                (-F.round(F.abs(value), LOGIT_DECIMALS)).alias("rank"),
                F.lit(name).alias("feature"),
                value.alias("attribution"),
            )
            for name, value in self.attributions(schema).items()
        ]
        return F.slice(F.sort_array(F.array(*entries)), 1, k)

    def importance(self, df: DataFrame) -> DataFrame:
        """Return each feature's mean absolute attribution and its ``share`` of the total."""
        importances = [
            F.avg(F.abs(value)) for value in self.attributions(df.schema).values()
        ]
        total = F.aggregate("sizes", F.lit(0.0), lambda acc, x: acc + x)
        return (
            df.agg(F.array(*importances).alias("sizes"))
            .select(
                total.alias("whole"), F.posexplode("sizes").alias("index", "importance")
            )
            .withColumn("feature", column_name(list(self.centres), F.col("index")))
            .filter(F.col("importance").isNotNull())
            .select(
                "feature",
                "importance",
                F.try_divide("importance", "whole").alias("share"),
            )
        )


def explain_probability(
    df: DataFrame, explainer: LinearExplainer, paths: int, seed: Seed = DEFAULT_SEED
) -> DataFrame:
    """Add ``probability``, ``baseline_probability`` and sampled Shapley ``attributions``."""
    baseline_logit = explainer.baseline_score
    logit_attributions = list(explainer.attributions(df.schema).values())
    attributions = sampled_shapley(
        F.col("_changes"),
        lambda x: 0.5 + 0.5 * np.tanh((baseline_logit + x.sum(axis=1)) / 2),
        baseline=[0.0] * len(logit_attributions),
        owners=range(len(logit_attributions)),
        paths=paths,
        seed=seed,
    )
    return df.withColumn("_changes", F.array(*logit_attributions)).select(
        *df.columns,
        sigmoid(explainer.model.score(df.schema)).alias("probability"),
        sigmoid(F.lit(baseline_logit)).alias("baseline_probability"),
        attributions.alias("attributions"),
    )


def explain_network(
    df: DataFrame,
    encoder: FeatureEncoder,
    network: Network,
    baseline_row: DataFrame,
    paths: int,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Add ``logit``, ``baseline_logit`` and sampled Shapley ``attributions`` of the raw inputs."""
    baseline = encoder.transform(baseline_row).first().features
    predictor = network.predictor()
    source_indices = [encoder.roles.names.index(source) for source in encoder.sources]
    attributions = sampled_shapley(
        F.col("features"), predictor, baseline, source_indices, paths, seed
    )
    return encoder.transform(df).select(
        *df.columns,
        network.output().alias("logit"),
        F.lit(float(predictor(np.array([baseline]))[0])).alias("baseline_logit"),
        attributions.alias("attributions"),
    )


def sampled_shapley(
    vector: Column,
    predict: Callable[[np.ndarray], np.ndarray],
    baseline: Sequence[float],
    owners: Sequence[int],
    paths: int,
    seed: Seed = DEFAULT_SEED,
) -> Column:
    """Estimate Shapley values of a vectorised model by permutation sampling (Castro et al., 2009).

    ``owners`` maps each element of ``vector`` to its raw feature index; elements of the same
    feature are switched from the baseline together. ``paths`` is the number of permutations per
    row. Every second permutation reverses the previous one (antithetic sampling), which cancels
    most of the sampling error. Rows are evaluated within their partition, so there is no shuffle.
    """
    baseline, owners = np.array(baseline), np.array(owners)
    num_features = owners.max() + 1

    @F.arrow_udf("array<double>")
    def shapley_values(vectors: pa.Array, pool_offsets: pa.Array) -> pa.Array:
        x = arrow_to_matrix(vectors, len(baseline))
        pool = (
            np.random.default_rng(0)
            .random((_PERMUTATION_POOL_SIZE, num_features))
            .argsort(axis=1)
        )
        sums = np.zeros((len(x), num_features))
        baseline_scores = predict(np.tile(baseline, (len(x), 1)))
        for path in range(paths):
            ranks = pool[(pool_offsets.to_numpy() + path // 2) % _PERMUTATION_POOL_SIZE]
            ranks = num_features - 1 - ranks if path % 2 else ranks
            element_ranks = ranks[:, owners]
            scores = [
                predict(np.where(element_ranks <= t, x, baseline))
                for t in range(num_features)
            ]
            sums += np.take_along_axis(
                np.diff([baseline_scores, *scores], axis=0).T, ranks, axis=1
            )
        return matrix_to_arrow(sums / paths)

    return shapley_values(
        vector, F.pmod(seeded_hash([vector], seed), F.lit(_PERMUTATION_POOL_SIZE))
    )
