"""Logistic regression on raw numeric and string columns."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.scalars import finite
from tabwright.ml.encoders import (
    FeatureRoles,
    Vocabularies,
    fit_full_vocabularies,
    vocabulary_index,
)
from tabwright.ml.linear import MAX_WEIGHTS, LinearModel
from tabwright.ml.stages import nominal


def fit_logistic(
    train_df: DataFrame,
    label_col: str,
    roles: FeatureRoles,
    l2_penalty: float = 0.0,
    weight: str | None = None,
) -> LinearModel:
    """Fit a 0/1 ``label_col`` with MLlib and return weights on the original feature scale.

    ``l2_penalty`` applies to the standardised weights. It is divided by the row count, so it
    stabilises small datasets and has little effect on large ones. ``weight`` names a column of
    row counts. Unless both classes are present, the model is intercept-only. Every category gets
    a weight, and a model that would need more than ``MAX_WEIGHTS`` raises an error.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    total, positives = (
        n or 0
        for n in train_df.agg(
            F.sum(row_weight), F.sum(row_weight * F.col(label_col))
        ).first()
    )
    if positives in (0, total):
        return LinearModel(
            intercept=math.log((positives + 0.5) / (total - positives + 0.5))
        )

    all_vocabularies = fit_full_vocabularies(
        train_df, roles.categorical, MAX_WEIGHTS - len(roles.numeric) - 1
    )
    vocabularies = {name: vocab for name, vocab in all_vocabularies.items() if vocab}
    design_df = _with_design_vector(
        train_df.withColumn("_rows", row_weight), roles.numeric, vocabularies
    )
    model = LogisticRegression(
        featuresCol="_design",
        labelCol=label_col,
        weightCol="_rows",
        regParam=l2_penalty / total,
    ).fit(design_df)

    weights = iter(model.coefficients.toArray().tolist())
    return LinearModel(
        model.intercept,
        {name: next(weights) for name in roles.numeric},
        {
            name: {category: next(weights) for category in vocab}
            for name, vocab in vocabularies.items()
        },
    )


def _with_design_vector(
    df: DataFrame, numeric_cols: tuple[str, ...], vocabularies: Vocabularies
) -> DataFrame:
    """Add the ``_design`` vector: numeric features, then sparse one-hot encoded categories."""
    encoded_df = df.withColumns(
        {name: F.coalesce(finite(name), F.lit(0.0)) for name in numeric_cols}
    )
    index_cols, one_hot_cols = (
        [f"_{prefix}_{name}" for name in vocabularies] for prefix in ("level", "flags")
    )
    if vocabularies:
        # OneHotEncoder drops the last level, so move index 0 to that position.
        indexes = [
            nominal(
                F.pmod(vocabulary_index(name, vocab) - 1, F.lit(len(vocab) + 1)),
                index_col,
                len(vocab) + 1,
            )
            for index_col, (name, vocab) in zip(index_cols, vocabularies.items())
        ]
        indexed_df = encoded_df.select("*", *indexes)
        encoded_df = (
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
            .fit(indexed_df)
            .transform(indexed_df)
        )
    return VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="_design"
    ).transform(encoded_df)
