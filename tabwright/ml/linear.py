"""Linear models stored as a weights table and scored with native column expressions.

Weights are on the original feature scale and keyed by category name, so the table holds both
the model and its feature encoding. Scoring needs neither a join nor a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType, StructType

from tabwright.functions.probability import sigmoid
from tabwright.functions.scalars import (
    sql_double_literal,
    flag,
    map_lookup,
    quoted,
    sum_columns,
)
from tabwright.ml.stages import matrix_to_arrow, arrow_to_matrix
from tabwright.runtime import collect_bounded, create_local_dataframe
from tabwright.sources.schemas import MODEL_WEIGHTS
from tabwright.sources.tables import read_source, write_table

INTERCEPT = "intercept"
MAX_WEIGHTS = 100_000


@dataclass
class LinearModel:
    """An intercept, a slope per numeric feature, and a weight per category of a string feature.

    Missing values, unseen categories and features absent from the input contribute zero.
    """

    intercept: float = 0.0
    slopes: dict[str, float] = field(default_factory=dict)
    categories: dict[str, dict[str, float]] = field(default_factory=dict)

    def term(self, feature: str, schema: StructType) -> Column:
        """Return one feature's contribution to the score for the given input schema."""
        if feature in self._numeric_in(schema):
            return F.expr(self._product_sql(feature, schema))
        if feature in self._categorical_in(schema):
            weight = map_lookup(
                F.col(quoted(feature)), self.categories[feature], "double"
            )
            return F.coalesce(weight, F.lit(0.0))
        return F.lit(0.0)

    def score(self, schema: StructType) -> Column:
        """Return the intercept plus all feature terms: a logit or a regression prediction."""
        products = [
            self._product_sql(name, schema) for name in self._numeric_in(schema)
        ]
        numeric_part = F.expr(
            " + ".join([sql_double_literal(self.intercept), *products])
        )
        return sum_columns(
            [
                numeric_part,
                *(self.term(n, schema) for n in self._categorical_in(schema)),
            ]
        )

    def classify(self, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        """Add ``logit``, ``probability`` and the predicted class (1 if the logit is positive)."""
        logit = F.col("logit")
        return df.withColumn("logit", self.score(df.schema)).withColumns(
            {"probability": sigmoid(logit), prediction_col: flag(logit > 0)}
        )

    def require_inputs(self, available_columns: Collection[str]) -> None:
        """Raise ``ValueError`` if any training feature is unavailable at serving time."""
        if missing := sorted({*self.slopes, *self.categories} - set(available_columns)):
            raise ValueError(
                f"The model reads features that requests do not carry: {missing}"
            )

    def add(self, feature: str, category: str | None, weight: float) -> None:
        """Add one row of a weights table to the model. Duplicate rows are summed."""
        if feature == INTERCEPT:
            self.intercept += weight
        elif category is None:
            self.slopes[feature] = self.slopes.get(feature, 0.0) + weight
        else:
            weights = self.categories.setdefault(feature, {})
            weights[category] = weights.get(category, 0.0) + weight

    def save(self, spark: SparkSession, path: str, model_name: str) -> None:
        """Write the model as a weights table that :func:`load_model` can read."""
        weights = [
            (INTERCEPT, None, self.intercept),
            *((feature, None, slope) for feature, slope in self.slopes.items()),
            *(
                (f, c, w)
                for f, weights in self.categories.items()
                for c, w in weights.items()
            ),
        ]
        rows = [
            (weight_id, model_name, 0, *weight)
            for weight_id, weight in enumerate(weights, start=1)
        ]
        write_table(
            create_local_dataframe(spark, rows, MODEL_WEIGHTS).coalesce(1), path
        )

    def _numeric_in(self, schema: StructType) -> list[str]:
        return [
            f.name
            for f in schema
            if f.name in self.slopes and isinstance(f.dataType, NumericType)
        ]

    def _categorical_in(self, schema: StructType) -> list[str]:
        string_columns = (f.name for f in schema if isinstance(f.dataType, StringType))
        return [name for name in string_columns if name in self.categories]

    def _product_sql(self, feature: str, schema: StructType) -> str:
        value = quoted(feature)
        if not isinstance(schema[feature].dataType, IntegralType):
            value = f"nanvl(double({value}), 0D)"
        return f"coalesce(double({value}), 0D) * {sql_double_literal(self.slopes[feature])}"


def class_scores(models: Sequence[LinearModel], features: Sequence[str]) -> Column:
    """Return an array column of per-class scores computed from numeric features.

    Inlining hundreds of terms would exceed the JVM's code size limit for compilation, so this
    uses one matrix multiplication per Arrow batch instead.
    """
    slopes = np.array(
        [[model.slopes.get(name, 0.0) for name in features] for model in models]
    )
    intercepts = np.array([model.intercept for model in models])

    @F.arrow_udf("array<double>")
    def linear_class_scores(rows: pa.Array) -> pa.Array:
        x = np.nan_to_num(arrow_to_matrix(rows, slopes.shape[1]))
        return matrix_to_arrow(intercepts + np.einsum("rf,cf->rc", x, slopes))

    return linear_class_scores(F.expr(f"array({', '.join(map(quoted, features))})"))


def load_class_models(
    spark: SparkSession, source: str, model_name: str
) -> list[LinearModel]:
    """Load ``model_name`` from a weights table as one linear model per class index."""
    weights_df = read_source(spark, source, MODEL_WEIGHTS).filter(
        F.col("model_name") == model_name
    )
    rows = collect_bounded(weights_df, MAX_WEIGHTS, f"weights for model {model_name!r}")
    if not rows:
        raise ValueError(f"{source} holds no model called {model_name!r}.")
    models_by_class = defaultdict(LinearModel)
    for row in sorted(rows, key=lambda row: row.weight_id):
        models_by_class[row.class_index].add(row.feature, row.category, row.weight)
    return [models_by_class[index] for index in range(max(models_by_class) + 1)]


def load_model(spark: SparkSession, source: str, model_name: str) -> LinearModel:
    """Load the binary classifier or regressor ``model_name`` from a weights table."""
    return load_class_models(spark, source, model_name)[0]
