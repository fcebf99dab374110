"""Feature encoders that are fitted once on training data and applied to any table or stream."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tabwright.functions.scalars import finite, map_lookup, quoted
from tabwright.ml.stages import FittedStage
from tabwright.runtime import collect_bounded, run_concurrently

MAX_DENSE_CATEGORIES = 1000

Scales = dict[str, tuple[float, float]]
Vocabularies = dict[str, list[str]]


@dataclass(frozen=True)
class FeatureRoles:
    """The numeric and categorical feature columns of a model."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @classmethod
    def from_types(cls, df: DataFrame, ignore: Sequence[str]) -> FeatureRoles:
        """Infer roles from the schema, treating string columns as categorical.

        ``ignore`` lists the columns to exclude, such as keys and labels.
        """
        fields = [field for field in df.schema if field.name not in ignore]
        return cls(
            tuple(
                field.name
                for field in fields
                if isinstance(field.dataType, NumericType)
            ),
            tuple(
                field.name for field in fields if isinstance(field.dataType, StringType)
            ),
        )

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def without(self, column: str) -> FeatureRoles:
        groups = (self.numeric, self.categorical)
        return FeatureRoles(
            *(tuple(name for name in names if name != column) for names in groups)
        )


class Scaling(Enum):
    """SQL aggregate templates for the centre and scale of a numeric feature."""

    SAMPLE_DEVIATION = ("avg({})", "stddev_samp({})")
    POPULATION_DEVIATION = ("avg({})", "stddev_pop({})")
    MAXIMUM = ("0", "max({})")


def fit_scales(train_df: DataFrame, columns: Sequence[str], scaling: Scaling) -> Scales:
    """Compute the centre and scale of each column's finite values in one pass; 0 if undefined."""
    if not columns:
        return {}
    centre_sql, scale_sql = scaling.value
    stats_df = train_df.select(
        [finite(name).alias(name) for name in columns]
    ).selectExpr(
        *[
            f"struct({centre_sql.format(quoted(n))}, {scale_sql.format(quoted(n))})"
            for n in columns
        ]
    )
    return {
        name: (row[0] or 0.0, row[1] or 0.0)
        for name, row in zip(columns, stats_df.first())
    }


def scale_columns(scales: Mapping[str, Sequence[float]]) -> dict[str, Column]:
    """Return a ``(value - centre) / scale`` expression for each column.

    The result is null for null or non-finite values, and otherwise 0 if the scale is 0.
    """
    return {
        name: (
            (finite(name) - centre) / scale
            if scale
            else F.when(finite(name).isNotNull(), 0.0)
        )
        for name, (centre, scale) in scales.items()
    }


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per ``feature`` and ``category`` in one pass.

    Categories are cast to string, and nulls are counted as their own category.
    """
    string_df = df.select(
        [F.col(quoted(name)).cast("string").alias(name) for name in columns]
    )
    unpivoted_df = string_df.unpivot([], None, "feature", "category")
    return unpivoted_df.groupBy("feature", "category").agg(
        F.count("*").alias("row_count")
    )


def top_categories(counts_df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most frequent non-null categories of each feature.

    ``slot`` is the 1-based frequency rank, with ties broken by category value.
    """
    rank = F.row_number().over(
        Window.partitionBy("feature").orderBy(F.desc("row_count"), "category")
    )
    ranked_df = counts_df.filter(F.col("category").isNotNull()).withColumn("slot", rank)
    return ranked_df.filter(F.col("slot") <= size)


def fit_vocabularies(
    train_df: DataFrame, columns: Sequence[str], size: int
) -> Vocabularies:
    """Return the ``size`` most frequent values of each column, most frequent first."""
    vocabularies = {name: [] for name in columns}
    if columns:
        top_rows = top_categories(category_counts(train_df, columns), size).collect()
        for row in sorted(top_rows, key=lambda row: row.slot):
            vocabularies[row.feature].append(row.category)
    return vocabularies


def fit_full_vocabularies(
    train_df: DataFrame, columns: Sequence[str], limit: int
) -> Vocabularies:
    """Return all distinct non-null values of each column, most frequent first.

    Raises an error if there are more than ``limit`` categories across all columns.
    """
    vocabularies = {name: [] for name in columns}
    if columns:
        counts_df = category_counts(train_df, columns).filter(
            F.col("category").isNotNull()
        )
        rows = collect_bounded(counts_df, limit, f"categories in {', '.join(columns)}")
        for row in sorted(rows, key=lambda row: (-row.row_count, row.category)):
            vocabularies[row.feature].append(row.category)
    return vocabularies


def vocabulary_index(column: str, vocabulary: Sequence[str]) -> Column:
    """Return each value's 1-based vocabulary index, or 0 for null and out-of-vocabulary values."""
    indices = {category: index for index, category in enumerate(vocabulary, start=1)}
    return F.coalesce(
        map_lookup(F.col(quoted(column)).cast("string"), indices, "int"), F.lit(0)
    )


class FeatureEncoder(FittedStage):
    """Adds a ``features`` array of scaled numeric values followed by one-hot encoded categoricals.

    Missing numeric values are imputed as 0 after scaling, so no rows are dropped.
    """

    @classmethod
    def of(
        cls, scales: Scales, vocabularies: Vocabularies | None = None, slots: int = 0
    ) -> FeatureEncoder:
        """Create an encoder from known scales and vocabularies, with one-hot width ``slots``."""
        return cls(
            scales=list(scales.items()),
            vocabularies=list((vocabularies or {}).items()),
            slots=slots,
        )

    @classmethod
    def unscaled(cls, columns: Sequence[str]) -> FeatureEncoder:
        """Create an encoder that passes numeric columns through without scaling."""
        return cls.of(dict.fromkeys(columns, (0.0, 1.0)))

    @property
    def roles(self) -> FeatureRoles:
        return FeatureRoles(
            *(tuple(dict(self.state[key])) for key in ("scales", "vocabularies"))
        )

    @property
    def sources(self) -> list[str]:
        """The source column of each element of ``features``."""
        slots = range(self.state["slots"])
        return [
            *self.roles.numeric,
            *(name for name in self.roles.categorical for _ in slots),
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = [
            F.coalesce(v, F.lit(0.0))
            for v in scale_columns(dict(self.state["scales"])).values()
        ]
        slots = {
            f"_slot_{i}": vocabulary_index(name, vocabulary)
            for i, (name, vocabulary) in enumerate(self.state["vocabularies"])
        }
        one_hot = [
            F.expr(f"double({s} = {k})")
            for s in slots
            for k in range(self.state["slots"])
        ]
        vector = F.array(*scaled, *one_hot).alias(
            "features", metadata={"width": len(self.sources)}
        )
        return (
            dataset.drop("features").withColumns(slots).select("*", vector).drop(*slots)
        )


def fit_encoder(
    train_df: DataFrame,
    roles: FeatureRoles,
    scaling: Scaling = Scaling.POPULATION_DEVIATION,
    slots: int = 5,
) -> FeatureEncoder:
    """Fit all scales in one pass and all vocabularies in another, regardless of column count.

    Each categorical feature gets ``slots`` one-hot entries. The first is the out-of-vocabulary
    bucket, and the rest encode the most frequent values.
    """
    scales, vocabularies = run_concurrently(
        train_df.sparkSession,
        lambda: fit_scales(train_df, roles.numeric, scaling),
        lambda: fit_vocabularies(train_df, roles.categorical, slots - 1),
    )
    return FeatureEncoder.of(scales, vocabularies, slots)


def fit_full_encoder(train_df: DataFrame, roles: FeatureRoles) -> FeatureEncoder:
    """Fit an encoder that one-hot encodes all categories, up to ``MAX_DENSE_CATEGORIES``."""
    scales, vocabularies = run_concurrently(
        train_df.sparkSession,
        lambda: fit_scales(train_df, roles.numeric, Scaling.POPULATION_DEVIATION),
        lambda: fit_full_vocabularies(
            train_df, roles.categorical, MAX_DENSE_CATEGORIES
        ),
    )
    slots = 1 + max(map(len, vocabularies.values()), default=0)
    return FeatureEncoder.of(scales, vocabularies, slots)


def build_bucketizer(
    lower_bounds: Mapping[str, Sequence[float]], suffix: str = "_bin"
) -> Bucketizer:
    """Build a ``Bucketizer`` from the lower bounds of each feature's bins.

    Values outside the training range fall into the first or last bin.
    """
    # Spark requires at least two bins, so a constant feature gets an empty second bin.
    inner_splits = [
        list(map(float, bounds[1:])) or [sys.float_info.max]
        for bounds in lower_bounds.values()
    ]
    return Bucketizer(
        splitsArray=[[float("-inf"), *splits, float("inf")] for splits in inner_splits],
        inputCols=list(lower_bounds),
        outputCols=[name + suffix for name in lower_bounds],
        handleInvalid="keep",
    )
