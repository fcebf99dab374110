"""Aggregations that reduce their input before any shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.runtime import materialize

# 64 sketches of 2**11 entries: exact up to about 130,000 values, then within about 0.3%.
_SKETCH_BUCKETS = 64
_SKETCH_LOG_SIZE = 11


def value_counts(df: DataFrame, column: str, count_as: str = "row_count") -> DataFrame:
    """Return each non-null value's count and ``share`` of the total, most frequent first."""
    non_null_df = df.filter(F.col(column).isNotNull())
    counts = materialize(non_null_df.groupBy(column).agg(F.count("*").alias(count_as)))
    total = counts.agg(F.sum(count_as)).first()[0] or 1
    return counts.withColumn("share", F.col(count_as) / total).orderBy(
        F.desc(count_as), column
    )


def latest_values(event_time: Column, values: Mapping[str, Column]) -> Column:
    """Aggregate to a struct of the ``values`` in the row with the largest integer ``event_time``.

    Rows with a null time are ignored, and ties resolve to the smallest values, nulls last. As a
    plain ``min``, it supports map-side partial aggregation and also works as streaming state.
    """
    fields = [F.bitwise_not(event_time).alias("_recency")]
    for name, value in values.items():
        fields += [value.isNull().alias(f"_lacks_{name}"), value.alias(name)]
    return F.min(F.when(event_time.isNotNull(), F.struct(*fields)))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows in the given order, with a 1-based rank in ``place``."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def approx_distinct_counts(
    df: DataFrame, column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row with the approximate distinct count of ``column`` per named condition.

    Values are hashed into disjoint buckets with one theta sketch each. This distributes the merge
    across many tasks, and the estimates are unaffected by row order or duplicate rows.
    """
    value_hash = F.xxhash64(column)
    estimates = [
        F.theta_sketch_estimate(
            F.theta_sketch_agg(F.when(condition, value_hash), _SKETCH_LOG_SIZE)
        ).alias(name)
        for name, condition in conditions.items()
    ]
    buckets = df.filter(F.col(column).isNotNull()).groupBy(
        F.pmod(value_hash, F.lit(_SKETCH_BUCKETS))
    )
    return buckets.agg(*estimates).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in conditions]
    )
