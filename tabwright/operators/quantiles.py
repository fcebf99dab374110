"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead
computes cumulative frequencies across the cluster and selects the target ranks with a regular
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.scalars import collection_literal, quoted
from tabwright.operators.ordering import add_running_totals

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def unpivot_with_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to rows of ``index`` (position in ``columns``) and ``value``. NaN becomes null."""
    cast_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    long_df = df.selectExpr(f"posexplode(array({cast_exprs})) AS (index, value)")
    return long_df.withColumn("value", F.when(~F.isnan("value"), F.col("value")))


def column_name(columns: Sequence[str], index: Column) -> Column:
    """Map an ``index`` from :func:`unpivot_with_index` back to its column name."""
    return F.get(collection_literal(list(columns), "array<string>"), index)


def count_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``rows`` per ``feature`` and ``value`` for numeric columns in a single pass."""
    counts_df = (
        unpivot_with_index(df, columns)
        .groupBy("index", "value")
        .agg(F.count("*").alias("rows"))
    )
    return counts_df.select(
        column_name(columns, F.col("index")).alias("feature"), "value", "rows"
    )


def add_cumulative_frequencies(
    frequencies_df: DataFrame, groups: Sequence[str] = ("feature",)
) -> DataFrame:
    """Drop rows with a null ``value`` and add ``rows_through`` and ``rows_total`` per group."""
    non_null_df = frequencies_df.filter(F.col("value").isNotNull())
    return add_running_totals(non_null_df, ["value"], ["rows"], groups)


def interpolated_quantile(probability: float) -> Column:
    """Aggregate cumulative frequencies to the interpolated value at ``probability * (n - 1)``."""
    position = (F.col("rows_total") - 1) * probability
    lower = F.min(F.when(F.col("rows_through") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("rows_through") > F.ceil(position), F.col("value")))
    interpolated = lower + (upper - lower) * F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(interpolated)


def quartile_aggregates() -> list[Column]:
    """Return the ``q25``, ``q50`` and ``q75`` aggregates over cumulative frequencies."""
    return [interpolated_quantile(p).alias(name) for name, p in QUARTILES.items()]


def compute_column_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the exact median of each column, or ``None`` for a column with no values."""
    cumulative_df = add_cumulative_frequencies(count_value_frequencies(df, columns))
    medians = dict(
        cumulative_df.groupBy("feature").agg(interpolated_quantile(0.5)).collect()
    )
    return {name: medians.get(name) for name in columns}


def compute_grouped_medians(
    df: DataFrame, groups: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` within each group."""
    counts_df = df.groupBy(*groups, F.col(value_col).alias("value")).agg(
        F.count("*").alias("rows")
    )
    cumulative_df = add_cumulative_frequencies(counts_df, groups)
    return cumulative_df.groupBy(*groups).agg(
        interpolated_quantile(0.5).alias("median")
    )


def compute_quantile_boundaries(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return the distinct quantile boundaries of each column.

    Boundary ``k`` is the smallest value with at least ``k / num_bins`` of the rows at or below it.
    """
    boundary_exprs = [
        F.min(
            F.when(
                F.col("rows_through") * num_bins >= F.col("rows_total") * k,
                F.col("value"),
            )
        )
        for k in range(1, num_bins)
    ]
    cumulative_df = add_cumulative_frequencies(count_value_frequencies(df, columns))
    boundaries = dict(
        cumulative_df.groupBy("feature")
        .agg(F.array_distinct(F.array(*boundary_exprs)))
        .collect()
    )
    return {name: boundaries.get(name, []) for name in columns}


def compute_equal_frequency_bins(
    df: DataFrame, columns: Sequence[str], max_bins: int
) -> DataFrame:
    """Split each column into at most ``max_bins`` bins with roughly equal row counts.

    Values are binned by their midpoint rank, so equal values share a bin and a very frequent
    value gets its own. Returns each bin's minimum, maximum and ``row_count``.
    """
    midpoint_rank = (F.col("rows_through") - F.col("rows") / 2) / F.col("rows_total")
    cumulative_df = add_cumulative_frequencies(count_value_frequencies(df, columns))
    bins_df = cumulative_df.groupBy(
        "feature", F.floor(midpoint_rank * max_bins).alias("bin")
    ).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("rows").alias("row_count"),
    )
    dense_bin_index = (
        F.row_number().over(Window.partitionBy("feature").orderBy("bin")) - 1
    )
    return bins_df.withColumn("bin", dense_bin_index)
