"""Aggregations for histograms, scatter matrices and density plots.

Null, NaN and infinite values are excluded independently for each column.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.scalars import sql_double_literal, finite, quoted
from tabwright.operators.quantiles import column_name, count_value_frequencies
from tabwright.runtime import create_local_dataframe

MIN_DENSITY = 1e-12

# The evaluation grid extends this many bandwidths beyond the data range.
_GRID_MARGIN = 3
# Beyond twelve bandwidths the kernel is below 1e-31, too small to affect any reported density.
_KERNEL_CUTOFF = 12


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute the ``row_count`` of each equal-width ``bin`` per column, including empty bins.

    Each bin includes its lower edge, and the last bin also includes the maximum.
    """
    values_df = _select_finite_values(df, columns)
    ranges = _get_value_ranges(values_df)
    edges = [np.linspace(low, high, bins + 1).tolist() for low, high in ranges.values()]
    bins_df = create_local_dataframe(
        df.sparkSession,
        [
            (i * bins + index, name, index, *edges[i][index : index + 2])
            for i, name in enumerate(ranges)
            for index in range(bins)
        ],
        "cell int, feature string, bin int, lower_edge double, upper_edge double",
    )
    cell_exprs = [f"{i * bins} + {quoted(name)}" for i, name in enumerate(ranges)]
    counts_df = bins_df.join(
        _count_by_expressions(_assign_bins(values_df, ranges, bins), cell_exprs),
        "cell",
        "left",
    )
    return counts_df.fillna(0, "row_count").drop("cell")


def pair_counts(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute the ``row_count`` of each non-empty 2D histogram cell for every column pair."""
    values_df = _select_finite_values(df, columns)
    ranges = _get_value_ranges(values_df)
    pairs = list(combinations(ranges, 2))
    cell_exprs = [
        f"{i * bins * bins} + {quoted(a)} * {bins} + {quoted(b)}"
        for i, (a, b) in enumerate(pairs)
    ]
    pair_index = F.expr(f"int(cell div {bins * bins})")
    return _count_by_expressions(
        _assign_bins(values_df, ranges, bins), cell_exprs
    ).select(
        column_name([a for a, _ in pairs], pair_index).alias("feature_a"),
        column_name([b for _, b in pairs], pair_index).alias("feature_b"),
        F.expr(f"int(cell div {bins} % {bins})").alias("bin_a"),
        (F.col("cell") % bins).alias("bin_b"),
        "row_count",
    )


def densities(df: DataFrame, columns: Sequence[str], points: int = 200) -> DataFrame:
    """Estimate each column's Gaussian kernel ``density`` at evenly spaced points ``x``.

    The bandwidth follows Scott's rule. Constant columns are omitted. Each distinct value is
    weighted by its frequency and contributes only to grid points within the kernel cutoff.
    """
    values_df = _select_finite_values(df, columns)
    kernel_params_df = _fit_kernels(values_df, points)
    x = F.col("start") + F.col("point") * F.col("step")
    center = (F.col("value") - F.col("start")) / F.col("step")
    radius = F.col("bandwidth") * _KERNEL_CUTOFF / F.col("step")
    nearby_points = F.sequence(
        F.greatest(F.floor(center - radius), F.lit(0)).cast("int"),
        F.least(F.ceil(center + radius), F.lit(points - 1)).cast("int"),
    )
    kernel = F.exp(-(((x - F.col("value")) / F.col("bandwidth")) ** 2) / 2)
    kernel_sums_df = (
        count_value_frequencies(values_df, columns)
        .filter(F.col("value").isNotNull())
        .join(F.broadcast(kernel_params_df), "feature")
        .withColumn("point", F.explode(nearby_points))
        .groupBy("feature", "point")
        .agg(F.sum(kernel * F.col("rows")).alias("mass"))
    )
    grid_df = kernel_params_df.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    density = F.col("mass") / (
        F.col("size") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return grid_df.join(kernel_sums_df, ["feature", "point"], "left").select(
        "feature",
        "point",
        x.alias("x"),
        F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )


def _select_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select([finite(name).alias(name) for name in columns])


def _get_value_ranges(df: DataFrame) -> dict[str, tuple[float, float]]:
    """Return the minimum and maximum of each column that has a non-null value."""
    names = df.columns
    min_max_df = df.selectExpr(
        *[f"struct(min({c}), max({c}))" for c in map(quoted, names)]
    )
    return {
        n: (low, high)
        for n, (low, high) in zip(names, min_max_df.first())
        if low is not None
    }


def _assign_bins(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]], bins: int
) -> DataFrame:
    """Replace each value with its bin index. Multiplying before dividing keeps integers exact."""
    bin_columns = []
    for name, (low, high) in ranges.items():
        value = quoted(name)
        width = sql_double_literal(high - low or 1)
        bin_index = f"floor({bins} * ({value} - {sql_double_literal(low)}) / {width})"
        is_last = f"{value} = {sql_double_literal(high)} OR {bin_index} >= {bins}"
        bin_columns.append(
            F.expr(f"int(if({is_last}, {bins - 1}, {bin_index}))").alias(name)
        )
    return df.select(bin_columns)


def _fit_kernels(df: DataFrame, points: int) -> DataFrame:
    """Return one row per non-constant column with its bandwidth and grid parameters."""
    names = df.columns
    stats_df = df.selectExpr(
        *[
            f"struct(count({c}), stddev_samp({c}), min({c}), max({c}))"
            for c in map(quoted, names)
        ]
    )
    kernels = []
    for name, (count, std, low, high) in zip(names, stats_df.first()):
        if low != high:
            bandwidth = std * count**-0.2
            start = low - _GRID_MARGIN * bandwidth
            end = high + _GRID_MARGIN * bandwidth
            kernels.append(
                (name, count, bandwidth, start, (end - start) / (points - 1))
            )
    schema = "feature string, size bigint, bandwidth double, start double, step double"
    return create_local_dataframe(df.sparkSession, kernels, schema)


def _count_by_expressions(df: DataFrame, cell_exprs: Sequence[str]) -> DataFrame:
    """Count the non-null results of several integer expressions in one aggregation."""
    exploded_df = df.selectExpr(
        f"explode(CAST(array({', '.join(cell_exprs)}) AS array<int>)) AS cell"
    )
    return (
        exploded_df.filter("cell IS NOT NULL")
        .groupBy("cell")
        .agg(F.count("*").alias("row_count"))
    )
