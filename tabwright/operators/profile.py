"""Column profiling. Each function scans the table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.scalars import quoted
from tabwright.operators.ordering import add_running_totals
from tabwright.operators.quantiles import (
    QUARTILES,
    column_name,
    unpivot_with_index,
    quartile_aggregates,
    add_cumulative_frequencies,
    count_value_frequencies,
)
from tabwright.runtime import create_local_dataframe

WHISKER_IQR_MULTIPLIER = 1.5

# Keeps the rank error of an approximate quartile to a few ten-thousandths.
_SKETCH_SIZE = 8192
_SKETCH_GROUPS = 512


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's data type and its counts of missing (null or NaN) and present values."""
    names, types = zip(*df.dtypes)
    count_exprs = ", ".join(
        (
            f"count(nanvl({quoted(name)}, null))"
            if data_type in ("float", "double")
            else f"count({quoted(name)})"
        )
        for name, data_type in df.dtypes
    )
    totals_df = df.selectExpr("count(*) AS size", f"array({count_exprs}) AS present")
    return totals_df.select(
        "size", F.posexplode("present").alias("index", "present_count")
    ).select(
        column_name(names, F.col("index")).alias("column_name"),
        column_name(types, F.col("index")).alias("data_type"),
        (F.col("size") - F.col("present_count")).alias("missing_count"),
        "present_count",
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts, mean, sample stddev, min, max, quartiles and bias-corrected skewness."""
    placeholder_df = create_local_dataframe(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "feature string, value double, rows bigint",
    )
    value = F.col("value")
    is_missing = F.col("value").isNull()
    frequencies_df = count_value_frequencies(df, columns).unionByName(placeholder_df)
    weighted_df = frequencies_df.withColumns(
        {
            "missing": F.when(is_missing, F.col("rows")).otherwise(0),
            "rows": F.when(is_missing, 0).otherwise(F.col("rows")),
            "mass": value * F.col("rows"),
        }
    )
    cumulative_df = add_running_totals(
        weighted_df, ["value"], ["rows", "mass"], ["feature"]
    )

    mean = F.try_divide("mass_total", "rows_total")
    n = F.sum("rows")
    m2, m3 = (
        F.try_divide(F.sum(F.col("rows") * (value - mean) ** p), n) for p in (2, 3)
    )
    has_variance = F.min(value) < F.max(value)
    std = F.when(has_variance, F.sqrt(m2 * n / (n - 1))).otherwise(0.0)
    skewness = F.when(
        has_variance, F.try_divide(m3, m2**1.5) * F.sqrt(n * (n - 1.0)) / (n - 2)
    )
    return cumulative_df.groupBy(F.col("feature").alias("column_name")).agg(
        F.sum("missing").alias("null_count"),
        n.alias("value_count"),
        F.max(mean).alias("mean"),
        F.when(n >= 2, std).alias("std"),
        F.min(value).alias("min_value"),
        *quartile_aggregates(),
        F.max(value).alias("max_value"),
        F.when(n >= 3, skewness.otherwise(0.0)).alias("skewness"),
    )


def describe_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact moments and approximate (KLL) quartiles without shuffling raw values.

    Sketches are large, so per-partition sketches are merged in groups before the final merge.
    """
    values_df = unpivot_with_index(df, columns).filter(F.col("value").isNotNull())
    partial_stats_df = (
        values_df.withColumn("part", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("index", "part")
        .agg(
            F.count("*").alias("rows"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.kll_sketch_agg_double("value", _SKETCH_SIZE).alias("sketch"),
        )
    )
    row_count = F.col("rows")
    column_window = Window.partitionBy("index")
    overall_mean = F.sum(row_count * F.col("mean")).over(column_window) / F.sum(
        row_count
    ).over(column_window)
    sum_of_squares = F.sum(
        row_count * (F.col("variance") + (F.col("mean") - F.col("overall")) ** 2)
    )
    stats_df = (
        partial_stats_df.withColumn("overall", overall_mean)
        .groupBy("index")
        .agg(
            F.sum(row_count).alias("value_count"),
            F.max("overall").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(row_count) - 1)).alias("std"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
    )
    names_df = create_local_dataframe(
        df.sparkSession, enumerate(columns), "index int, column_name string"
    )
    return names_df.join(stats_df, "index", "left").select(
        "column_name",
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
        "mean",
        "std",
        "min_value",
        *[
            F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name)
            for name, p in QUARTILES.items()
        ],
        "max_value",
    )


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute box plot statistics: exact quartiles, whiskers and outlier count.

    Whiskers extend to the most extreme values within 1.5 interquartile ranges of the box.
    """
    cumulative_df = add_cumulative_frequencies(count_value_frequencies(df, columns))
    quartiles_df = cumulative_df.groupBy("feature").agg(*quartile_aggregates())
    max_whisker_length = (F.col("q75") - F.col("q25")) * WHISKER_IQR_MULTIPLIER
    is_inlier = F.col("value").between(
        F.col("q25") - max_whisker_length, F.col("q75") + max_whisker_length
    )
    return (
        cumulative_df.join(F.broadcast(quartiles_df), "feature")
        .groupBy("feature", *QUARTILES)
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("lower_whisker"),
            F.max(F.when(is_inlier, F.col("value"))).alias("upper_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("rows"))).alias("outlier_count"),
        )
    )
