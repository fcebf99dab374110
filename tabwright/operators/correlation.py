"""Pairwise Pearson correlations for wide tables with missing values.

One aggregate per pair would require thousands of expressions. Instead, each task computes partial
moments for all pairs with a few matrix multiplications, and Spark merges them by pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.scalars import quoted
from tabwright.operators.quantiles import column_name

_MOMENTS_SCHEMA = (
    "a int, b int, n bigint, mean_a double, mean_b double, "
    "spread_a double, spread_b double, comovement double"
)
# Variation below this tolerance, relative to the values, is treated as floating-point error.
_VARIANCE_TOLERANCE = 1e-12


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``correlation`` for each ordered pair of numeric columns.

    Each pair uses only the rows where both values are finite. Its correlation is null if
    either column is constant over those rows.
    """
    values_df = df.selectExpr(*[f"double({quoted(name)})" for name in columns])
    correlations_df = _merge_moments(
        values_df.mapInArrow(_compute_partial_moments, _MOMENTS_SCHEMA)
    )
    num_cols = len(columns)
    pairs_df = df.sparkSession.range(
        0, num_cols * num_cols, numPartitions=1
    ).selectExpr(f"int(id div {num_cols}) AS i", f"int(id % {num_cols}) AS j")
    join_condition = (F.col("a") == F.least("i", "j")) & (
        F.col("b") == F.greatest("i", "j")
    )
    return pairs_df.join(correlations_df, join_condition, "left").select(
        column_name(columns, F.col("i")).alias("column_a"),
        column_name(columns, F.col("j")).alias("column_b"),
        F.coalesce("pair_count", F.lit(0)).alias("pair_count"),
        "correlation",
    )


def _merge_moments(moments_df: DataFrame) -> DataFrame:
    """Merge per-task moments around the pooled means, returning one correlation per pair."""
    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    mean_deltas = {}
    sums_of_squares = []
    has_variance = F.lit(True)
    for side in "ab":
        mean = F.col(f"mean_{side}")
        mean_deltas[f"gap_{side}"] = mean - F.sum(n * mean).over(pair_window) / F.sum(
            n
        ).over(pair_window)
        sums_of_squares.append(
            F.sum(F.col(f"spread_{side}") + n * F.col(f"gap_{side}") ** 2)
        )
        means_differ = (
            F.max(mean) - F.min(mean) > F.max(F.abs(mean)) * _VARIANCE_TOLERANCE
        )
        has_variance &= (F.sum(f"spread_{side}") > 0) | means_differ
    comoment = F.sum(F.col("comovement") + n * (F.col("gap_a") * F.col("gap_b")))
    corr = F.try_divide(comoment, F.sqrt(sums_of_squares[0] * sums_of_squares[1]))
    return (
        moments_df.withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("pair_count"),
            F.when(has_variance, F.greatest(F.least(corr, F.lit(1)), F.lit(-1))).alias(
                "correlation"
            ),
        )
    )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums, shift = 0.0, None
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        if shift is None:
            # Centre on the first batch's medians so that large offsets do not lose precision.
            shift = np.array(
                [
                    np.median(v[valid]) if valid.any() else 0.0
                    for v, valid in zip(values, is_finite)
                ]
            )
        x = np.where(is_finite, values - shift[:, None], 0.0)
        mask = is_finite.astype(float)
        sums = sums + np.array([mask @ mask.T, x @ mask.T, (x * x) @ mask.T, x @ x.T])
    if shift is None:
        return

    counts, totals, squares, products = sums
    means = totals / np.maximum(counts, 1)
    sums_of_squares = squares - totals * means
    sums_of_squares[sums_of_squares <= squares * _VARIANCE_TOLERANCE] = 0.0
    comoments = products - totals * means.T
    a, b = np.nonzero(np.triu(counts))
    yield pa.record_batch(
        {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "n": counts[a, b].astype(np.int64),
            "mean_a": shift[a] + means[a, b],
            "mean_b": shift[b] + means[b, a],
            "spread_a": sums_of_squares[a, b],
            "spread_b": sums_of_squares[b, a],
            "comovement": comoments[a, b],
        }
    )
