"""Deterministic sampling, holdout splits, cross-validation folds and batching.

The randomized operators take a ``key`` that uniquely identifies each row. The same key and seed
produce the same result regardless of row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.randomness import DEFAULT_SEED, Key, Seed, seeded_hash, uniform
from tabwright.operators.ordering import SortOrder, index_randomly, index_by_order

SplitBoundary = Callable[[int], int]

_BITS_PER_PASS = 10
_SORTABLE_DRAWS = 10_000


def share(
    fraction: float, rounding: Callable[[Fraction], int] = math.floor
) -> SplitBoundary:
    """Return a split boundary at ``fraction`` of the row count, avoiding floating-point error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share lies between 0 and 1, not at {fraction}.")
    return lambda row_count: rounding(Fraction(str(fraction)) * row_count)


TRAIN_VALIDATION_BOUNDARIES = {"train": share(0.8), "validation": share(0.9)}


def filter_by_split(df: DataFrame, *splits: str) -> DataFrame:
    return df.filter(F.col("split").isin(*splits))


def sample_rows(
    df: DataFrame, key: Key, fraction: float, seed: Seed = DEFAULT_SEED
) -> DataFrame:
    """Sample each key with probability ``fraction``. Requires no shuffle and supports streaming."""
    return df.filter(uniform(key, seed) < fraction)


def assign_random_splits(
    df: DataFrame,
    key: Key,
    probabilities: Mapping[str, float],
    default_split: str,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Assign a random ``split`` to each row independently, so split sizes are approximate."""
    thresholds = dict(zip(probabilities, accumulate(probabilities.values())))
    return df.withColumn(
        "split", _label_by_threshold(uniform(key, seed), thresholds, default_split)
    )


def assign_exact_splits(
    df: DataFrame,
    key: Key,
    cuts: Mapping[str, SplitBoundary],
    default_split: str,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column with exact split sizes, based on a seeded random order.

    ``cuts`` gives the end boundary of each split in ascending order. Rows are not shuffled:
    bucket counts locate the hash at each boundary, and each row's hash is compared with it.
    """
    row_hash = seeded_hash(key, seed)
    hashes_df = df.select(row_hash.alias("draw"))
    shift = 64 - _BITS_PER_PASS
    buckets = _count_by_hash_prefix(hashes_df, shift)
    row_count = sum(count for _, count in buckets)
    thresholds = {}
    for name, boundary in cuts.items():
        if boundary(row_count) >= row_count:
            return df.withColumn(
                "split", _label_by_threshold(row_hash, thresholds, name)
            )
        thresholds[name] = _find_hash_at_rank(
            hashes_df, boundary(row_count), shift, buckets
        )
    return df.withColumn(
        "split", _label_by_threshold(row_hash, thresholds, default_split)
    )


def shuffle_and_split(
    df: DataFrame,
    key: Key,
    cuts: Mapping[str, SplitBoundary],
    default_split: str,
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Add the same ``split`` as :func:`assign_exact_splits`, plus each row's shuffled ``position``."""
    indexed_df, row_count = index_randomly(df, key, seed)
    thresholds = {name: boundary(row_count) for name, boundary in cuts.items()}
    return indexed_df.withColumn(
        "split", _label_by_threshold(F.col("position"), thresholds, default_split)
    )


def split_tail(df: DataFrame, order: SortOrder, fraction: float = 0.2) -> DataFrame:
    """Add ``position`` in ``order`` and flag the last ``fraction`` of rows as ``is_validation``."""
    indexed_df, row_count = index_by_order(df, order)
    train_size = row_count - share(fraction, math.ceil)(row_count)
    return indexed_df.withColumn("is_validation", F.col("position") >= train_size)


def period_for_date(day: Column, periods: Mapping[str, tuple[str, str]]) -> Column:
    """Return the name of the first period containing ``day`` (bounds inclusive), or null."""
    return F.coalesce(
        *[F.when(day.between(*bounds), name) for name, bounds in periods.items()]
    )


def assign_folds(
    df: DataFrame, key: Key, label: str, num_folds: int = 5, seed: Seed = DEFAULT_SEED
) -> DataFrame:
    """Add a stratified random ``fold``. Fold sizes differ by at most one, overall and per label."""
    indexed_df, _ = index_randomly(df, key, seed, strata=[label])
    return indexed_df.withColumn(
        "fold", (F.col("position") % num_folds).cast("int")
    ).drop("position")


def shuffle_into_batches(
    df: DataFrame, key: Key, batch_size: int, epochs: int, seed: Seed = DEFAULT_SEED
) -> DataFrame:
    """Replicate rows for each ``epoch``, adding a reshuffled ``position`` and a ``batch_id``."""
    replicated_df = df.select(
        F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"), "*"
    )
    indexed_df, row_count = index_randomly(replicated_df, key, seed, strata=["epoch"])
    epoch_indexed_df = indexed_df.withColumn(
        "position", F.col("position") % max(row_count // epochs, 1)
    )
    return epoch_indexed_df.withColumn(
        "batch_id", F.expr(f"position div {batch_size:d}")
    )


def _label_by_threshold(
    value: Column, thresholds: Mapping[str, float], default: str
) -> Column:
    return F.coalesce(
        *[F.when(value < threshold, name) for name, threshold in thresholds.items()],
        F.lit(default),
    )


def _count_by_hash_prefix(hashes_df: DataFrame, shift: int) -> list[tuple[int, int]]:
    """Return sorted (hash prefix, count) pairs, at most ``2 ** _BITS_PER_PASS`` of them."""
    return sorted(
        tuple(r)
        for r in hashes_df.groupBy(F.shiftright("draw", shift)).count().collect()
    )


def _find_hash_at_rank(
    hashes_df: DataFrame, rank: int, shift: int, buckets: list[tuple[int, int]]
) -> int:
    """Find the hash at zero-based ``rank`` by recursively narrowing its prefix (radix select)."""
    for prefix, count in buckets:
        if rank < count:
            break
        rank -= count
    if shift == 0:
        return prefix
    bucket_df = hashes_df.filter(F.shiftright("draw", shift) == prefix)
    if count <= _SORTABLE_DRAWS:
        return sorted(row.draw for row in bucket_df.collect())[rank]
    next_shift = max(shift - _BITS_PER_PASS, 0)
    return _find_hash_at_rank(
        bucket_df, rank, next_shift, _count_by_hash_prefix(bucket_df, next_shift)
    )
