"""Global row numbers and running totals without an unpartitioned window.

Each operator splits the ordered rows into blocks, computes results within each block, and adds
an offset from the preceding blocks. Only the offsets for groups that span partitions are
broadcast without a size check.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.randomness import Key, Seed, seeded_hash
from tabwright.operators.joins import adaptive_join
from tabwright.runtime import materialize, get_shuffle_partitions

SortOrder = Sequence[str | Column]

_RANDOM_BLOCKS_PER_TASK = 64
_MAX_BLOCK_BITS = 15


class IndexedRows(NamedTuple):
    """A DataFrame with a consecutive, zero-based ``position`` column, and its row count."""

    rows: DataFrame
    size: int


def index_by_order(df: DataFrame, order: SortOrder) -> IndexedRows:
    """Index rows by ``order``, which must have no ties."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return index_by_block(sorted_df, F.spark_partition_id())


def index_by_block(
    df: DataFrame, block: Column, rank: Callable[[Column], Column] = lambda block: block
) -> IndexedRows:
    """Index rows by ``rank(block)``, then ``block``, then their existing order.

    Each block must be a contiguous range of rows within a single partition.
    """
    blocks_df = materialize(
        df.withColumns({"_block": block, "_id": F.monotonically_increasing_id()})
    )
    block_stats_df = blocks_df.groupBy("_block").agg(
        F.count("*").alias("_rows"), F.min("_id").alias("_first")
    )
    return _apply_block_offsets(blocks_df, block_stats_df, rank(F.col("_block")))


def index_randomly(
    df: DataFrame, key: Key, seed: Seed, strata: Sequence[str] = ()
) -> IndexedRows:
    """Index rows in a seeded random order that keeps each stratum contiguous.

    The leading bits of a row's hash determine its block, which balances blocks without a sort.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    block_bits = min(
        (num_partitions * _RANDOM_BLOCKS_PER_TASK).bit_length(), _MAX_BLOCK_BITS
    )
    row_hash = seeded_hash([*strata, *key], seed)
    stratum_prefix = F.shiftleft(
        F.shiftright(seeded_hash(strata, seed), block_bits + 1), block_bits
    )
    hashed_df = df.withColumns(
        {
            "_draw": row_hash,
            "_block": stratum_prefix + F.shiftright(row_hash, 64 - block_bits),
        }
    )
    block_stats_df = hashed_df.groupBy("_block").agg(
        F.count("*").alias("_rows"), F.lit(1).alias("_first")
    )
    row_number = F.row_number().over(
        Window.partitionBy("_block").orderBy("_draw", *key)
    )
    return _apply_block_offsets(
        hashed_df.withColumn("_id", row_number).drop("_draw"),
        block_stats_df,
        F.col("_block"),
    )


def add_running_totals(
    df: DataFrame,
    order: SortOrder,
    value_cols: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``<col>_through`` (inclusive running total) and ``<col>_total`` for each value column.

    Both are computed per group, and ``order`` must have no ties within a group. Groups may be of
    any size and number because large groups are spread across several blocks.
    """
    keyed_df = df.withColumn("_group", F.struct(*groups) if groups else F.lit(0))
    partitioned_df = keyed_df.repartitionByRange(*groups, *order)
    blocks_df = materialize(partitioned_df.withColumn("_block", F.spark_partition_id()))

    block_window = Window.partitionBy("_block", *groups)
    running_window = block_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    total_exprs = {}
    for name in value_cols:
        offset = F.coalesce(f"_before_{name}", F.lit(0))
        total_exprs[f"{name}_through"] = F.sum(name).over(running_window) + offset
        total_exprs[f"{name}_total"] = F.coalesce(
            f"_whole_{name}", F.sum(name).over(block_window)
        )
    joined_df = blocks_df.join(
        F.broadcast(_compute_group_offsets(blocks_df, value_cols)),
        ["_block", "_group"],
        "left",
    )
    return joined_df.withColumns(total_exprs).select(*df.columns, *total_exprs)


def _compute_group_offsets(
    blocks_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Compute offsets and totals for groups that span blocks (at most two rows per block)."""
    subtotals_df = blocks_df.groupBy("_block", "_group").agg(
        *[F.sum(c).alias(c) for c in value_cols]
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return subtotals_df.select(
        "_block",
        "_group",
        F.count("*").over(group_window).alias("_pieces"),
        *[
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in value_cols
        ],
        *[
            F.sum(name).over(group_window).alias(f"_whole_{name}")
            for name in value_cols
        ],
    ).filter(F.col("_pieces") > 1)


def _apply_block_offsets(
    df: DataFrame, block_stats_df: DataFrame, rank: Column
) -> IndexedRows:
    """Convert each block's consecutive ``_id`` values to global positions by adding an offset."""
    ranked_df = materialize(
        block_stats_df.withColumn("_rank", rank).withColumnRenamed("_block", "_run")
    )
    totals_df = materialize(add_running_totals(ranked_df, ["_rank", "_run"], ["_rows"]))
    offset = F.col("_rows_through") - F.col("_rows") - F.col("_first")
    joined_df = adaptive_join(
        df, totals_df.select("_run", offset).toDF("_block", "_shift"), ["_block"]
    )
    indexed_df = joined_df.withColumn("position", F.col("_id") + F.col("_shift"))
    (row_count,) = totals_df.select("_rows_total").first() or (0,)
    return IndexedRows(indexed_df.drop("_block", "_id", "_shift"), row_count)
