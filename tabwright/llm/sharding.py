"""Partition an ordered table into contiguous shards, minimising the size of the largest shard.

Groups are never split across shards. The minimum feasible capacity is found by binary search, with
each candidate checked by filling shards greedily. Only the groups near a shard boundary matter, so
the search starts from the totals of coarse sort key ranges, assumes that they can be split
anywhere, and uses Spark to refine only the ranges that contain a boundary. Once all boundaries fall
between groups, the optimum of this relaxed problem is feasible and is therefore the true optimum.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.texts import column
from tabwright.operators.joins import adaptive_join
from tabwright.operators.ordering import add_running_totals
from tabwright.runtime import materialize

RANGES_PER_PASS = 4096


class GroupRange(NamedTuple):
    """The groups with sort keys from ``first`` to ``last`` inclusive, and their total size."""

    first: int
    last: int
    size: int

    @property
    def divisible(self) -> bool:
        return self.first < self.last


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size_column: str = "size",
    group_column: str = "group",
    order_column: str = "doc_id",
    stretches_per_pass: int = RANGES_PER_PASS,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's consecutive index within its shard.

    Groups are sorted by the minimum of their integer ``order_column``, and each shard is a
    contiguous range of whole groups. Oversized groups get dedicated shards, and the rest are
    balanced across the remaining shards. The input is materialised once, so pass a narrow table.

    Null or negative sizes count as 0. Null group keys form one group, null order values sort first,
    and tied groups share a shard. Duplicate rows each get their own slot. Existing ``shard`` and
    ``slot`` columns are overwritten; all other columns are preserved. With fewer groups than
    shards, the trailing shards are empty. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    sized_df = materialize(
        df.select(
            F.struct(*map(column, df.drop("shard", "slot").columns)).alias("row"),
            F.struct(column(group_column).alias("value")).alias("group"),
            F.coalesce(column(order_column).cast("long"), F.lit(-(2**63))).alias(
                "order"
            ),
            F.greatest(column(size_column).cast("long"), F.lit(0)).alias("size"),
        )
    )
    agg_exprs = (
        F.min("order").alias("place"),
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
    )
    groups_df = materialize(sized_df.groupBy("group").agg(*agg_exprs))
    boundaries = _find_shard_boundaries(groups_df, num_shards, stretches_per_pass)

    multi_row_groups_df = groups_df.filter(F.col("rows") > 1).select("group", "place")
    sort_key = F.coalesce("place", "order")
    sharded_df = adaptive_join(
        sized_df, multi_row_groups_df, ["group"], "left"
    ).withColumns(
        {
            "place": sort_key,
            "shard": _bisect_right_expr(sort_key, boundaries),
            "rows": F.lit(1),
        }
    )
    numbered_df = add_running_totals(
        sharded_df, ["place", "group", "order"], ["rows"], ["shard"]
    )
    return numbered_df.select(
        "row.*", "shard", (F.col("rows_through") - 1).alias("slot")
    )


def _find_shard_boundaries(
    groups_df: DataFrame, num_shards: int, ranges_per_pass: int
) -> list[int]:
    """Return the starting sort key of every shard except the first."""
    groups_df = groups_df.filter(F.col("size") > 0)
    ranges = _collect_range_totals(groups_df, F.lit(True))
    if not ranges:
        return []
    while True:
        cum_sizes = list(accumulate(r.size for r in ranges))
        capacity = _find_min_capacity(ranges, cum_sizes, num_shards)
        cuts = _split_largest_shards(
            _fill_shards_greedily(ranges, cum_sizes, capacity, num_shards),
            ranges,
            cum_sizes,
            num_shards,
        )
        to_refine = {bisect_left(cum_sizes, cut) for cut in set(cuts) - set(cum_sizes)}
        # A range as large as a shard may contain an oversized group that needs a dedicated shard.
        to_refine |= {
            idx for idx, r in enumerate(ranges) if r.divisible and r.size >= capacity
        }
        if not to_refine:
            return [ranges[bisect_right(cum_sizes, cut)].first for cut in cuts[:-1]]
        subranges = _split_ranges(
            groups_df, [ranges[idx] for idx in sorted(to_refine)], ranges_per_pass
        )
        ranges = sorted(
            [*subranges, *(r for idx, r in enumerate(ranges) if idx not in to_refine)]
        )


def _find_min_capacity(
    ranges: Sequence[GroupRange], cum_sizes: Sequence[int], num_shards: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        return (
            _fill_shards_greedily(ranges, cum_sizes, capacity, num_shards)[-1]
            == cum_sizes[-1]
        )

    return bisect_left(range(cum_sizes[-1] + 1), True, lo=1, key=is_feasible)


def _fill_shards_greedily(
    ranges: Sequence[GroupRange],
    cum_sizes: Sequence[int],
    capacity: int,
    num_shards: int,
) -> list[int]:
    """Fill each shard up to ``capacity`` and return the cumulative size at the end of each."""
    cuts, assigned_size = [], 0
    while assigned_size < cum_sizes[-1] and len(cuts) < num_shards:
        shard_end = min(assigned_size + capacity, cum_sizes[-1])
        idx = bisect_left(cum_sizes, shard_end)
        if shard_end < cum_sizes[idx] and not ranges[idx].divisible:
            range_start = cum_sizes[idx] - ranges[idx].size
            shard_end = range_start if range_start > assigned_size else cum_sizes[idx]
        cuts.append(assigned_size := shard_end)
    return cuts


def _split_largest_shards(
    cuts: list[int],
    ranges: Sequence[GroupRange],
    cum_sizes: Sequence[int],
    num_shards: int,
) -> list[int]:
    """Halve the largest splittable shards to use up any shards that greedy filling left empty."""

    def find_split_point(start: int, end: int) -> int:
        midpoint = (start + end + 1) // 2
        idx = bisect_left(cum_sizes, midpoint)
        if ranges[idx].divisible:
            return midpoint
        range_bounds = (cum_sizes[idx] - ranges[idx].size, cum_sizes[idx])
        return min(range_bounds, key=lambda bound: abs(2 * bound - start - end))

    while len(cuts) < num_shards:
        splits = [
            (end - start, find_split_point(start, end))
            for start, end in pairwise([0, *cuts])
        ]
        existing_cuts = {0, *cuts}
        candidates = [(size, cut) for size, cut in splits if cut not in existing_cuts]
        if not candidates:
            break
        cuts = sorted([*cuts, max(candidates)[1]])
    return cuts


def _split_ranges(
    groups_df: DataFrame, ranges: Sequence[GroupRange], ranges_per_pass: int
) -> list[GroupRange]:
    """Split each range into two or more equal-width buckets, targeting ``ranges_per_pass`` in total."""
    num_buckets = max(2, ranges_per_pass // len(ranges))
    lower_bounds, upper_bounds, _ = zip(*ranges)
    widths = [
        min((last - first) // num_buckets + 1, 2**62) for first, last, _ in ranges
    ]

    def lookup_by_range(values: Sequence[int]) -> Column:
        return F.get(F.lit(list(values)).cast("array<long>"), F.col("stretch") - 1)

    indexed_df = groups_df.withColumn(
        "stretch", _bisect_right_expr(F.col("place"), lower_bounds)
    )
    in_range_df = indexed_df.filter(F.col("place") <= lookup_by_range(upper_bounds))
    bounded_df = in_range_df.withColumns(
        {"first": lookup_by_range(lower_bounds), "width": lookup_by_range(widths)}
    )
    bucket = F.expr("(cast(place AS decimal(20)) - first) div width")
    return _collect_range_totals(bounded_df, F.col("stretch"), bucket)


def _collect_range_totals(groups_df: DataFrame, *keys: Column) -> list[GroupRange]:
    totals_df = groups_df.groupBy(*keys).agg(
        F.min("place"), F.max("place"), F.sum("size")
    )
    return [GroupRange(*row[len(keys) :]) for row in totals_df.collect()]


def _bisect_right_expr(
    value: Column, boundaries: Sequence[int], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted ``boundaries`` <= ``value``."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    lower = _bisect_right_expr(value, boundaries[:mid], offset)
    upper = _bisect_right_expr(value, boundaries[mid + 1 :], offset + mid + 1)
    return F.when(value < boundaries[mid], lower).otherwise(upper)
