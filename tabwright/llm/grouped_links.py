"""Link the similar members of arbitrarily large groups without enumerating all pairs.

Each group is processed in tiles of bounded weight, and each tile emits only a spanning forest of
its similarity graph. A large group is split into several tiles, with its anchor replicated to all
of them. Members connected to the anchor within their own tile need no cross-tile comparison. Only
the remaining, unanchored members are compared against every tile in a second pass. A large cluster
of near duplicates therefore takes linear work, while the connected components are exactly those of
an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.arrays import rebatch_by_bytes
from tabwright.operators.joins import lookup_join, adaptive_join
from tabwright.runtime import materialize, get_shuffle_partitions

# A predicate tests one member against several others. A factory builds one from a tile's payloads.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]
PredicateFactory = Callable[[Sequence[bytes]], SimilarityPredicate]

_TILE_RESULT_COLUMNS = ("group", "node", "other", "stray_weight")
_ROWS_PER_BATCH = 10_000


def find_spanning_links(
    members: DataFrame, predicate_factory: PredicateFactory, tile_weight: int
) -> DataFrame:
    """Return links (node, other) with the same connected components as all similar pairs per group.

    ``members`` has ``group``, ``node``, ``weight`` and a binary ``payload``. Each row also carries
    its group's ``group_weight`` and ``anchor``, the node expected to be similar to most others.
    """
    members = members.withColumn("tiles", F.ceil(F.col("group_weight") / tile_weight))
    n_tiles = F.col("tiles")
    n_salts = F.col("stray_tiles")
    base_tile = F.pmod(F.xxhash64("node"), n_tiles)
    all_tiles = F.sequence(F.lit(0), n_tiles - 1)
    first_pass_tiles = F.when(F.col("node") == F.col("anchor"), all_tiles).otherwise(
        F.array(base_tile)
    )
    links = materialize(
        _link_within_tiles(members, first_pass_tiles, predicate_factory)
    )

    unanchored = materialize(links.filter(F.col("stray_weight") > 0).drop("other"))
    if unanchored.count():
        salt_count = F.ceil(F.sum("stray_weight") / tile_weight).alias("stray_tiles")
        unresolved = lookup_join(
            members, unanchored.groupBy("group").agg(salt_count), ["group"]
        )
        flagged = adaptive_join(unresolved, unanchored, ["group", "node"], "left")
        node_salt = F.pmod(F.xxhash64("node", "group"), n_salts)
        member_tiles = F.transform(
            F.sequence(F.lit(0), n_salts - 1), lambda salt: salt * n_tiles + base_tile
        )
        unanchored_tiles = F.array_union(
            member_tiles,
            F.transform(all_tiles, lambda tile: node_salt * n_tiles + tile),
        )
        second_pass_tiles = F.when(F.isnull("stray_weight"), member_tiles).otherwise(
            unanchored_tiles
        )
        links = links.unionByName(
            _link_within_tiles(flagged, second_pass_tiles, predicate_factory)
        )
    return links.filter(F.col("node") != F.col("other")).select("node", "other")


def find_spanning_roots(n_members: int, is_similar: SimilarityPredicate) -> np.ndarray:
    """Return the lowest index in each member's component. Visited members are not tested again."""
    roots = np.arange(n_members)
    unvisited = np.arange(n_members)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = is_similar(frontier.pop(), unvisited)
            roots[unvisited[is_match]] = root
            frontier.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
    return roots


def _link_within_tiles(
    members: DataFrame, tile_ids: Column, predicate_factory: PredicateFactory
) -> DataFrame:
    """Replicate members to their ``tile_ids`` and return those linked or unanchored in each tile."""

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rebatch_by_bytes(batches, "payload"):
            yield from zip(*(values.to_pylist() for values in batch.columns))

    def iter_links(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (group, _, n_tiles, anchor), tile_rows in groupby(
            rows, key=lambda row: row[:4]
        ):
            *_, nodes, weights, payloads = zip(*tile_rows)
            roots = find_spanning_roots(len(nodes), predicate_factory(payloads))
            for node, weight, root in zip(nodes, weights, roots):
                is_unanchored = n_tiles > 1 and nodes[root] != anchor
                if is_unanchored or nodes[root] != node:
                    yield group, node, nodes[root], weight * is_unanchored

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_links(iter_rows(batches))
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(dict(zip(_TILE_RESULT_COLUMNS, zip(*chunk))))

    tile = F.explode(tile_ids).alias("tile")
    exploded = members.select(
        "group", tile, "tiles", "anchor", "node", "weight", "payload"
    )
    return (
        exploded.repartition(
            get_shuffle_partitions(members.sparkSession), "group", "tile"
        )
        .sortWithinPartitions("group", "tile", F.col("node") != F.col("anchor"), "node")
        .mapInArrow(
            link_partition, ", ".join(f"{name} long" for name in _TILE_RESULT_COLUMNS)
        )
    )
