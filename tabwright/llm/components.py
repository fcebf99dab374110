"""Connected components of an edge list via iterative graph contraction (Łącki et al. 2018)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.joins import lookup_join, adaptive_join
from tabwright.runtime import materialize

LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Assign a ``component`` id to every ``node`` in ``edges`` (node, other).

    Each round merges every node into its neighbour with the highest random priority, shrinking the
    graph by a constant factor until it fits in a single task. Edges are processed only by
    aggregations and lookup joins, so even a node with a third of all edges causes no task skew.
    """
    edges = materialize(
        edges.select("node", "other").filter(F.col("node") != F.col("other"))
    )
    if edges.count() <= LINKS_PER_TASK:
        return materialize(
            edges.repartition(1).mapInArrow(
                _resolve_components_locally, "node long, component long"
            )
        )

    endpoints = F.array("node", "other")
    node_priority, other_priority = (
        F.xxhash64(F.lit(depth), endpoint) for endpoint in ("node", "other")
    )
    leader = F.when(node_priority > other_priority, F.col("node")).otherwise(
        F.col("other")
    )
    candidates = edges.select(
        F.explode(endpoints), leader, F.greatest(node_priority, other_priority)
    )
    candidates = candidates.toDF("node", "leader", "priority")
    merge_targets = materialize(
        candidates.groupBy("node").agg(F.max_by("leader", "priority").alias("into"))
    )
    for endpoint in ("node", "other"):
        joined = adaptive_join(
            edges, merge_targets.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.withColumn(endpoint, F.col("into")).drop("into")
    contracted = edges.select(
        F.array_min(endpoints).alias("node"), F.array_max(endpoints).alias("other")
    )
    target_components = connected_components(
        contracted.distinct(), depth + 1
    ).withColumnRenamed("node", "into")
    resolved = adaptive_join(merge_targets, target_components, ["into"], "left")
    return materialize(
        resolved.select("node", F.coalesce("component", "into").alias("component"))
    )


def assign_duplicate_groups(items: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign a duplicate group to ``items`` (node, first_id, copies, ...).

    Only items with an edge or more than one copy are returned. ``component_id`` is the smallest
    ``first_id`` in the group, and ``leads`` flags the single representative item with that id.
    ``component_id`` is null only if every id in the group is null.
    """
    with_components = adaptive_join(
        items, connected_components(edges), ["node"], "left"
    )
    duplicates = with_components.filter(
        F.isnotnull("component") | (F.col("copies") > 1)
    )
    duplicates = materialize(
        duplicates.withColumn("component", F.coalesce("component", "node"))
    )
    leader = F.min(F.struct(F.isnull("first_id"), "first_id", "node")).alias("leader")
    with_leaders = lookup_join(
        duplicates, duplicates.groupBy("component").agg(leader), ["component"]
    )
    return with_leaders.select(
        *items.columns,
        F.col("leader.first_id").alias("component_id"),
        (F.col("leader.node") == F.col("node")).alias("leads"),
    )


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index reachable from each node over the edges (``left``, ``right``)."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _resolve_components_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        endpoints = np.stack([edges["node"].to_numpy(), edges["other"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = find_local_roots(len(nodes), *node_indices.reshape(endpoints.shape))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
