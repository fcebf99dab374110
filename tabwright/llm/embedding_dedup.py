"""Find near-duplicate vectors with collision-counting, query-aware LSH (Huang et al. 2015).

Unit vectors are sorted along many random projections. A vector collides with a query if it falls
in a window centred on the query. Similar vectors collide on nearly every projection and dissimilar
ones on few, so cosine similarity is computed only for pairs with enough collisions. The collision
threshold is derived from the allowed false negative rate.

Collisions are counted in tiles of bounded size. A label with many vectors is first partitioned into
LSH cells (buckets) by the signs of further projections, using as many independent hash tables as
the miss rate requires, so its cost is only slightly superlinear. Each pair is counted only in the
first table in which it shares a cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.components import find_local_roots, assign_duplicate_groups
from tabwright.llm.set_sketch import binomial_lower_bound
from tabwright.llm.texts import column
from tabwright.operators.joins import lookup_join
from tabwright.runtime import materialize, get_shuffle_partitions

BLOCK_VECTORS = 2048

_WINDOW_DEVIATIONS = 2.0
_MAX_CELL_BITS = 40


@dataclass(frozen=True)
class CosineLSHConfig:
    """LSH settings: the ``cosine`` threshold and how many ``projections`` select candidates.

    A pair at the threshold is missed with a probability of at most ``miss_rate``.
    """

    cosine: float = 0.98
    projections: int = 32
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.cosine < 1 and 0 < self.projections < 256):
            raise ValueError(
                "The cosine lies in (0, 1), and there are 1 to 255 projections."
            )

    @property
    def reach(self) -> float:
        """Half the width of the collision window."""
        return _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.cosine)

    @property
    def collisions_needed(self) -> int:
        collision_prob = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        return binomial_lower_bound(
            self.projections, collision_prob, self.miss_rate / 2
        )

    def layout(self, n_vectors: int, block_size: int) -> tuple[int, int]:
        """Return the sign bits per cell and the hash table count with the lowest estimated cost."""
        same_sign_prob = 1 - math.acos(self.cosine) / math.pi
        layouts = [(0, 1)] + [
            (
                n_bits,
                math.ceil(
                    math.log(self.miss_rate / 2) / math.log1p(-(same_sign_prob**n_bits))
                ),
            )
            for n_bits in range(1, _MAX_CELL_BITS + 1)
        ]
        return min(
            layouts,
            key=lambda layout: layout[1] * (n_vectors / 2 ** layout[0] + block_size),
        )


def find_similar_vectors(
    embeddings: DataFrame,
    config: CosineLSHConfig = CosineLSHConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Group near duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if they have the same label and dimension and their double-precision cosine
    similarity meets the threshold. ``component_id`` is the smallest id in the connected component,
    and the row with that id is kept. Identical vectors are deduplicated before comparison, and
    pairs are never shuffled.

    A row has no links and is kept if its label is null, or its vector is null, empty, all zeros or
    contains a null or non-finite value. Duplicate rows link to each other and get the same result.
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored,
    and empty input gives an empty result.
    """
    vector = column(vector_column)
    label = column(label_column)
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull(label) & is_finite & F.exists(vector, lambda value: value != 0)
    )
    key = F.struct(
        *[F.xxhash64(F.lit(salt), label, vector).alias(salt) for salt in "ab"]
    )
    rows = embeddings.select(column(id_column), F.when(is_valid, key), label, vector)
    rows = rows.toDF("id", "key", "label", "vector")

    grouped = rows.filter(F.isnotnull("key")).groupBy("key", "label", "vector")
    deduplicated = grouped.agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    space = F.struct("label", F.size("vector").alias("length")).alias("space")
    with_node_ids = deduplicated.select(
        "*", space, F.monotonically_increasing_id().alias("node")
    )
    points = materialize(with_node_ids.drop("label"))

    tiles = _build_tiles(
        _assign_lsh_cells(points, config, block_vectors), block_vectors
    )
    links = materialize(_compare_tiles(tiles, config))
    neighbor_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes = lookup_join(
        points.drop("vector", "space"), neighbor_counts, ["node"], "left"
    )
    n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    groups = assign_duplicate_groups(nodes, links.select("node", "other"))
    groups = groups.select("key", n_links.alias("n_links"), "component_id")
    component_id = F.when(F.isnull("n_links"), F.col("id")).otherwise(
        F.col("component_id")
    )
    return lookup_join(rows.select("id", "key"), groups, ["key"], "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def count_collisions(
    queries: np.ndarray, targets: np.ndarray, radius: float
) -> np.ndarray:
    """Count, per projected query and target, the projections where they are within ``radius``."""
    counts = np.zeros((len(queries), len(targets)), np.uint8)
    rank_dtype = np.min_scalar_type(len(targets))
    ranks = np.empty(len(targets), rank_dtype)
    for centres, positions in zip(queries.T, targets.T):
        order = np.argsort(positions)
        ranks[order] = np.arange(len(order))
        start = np.searchsorted(positions[order], centres - radius, "left").astype(
            rank_dtype
        )
        end = np.searchsorted(positions[order], centres + radius, "right").astype(
            rank_dtype
        )
        # Unsigned subtraction wraps for ranks below the window, so one comparison checks both bounds.
        counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
    return counts


def _assign_lsh_cells(
    points: DataFrame, config: CosineLSHConfig, block_size: int
) -> DataFrame:
    """Add ``cells``, the point's LSH cell in each hash table for its label and dimension.

    The result is not materialized: recomputing the projections is cheaper than storing a second
    copy of all vectors.
    """

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.stack(
                [pc.list_value_length(batch["vector"]), batch["count"]], axis=1
            )
            for dim, n_vectors in np.unique(shapes, axis=0).tolist():
                subset = batch.filter(
                    (shapes == (dim, n_vectors)).all(axis=1)
                ).drop_columns("count")
                n_bits, n_tables = config.layout(n_vectors, block_size)
                hyperplanes = _random_projections(
                    [config.seed, 1], dim, n_tables * n_bits
                )
                signs = (_to_scaled_matrix(subset["vector"]) @ hyperplanes > 0).reshape(
                    len(subset), n_tables, n_bits
                )
                cells = (signs @ (1 << np.arange(n_bits))).ravel()
                offsets = np.arange(len(subset) + 1) * n_tables
                yield subset.append_column(
                    "cells", pa.ListArray.from_arrays(offsets, cells)
                )

    vectors = points.select("space", "node", "copies", "vector")
    with_counts = lookup_join(vectors, points.groupBy("space").count(), ["space"])
    schema = vectors.withColumn("cells", F.lit(None).cast("array<long>")).schema
    return with_counts.mapInArrow(assign_cells, schema)


def _build_tiles(points: DataFrame, block_size: int) -> DataFrame:
    """Split oversized cells into blocks and create one tile for each pair of blocks in a cell."""
    cell_keys = ["space", "table", "cell"]
    exploded = points.select("*", F.posexplode("cells").alias("table", "cell"))
    block_counts = exploded.groupBy(cell_keys).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    with_block_counts = lookup_join(
        exploded, block_counts.filter(F.col("blocks") > 1), cell_keys, "left"
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("node"), n_blocks)

    def build_tile_key(other_id: Column) -> Column:
        return F.struct(
            *cell_keys,
            F.least(block_id, other_id).alias("a"),
            F.greatest(block_id, other_id).alias("b"),
        )

    tiles = F.explode(F.transform(F.sequence(F.lit(0), n_blocks - 1), build_tile_key))
    return with_block_counts.withColumn("tile", tiles).select(
        "tile",
        "node",
        "copies",
        "vector",
        F.slice("cells", F.lit(1), F.col("table")).alias("earlier_cells"),
        (block_id == F.col("tile.a")).alias("is_query"),
        (block_id == F.col("tile.b")).alias("is_target"),
    )


def _compare_tiles(tiles: DataFrame, config: CosineLSHConfig) -> DataFrame:
    """Return, per tile and linked node, its number of linked rows and its local component root."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        queries, targets = (
            np.flatnonzero(tile[side]) for side in ("is_query", "is_target")
        )
        vectors = _to_scaled_matrix(tile["vector"])
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        projections = _random_projections(
            [config.seed, 0], vectors.shape[1], config.projections
        )
        projected = vectors @ projections / np.sqrt(squared_norms)[:, None]
        collisions = count_collisions(
            projected[queries], projected[targets], config.reach
        )

        candidates = collisions >= config.collisions_needed
        if np.array_equal(queries, targets):
            candidates = np.triu(candidates, 1)
        for cells in (
            pc.list_flatten(tile["earlier_cells"]).to_numpy().reshape(len(tile), -1).T
        ):
            candidates &= cells[queries, None] != cells[targets]
        query_mask = candidates.any(axis=1)
        target_mask = candidates.any(axis=0)
        queries = queries[query_mask]
        targets = targets[target_mask]
        norm_products = np.sqrt(
            np.outer(squared_norms[queries], squared_norms[targets])
        )
        is_similar = (
            vectors[queries] @ vectors[targets].T / norm_products >= config.cosine
        )
        left, right = np.nonzero(candidates[query_mask][:, target_mask] & is_similar)
        left, right = queries[left], targets[right]

        neighbor_counts = np.bincount(left, copies[right], len(tile))
        neighbor_counts += np.bincount(right, copies[left], len(tile))
        roots = nodes[find_local_roots(len(tile), left, right)]
        columns = {
            "node": nodes,
            "other": roots,
            "partners": neighbor_counts.astype(np.int64),
        }
        return pa.table(columns).filter(neighbor_counts > 0)

    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    return repartitioned.groupBy("tile").applyInArrow(
        compare_tile, "node long, other long, partners long"
    )


def _random_projections(seed: list[int], dim: int, n_projections: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(dim, n_projections))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled by powers of two to avoid overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
