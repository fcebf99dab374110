"""Near-duplicate detection using locality-sensitive hashing (LSH) on SetSketches of word shingles.

1. Sketch each text without a shuffle, and collapse exact duplicates into one node.
2. Assign nodes that match on a band of registers to the same bucket.
3. Within buckets, link nodes into candidate clusters using a joint likelihood Jaccard estimate.
4. Shuffle shingle sets for cluster members only, and verify links by exact Jaccard similarity.

Steps 3 and 4 use :mod:`tabwright.llm.grouped_links` to avoid enumerating all pairs in a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.scalars import unique_column_name
from tabwright.llm import set_sketch
from tabwright.llm.arrays import pack_arrow_bytes, rebatch_by_bytes
from tabwright.llm.components import connected_components, assign_duplicate_groups
from tabwright.llm.grouped_links import SimilarityPredicate, find_spanning_links
from tabwright.llm.texts import column, digest, sanitize_text
from tabwright.llm.words import build_shingle_sets
from tabwright.operators.joins import lookup_join, adaptive_join
from tabwright.runtime import materialize

TILE_DOCUMENTS = 1000

_SHINGLES_PER_WEIGHT_UNIT = 1000
_SHINGLES_PER_MATMUL = 2048
_SKETCH_DTYPE = np.dtype(
    [("registers", np.uint8, set_sketch.NUM_REGISTERS), ("size", "<i8")]
)


@dataclass(frozen=True)
class JaccardLSHConfig:
    """Shingle size (``words``) and minimum Jaccard ``similarity`` for linking two texts.

    ``miss_rate`` is the approximate false negative rate for pairs at the threshold. The rate is far
    lower for more similar pairs.
    """

    words: int = 5
    similarity: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Shingles have at least one word, and similarities lie in (0, 1]."
            )


def find_near_duplicates(
    documents: DataFrame,
    config: JaccardLSHConfig = JaccardLSHConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    Words are split on ASCII whitespace and case-folded for A to Z only; a text shorter than the
    shingle size forms one shingle. ``component_id`` is the smallest id in the connected component,
    and the row with that id is kept. Every link is verified on the full sets of 64-bit shingle hashes.

    Null or blank texts have no shingles, are never linked and are always kept. Rows are compared by
    their full text regardless of id, and duplicate rows get the same result. ``component_id`` is null
    only if all ids in the group are null. Other columns are ignored; empty input gives empty output.
    """
    texts_df = _select_texts_with_digest(documents, id_column, text_column)
    sketches_df = _compute_sketches(texts_df, config)
    groups_df = _find_duplicate_groups(texts_df, sketches_df, config, tile_documents)
    is_singleton = F.isnull("leads")
    return adaptive_join(
        sketches_df.drop("sketch"), groups_df, ["digest"], "left"
    ).select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(is_singleton, F.col("id"))
        .otherwise(F.col("component_id"))
        .alias("component_id"),
        (
            is_singleton
            | (F.col("leads") & F.col("id").eqNullSafe(F.col("component_id")))
        ).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: JaccardLSHConfig = JaccardLSHConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicates` group."""
    texts_df = _select_texts_with_digest(documents, id_column, text_column)
    sketches_df = _compute_sketches(texts_df, config)
    groups_df = _find_duplicate_groups(texts_df, sketches_df, config, tile_documents)
    digest_column, group_column = (
        unique_column_name(name, documents.columns) for name in ("digest", "group")
    )
    assignments_df = groups_df.select("digest", F.struct("component_id", "leads")).toDF(
        digest_column, group_column
    )
    keyed_df = documents.withColumn(digest_column, digest(sanitize_text(text_column)))
    joined_df = adaptive_join(keyed_df, assignments_df, [digest_column], "left")
    is_canonical = F.col(group_column)["leads"] & column(id_column).eqNullSafe(
        F.col(group_column)["component_id"]
    )
    if sketches_df.groupBy("id", "digest").count().filter(F.col("count") > 1).isEmpty():
        return joined_df.filter(F.isnull(group_column) | is_canonical).drop(
            digest_column, group_column
        )
    # A filter cannot distinguish duplicate rows, so canonical rows need a second pass and a shuffle.
    canonical_df = joined_df.filter(is_canonical).dropDuplicates([digest_column])
    return (
        joined_df.filter(F.isnull(group_column))
        .unionByName(canonical_df)
        .drop(digest_column, group_column)
    )


def _select_texts_with_digest(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    text = sanitize_text(text_column)
    return documents.select(column(id_column), digest(text), text).toDF(
        "id", "digest", "text"
    )


def _compute_sketches(texts_df: DataFrame, config: JaccardLSHConfig) -> DataFrame:
    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            shingles, offsets = build_shingle_sets(batch["text"], config.words)
            sketches = np.empty(len(batch), _SKETCH_DTYPE)
            sketches["registers"] = set_sketch.sketch_sets(shingles, offsets)
            sketches["size"] = np.diff(offsets)
            output_batch = batch.drop_columns("text").append_column(
                "n_shingles", np.diff(offsets)
            )
            yield output_batch.append_column(
                "sketch", pack_arrow_bytes(sketches, np.arange(len(batch) + 1))
            )

    schema = (
        f"id {texts_df.dtypes[0][1]}, digest binary, n_shingles long, sketch binary"
    )
    return materialize(texts_df.mapInArrow(sketch_partition, schema))


def _find_duplicate_groups(
    texts_df: DataFrame,
    sketches_df: DataFrame,
    config: JaccardLSHConfig,
    tile_size: int,
) -> DataFrame:
    """Return ``digest``, ``component_id`` and ``leads`` for texts with exact or near duplicates."""
    grouped_by_text = sketches_df.filter(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "sketch"
    )
    distinct_texts_df = grouped_by_text.agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes_df = materialize(
        distinct_texts_df.withColumn("node", F.monotonically_increasing_id())
    )

    bucketed_df = _find_candidate_buckets(nodes_df, config)
    payloads_df = nodes_df.select(
        "node", F.lit(1).alias("weight"), F.col("sketch").alias("payload")
    )
    num_registers = set_sketch.NUM_REGISTERS
    floor = (
        set_sketch.binomial_lower_bound(
            num_registers, config.similarity, config.miss_rate
        )
        / num_registers
    )
    members_df = adaptive_join(payloads_df, bucketed_df, ["node"])
    candidate_links_df = find_spanning_links(
        members_df, partial(_make_sketch_predicate, floor), tile_size
    )

    clusters_df = _build_candidate_clusters(
        nodes_df, bucketed_df, candidate_links_df.distinct()
    )
    threshold = Fraction(config.similarity).limit_denominator(10_000)
    verified_links_df = find_spanning_links(
        _with_shingle_sets(texts_df, clusters_df, config.words),
        partial(_make_exact_jaccard_predicate, threshold),
        tile_size * _SHINGLES_PER_WEIGHT_UNIT,
    )
    groups_df = assign_duplicate_groups(nodes_df.drop("sketch"), verified_links_df)
    return materialize(groups_df.select("digest", "component_id", "leads"))


def _find_candidate_buckets(nodes_df: DataFrame, config: JaccardLSHConfig) -> DataFrame:
    """Return the members of multi-node LSH buckets, deduplicating buckets with the same members."""
    num_bands, band_width = set_sketch.choose_banding(
        config.similarity, config.miss_rate
    )

    def hash_band(band: int) -> Column:
        return F.xxhash64(
            F.lit(band), F.substring("sketch", band * band_width + 1, band_width)
        )

    banded_df = nodes_df.select(
        "node", F.explode(F.array(*map(hash_band, range(num_bands)))).alias("group")
    )
    buckets_df = banded_df.groupBy("group").agg(
        F.count("*").alias("group_weight"),
        F.min("node").alias("anchor"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
    )
    grouped_by_members = buckets_df.filter(F.col("group_weight") > 1).groupBy(
        "group_weight", "anchor", "members"
    )
    distinct_buckets_df = grouped_by_members.agg(F.min("group").alias("group")).drop(
        "members"
    )
    return materialize(lookup_join(banded_df, distinct_buckets_df, ["group"]))


def _build_candidate_clusters(
    nodes_df: DataFrame, bucketed_df: DataFrame, candidate_links_df: DataFrame
) -> DataFrame:
    """Group linked candidates into components, each anchored at its node with the largest total bucket size."""
    bucket_totals_df = bucketed_df.groupBy("node").agg(
        F.sum("group_weight").alias("company")
    )
    components_df = (
        connected_components(candidate_links_df)
        .toDF("node", "group")
        .join(bucket_totals_df, "node")
    )
    weight = F.greatest("n_shingles", F.lit(_SHINGLES_PER_WEIGHT_UNIT)).alias("weight")
    members_df = lookup_join(
        nodes_df.select("node", "digest", weight), components_df, ["node"]
    )
    clusters_df = members_df.groupBy("group").agg(
        F.sum("weight").alias("group_weight"),
        F.max_by("node", "company").alias("anchor"),
    )
    return lookup_join(members_df, clusters_df, ["group"]).drop("company")


def _with_shingle_sets(
    texts_df: DataFrame, members_df: DataFrame, shingle_size: int
) -> DataFrame:
    def shingle_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            shingle_sets = pack_arrow_bytes(
                *build_shingle_sets(batch["text"], shingle_size)
            )
            yield batch.drop_columns("text").append_column("payload", shingle_sets)

    member_texts_df = (
        lookup_join(texts_df.drop("id"), members_df, ["digest"])
        .drop("digest")
        .distinct()
    )
    schema = member_texts_df.drop("text").schema.add("payload", "binary")
    return materialize(member_texts_df.mapInArrow(shingle_partition, schema))


def _make_sketch_predicate(
    floor: float, payloads: Sequence[bytes]
) -> SimilarityPredicate:
    """Build a predicate that checks whether the estimated similarity is at least ``floor``.

    True near-duplicates pass this check with very high probability.
    """
    sketches = np.frombuffer(b"".join(payloads), _SKETCH_DTYPE)
    registers = sketches["registers"]
    sizes = sketches["size"]

    def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
        is_match = (registers[candidates] == registers[index]).mean(axis=1) >= floor
        if len(prefiltered := candidates[is_match]):
            jaccard_estimates = set_sketch.estimate_jaccard(
                registers[index],
                sizes[index],
                registers[prefiltered],
                sizes[prefiltered],
            )
            is_match[is_match] = jaccard_estimates >= floor
        return is_match

    return is_similar


def _make_exact_jaccard_predicate(
    threshold: Fraction, payloads: Sequence[bytes]
) -> SimilarityPredicate:
    """Build a predicate that checks whether the exact Jaccard similarity is at least ``threshold``.

    Intersection sizes come from multiplying the tile's incidence matrix by its transpose.
    """
    shingles = np.frombuffer(b"".join(payloads), np.uint64)
    sizes = np.array([len(payload) for payload in payloads]) // shingles.itemsize
    order = np.argsort(shingles)
    is_repeat = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    is_shared = equals_prev | equals_next
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1

    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int32)
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, _SHINGLES_PER_MATMUL):
        width = min(_SHINGLES_PER_MATMUL, num_columns - start)
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(sizes), width), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)

    def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
        intersection = intersection_sizes[index, candidates].astype(np.int64)
        union = sizes[index] + sizes[candidates] - intersection
        return intersection * threshold.denominator >= union * threshold.numerator

    return is_similar
