"""Store a corpus as a single stream of token ids, encoded in bit or byte planes.

The ids are split into fixed-size chunks. Each chunk is transposed into planes that group the same
bit or byte position of every id, and each plane is compressed with Zstandard. Unused high-order
planes compress to almost nothing, whatever the vocabulary size. A store is a directory of two
Parquet tables, so Spark commits its files atomically on any file system:

``chunks``
    ``shard``, ``chunk``, ``n_ids``, ``crc32``, the compressed ``planes``, and ``pieces``: the
    ``id``, ``n_tokens`` and start ``offset`` of each document that overlaps the chunk. The offset
    is negative if the document starts in an earlier chunk.
``index``
    One row per chunk: ``shard``, ``chunk``, ``start`` (its token offset in the whole stream),
    ``n_ids`` and ``stored_bytes``. It is written last, so its presence marks a complete store.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.arrays import pack_arrow_bytes, rebatch_by_bytes
from tabwright.llm.texts import column, sanitize_text
from tabwright.llm.tokenizer import ID, TEXT_BYTES_PER_CALL, TextEncoder
from tabwright.operators.joins import adaptive_join
from tabwright.operators.ordering import add_running_totals

IDS_PER_CHUNK = 2**16

_CHUNK_SCHEMA = """chunk long, n_ids long, crc32 long, stored_bytes long, planes array<binary>,
    pieces array<struct<id: long, offset: long, n_tokens: long>>"""
_INDEX_SCHEMA = "shard int, chunk long, start long, n_ids long, stored_bytes long"
_PIECE_SCHEMA = "id long, start long, n_tokens long, chunk_start long, token_ids binary"
_ROW_GROUP_BYTES = 8 * 2**20


def write_tokens(
    documents: DataFrame,
    store_dir: str,
    encoder: TextEncoder,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_ids: int = IDS_PER_CHUNK,
    plane_bits: int = 8,
) -> None:
    """Tokenize each text, append ``end_id``, and write a new store in ascending document id order.

    ``plane_bits`` is 1 for bit planes or 8 for byte planes. Each task writes one shard, whose last
    chunk may be partial. Null texts are treated as empty, long texts span chunks, and null ids sort
    first. Rows with duplicate ids are all stored, ordered by a hash of their text. Other columns
    are ignored, empty input produces an empty store, and an existing store is never overwritten.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError("Planes have 1 or 8 bits, and chunks at least one id.")

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            (batch["id"].to_pylist(), *encoder.encode(batch["text"], end_id))
            for batch in rebatch_by_bytes(batches, "text", TEXT_BYTES_PER_CALL)
        )
        for chunk_index, (ids, pieces) in enumerate(
            _split_into_chunks(encoded_batches, chunk_ids)
        ):
            yield _build_chunk_batch(chunk_index, ids, pieces, plane_bits)

    texts = documents.select(
        column(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
        F.xxhash64(column(text_column)).alias("tie"),
        # Identical rows are interchangeable, so salt the sort key to spread heavy skew across shards.
        F.spark_partition_id().alias("origin"),
    )
    sorted_df = texts.orderBy("id", "tie", "origin").select("id", "text")
    chunks_df = sorted_df.mapInArrow(encode_partition, _CHUNK_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    chunks_df.write.options(
        **{"parquet.block.size": _ROW_GROUP_BYTES, "parquet.enable.dictionary": False}
    ).parquet(f"{store_dir}/chunks", compression="none")

    sizes_df = _read_chunks(documents.sparkSession, store_dir).drop(
        "planes", "pieces", "crc32"
    )
    totals_df = add_running_totals(sizes_df, ["shard", "chunk"], ["n_ids"])
    start = (F.col("n_ids_through") - F.col("n_ids")).alias("start")
    totals_df.select("shard", "chunk", start, "n_ids", "stored_bytes").write.parquet(
        f"{store_dir}/index"
    )


def read_index(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_dir}/index")


def read_tokens(
    spark: SparkSession, store_dir: str, id_column: str = "doc_id"
) -> DataFrame:
    """Read the id, ``start``, ``n_tokens`` and ``token_ids`` of every stored document.

    Token ids are little-endian unsigned 32-bit integers. Chunks are decoded within their
    partitions, and only documents that span chunks are shuffled. A corrupt chunk fails the read.
    """
    starts_df = read_index(spark, store_dir).select("shard", "chunk", "start")
    chunks_df = adaptive_join(
        _read_chunks(spark, store_dir), starts_df, ["shard", "chunk"]
    )
    single_chunk_df = chunks_df.mapInArrow(
        lambda batches: _decode_pieces(batches, spanning=False), _PIECE_SCHEMA
    )
    fragments_df = chunks_df.mapInArrow(
        lambda batches: _decode_pieces(batches, spanning=True), _PIECE_SCHEMA
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("chunk_start", "token_ids"))
    )["token_ids"]
    reassembled_df = fragments_df.groupBy("id", "start", "n_tokens").agg(
        F.aggregate(
            sorted_fragments, F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids")
    )
    return (
        single_chunk_df.drop("chunk_start")
        .unionByName(reassembled_df)
        .withColumnRenamed("id", id_column)
    )


def read_token_range(
    spark: SparkSession, store_dir: str, start: int, end: int
) -> DataFrame:
    """Read the token ids at stream offsets [``start``, ``end``), returning one row per chunk.

    The index is used to decode only the overlapping chunks. Rows have ``start`` and ``token_ids``.
    """

    def decode_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids in _decode_chunks(batches):
            slice_start = max(start, chunk["start"])
            ids_in_range = ids[slice_start - chunk["start"] : end - chunk["start"]]
            yield pa.record_batch(
                {"start": [slice_start], "token_ids": [ids_in_range.tobytes()]}
            )

    index_df = read_index(spark, store_dir)
    overlapping_df = index_df.filter(
        (index_df.start < end) & (index_df.start + index_df.n_ids > start)
    )
    min_shard, max_shard = overlapping_df.agg(F.min("shard"), F.max("shard")).first()
    chunks_df = (
        _read_chunks(spark, store_dir)
        .filter(F.col("shard").between(min_shard, max_shard))
        .drop("pieces")
    )
    matched_df = adaptive_join(
        chunks_df, overlapping_df.select("shard", "chunk", "start"), ["shard", "chunk"]
    )
    return matched_df.mapInArrow(decode_range, "start long, token_ids binary")


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Transpose ids into 32 bit planes or 4 byte planes, least significant first, and compress each."""
    planes = np.ascontiguousarray(
        ids.astype(ID).view(np.uint8).reshape(-1, ID.itemsize).T
    )
    if plane_bits == 1:
        planes = [
            np.packbits(plane & (1 << bit)) for plane in planes for bit in range(8)
        ]
    compressor = zstandard.ZstdCompressor(level=1)
    return [compressor.compress(plane) for plane in planes]


def from_planes(planes: Sequence[bytes], count: int) -> np.ndarray:
    """Decode ``count`` token ids from ``planes``. This is the inverse of :func:`to_planes`."""
    decompressor = zstandard.ZstdDecompressor()
    raw_planes = [
        np.frombuffer(decompressor.decompress(plane), np.uint8) for plane in planes
    ]
    if len(raw_planes) > ID.itemsize:
        bits = [
            np.unpackbits(plane, count=count) << idx % 8
            for idx, plane in enumerate(raw_planes)
        ]
        raw_planes = np.bitwise_or.reduce(
            np.reshape(bits, (ID.itemsize, 8, count)), axis=1
        )
    return np.stack(raw_planes, axis=1).view(ID).ravel()


def _read_chunks(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(f"shard int, {_CHUNK_SCHEMA}").parquet(
        f"{store_dir}/chunks"
    )


def _split_into_chunks(
    encoded_batches: Iterable[tuple[list, np.ndarray, np.ndarray]], chunk_size: int
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Yield chunks of up to ``chunk_size`` ids, with (id, offset, n_tokens) per overlapping document."""
    buffer, pending_docs, chunk_start = np.empty(0, ID), deque(), 0

    def pop_chunk() -> tuple[np.ndarray, list[tuple]]:
        nonlocal buffer, chunk_start
        ids, buffer = buffer[:chunk_size], buffer[chunk_size:]
        pieces = []
        while pending_docs and pending_docs[0][1] < chunk_start + len(ids):
            doc_id, start, length = pending_docs[0]
            pieces.append((doc_id, start - chunk_start, length))
            if start + length > chunk_start + len(ids):
                break
            pending_docs.popleft()
        chunk_start += len(ids)
        return ids, pieces

    for doc_ids, ids, offsets in encoded_batches:
        starts = offsets[:-1] + chunk_start + len(buffer)
        pending_docs.extend(zip(doc_ids, starts.tolist(), np.diff(offsets).tolist()))
        buffer = np.concatenate([buffer, ids])
        while len(buffer) >= chunk_size:
            yield pop_chunk()
    if len(buffer):
        yield pop_chunk()


def _build_chunk_batch(
    chunk_index: int, ids: np.ndarray, pieces: list[tuple], plane_bits: int
) -> pa.RecordBatch:
    planes = to_planes(ids, plane_bits)
    piece_type = pa.struct(
        [(name, pa.int64()) for name in ("id", "offset", "n_tokens")]
    )
    return pa.record_batch(
        {
            "chunk": [chunk_index],
            "n_ids": [len(ids)],
            "crc32": [zlib.crc32(ids)],
            "stored_bytes": [sum(map(len, planes))],
            "planes": [planes],
            "pieces": pa.array([pieces], pa.list_(piece_type)),
        }
    )


def _decode_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (chunk,) = batch.slice(row_index, 1).to_pylist()
            ids = from_planes(chunk["planes"], chunk["n_ids"])
            if zlib.crc32(ids) != chunk["crc32"]:
                raise ValueError(
                    f"Chunk {chunk['chunk']} of shard {chunk['shard']} is damaged."
                )
            yield chunk, ids


def _decode_pieces(
    batches: Iterable[pa.RecordBatch], spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Yield single-chunk documents or, if ``spanning``, the fragments of multi-chunk documents."""
    for chunk, ids in _decode_chunks(batches):
        doc_ids, offsets, lengths = zip(*(piece.values() for piece in chunk["pieces"]))
        bounds = np.maximum([*offsets, len(ids)], 0)
        pieces = {
            "id": pa.array(doc_ids, pa.int64()),
            "start": np.array(offsets) + chunk["start"],
            "n_tokens": lengths,
            "chunk_start": np.full(len(offsets), chunk["start"]),
            "token_ids": pack_arrow_bytes(ids, bounds),
        }
        yield pa.record_batch(pieces).filter((np.diff(bounds) < lengths) == spanning)
