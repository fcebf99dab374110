"""Pack examples into training sequences under multiple capacity limits.

Each sequence has limits on its tokens, segments and loss tokens, which makes this a vector bin
packing problem. The dot-product heuristic (Panigrahy et al. 2011) fills one sequence at a time,
always choosing the piece whose demand vector best aligns with the remaining capacity.
Each task tokenizes and packs its own partition in bounded pools, so tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.arrays import pack_arrow_bytes, rebatch_by_bytes
from tabwright.llm.texts import column, sanitize_text
from tabwright.llm.tokenizer import ID, TEXT_BYTES_PER_CALL, TextEncoder

POOL_PIECES = 8192

_SEGMENT_FIELDS = ("id", "start", "length", "loss_tokens", "example_tokens", "offset")
_SEQUENCE_SCHEMA = f"""sequence_id long, n_tokens long, n_loss_tokens long, token_ids binary,
    segments array<struct<{", ".join(f"{name}: long" for name in _SEGMENT_FIELDS)}>>"""
_SEQUENCE_BITS = 33
_OUTPUT_BATCH_TOKENS = 2**19


@dataclass(frozen=True)
class SequenceLimits:
    """The maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


class _Piece(NamedTuple):
    id: int | None
    start: int
    ids: np.ndarray
    loss_tokens: int
    example_tokens: int


def pack_examples(
    examples: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    pad_id: int = 0,
    pool_size: int = POOL_PIECES,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per sequence.

    An example consists of its optional prompt tokens, its text tokens and ``eos_id``. All but the
    prompt tokens count towards the loss.

    The output has ``sequence_id``, ``n_tokens``, ``n_loss_tokens``, ``token_ids`` and ``segments``.
    ``token_ids`` holds little-endian uint32 values, padded to the token limit. Each segment covers
    ``length`` tokens of example ``id`` beginning at ``start``. They are stored at ``offset`` in the
    sequence, and the last ``loss_tokens`` of them are targets.

    An example is split only if it cannot fit in an empty sequence, and every token belongs to exactly
    one segment. Null texts are treated as empty, null ids and duplicate rows are preserved, and other
    columns are ignored. Empty input gives empty output. Sequence ids are unique but not consecutive.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_BITS)
        pieces = _pieces(batches, encoder, eos_id, limits)
        while pool := list(islice(pieces, pool_size)):
            demands = np.array(
                [(len(piece.ids), 1, piece.loss_tokens) for piece in pool]
            )
            bins = pack_bins(demands, np.array(astuple(limits)))
            sequences = ([pool[index] for index in indices] for indices in bins)
            while batch_sequences := list(
                islice(sequences, _OUTPUT_BATCH_TOKENS // limits.tokens + 1)
            ):
                yield _build_sequence_batch(
                    batch_sequences, sequence_ids, limits.tokens, pad_id
                )
            pool.clear()

    texts_df = examples.select(
        column(id_column).cast("long").alias("id"),
        (sanitize_text(prompt_column) if prompt_column else F.lit("")).alias("prompt"),
        sanitize_text(text_column).alias("text"),
    )
    # Sort for a deterministic row order, so a retried task builds the same sequences.
    return texts_df.sortWithinPartitions(texts_df.columns).mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )


def build_packing_manifest(sequences: DataFrame) -> DataFrame:
    """Return one row per segment with its document id, position, token ids and their CRC32."""
    start_byte = F.col("offset") * ID.itemsize + 1
    num_bytes = F.col("length") * ID.itemsize
    segment_token_ids = F.col("token_ids").substr(
        start_byte.cast("int"), num_bytes.cast("int")
    )
    return sequences.select("sequence_id", "token_ids", F.inline("segments")).select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32(segment_token_ids).alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        segment_token_ids.alias("token_ids"),
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Greedily pack the rows of ``demands`` into bins and return the row indices for each bin.

    Every row must fit within ``capacity``. Dimensions are weighted by total demand, so the scarcest
    one dominates. Ties are broken by smaller demands, then by input order.
    """
    unique_demands, demand_indices = np.unique(demands, axis=0, return_inverse=True)
    pending_items = [[] for _ in unique_demands]
    for item, demand_index in reversed(list(enumerate(demand_indices.tolist()))):
        pending_items[demand_index].append(item)
    weighted_demands = unique_demands / capacity * demands.mean(axis=0) / capacity**2
    demands_by_dim = np.ascontiguousarray(unique_demands.T)
    available = np.ones(len(unique_demands), bool)

    bins = []
    while available.any():
        items = []
        remaining_capacity = capacity
        fits = available
        while fits.any():
            best = np.where(fits, weighted_demands @ remaining_capacity, -1).argmax()
            items.append(pending_items[best].pop())
            available[best] = bool(pending_items[best])
            remaining_capacity = remaining_capacity - unique_demands[best]
            fits = available & (demands_by_dim <= remaining_capacity[:, None]).all(
                axis=0
            )
        bins.append(items)
    return bins


def _pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    limits: SequenceLimits,
) -> Iterator[_Piece]:
    """Tokenize each example and split it into the longest pieces that fit an empty sequence."""
    for column_name in ("prompt", "text"):
        batches = rebatch_by_bytes(batches, column_name, TEXT_BYTES_PER_CALL)
    for batch in batches:
        prompts, prompt_offsets = encoder.encode(batch["prompt"])
        targets, target_offsets = encoder.encode(batch["text"], eos_id)
        for row, example_id in enumerate(batch["id"].to_pylist()):
            prompt = prompts[prompt_offsets[row] : prompt_offsets[row + 1]]
            token_ids = np.concatenate(
                [prompt, targets[target_offsets[row] : target_offsets[row + 1]]]
            )
            start = 0
            while start < len(token_ids):
                target_start = max(start, len(prompt))
                end = min(
                    len(token_ids),
                    start + limits.tokens,
                    target_start + limits.loss_tokens,
                )
                loss_tokens = max(end - target_start, 0)
                yield _Piece(
                    example_id, start, token_ids[start:end], loss_tokens, len(token_ids)
                )
                start = end


def _build_sequence_batch(
    sequences: list[list[_Piece]],
    sequence_ids: Iterator[int],
    sequence_length: int,
    pad_id: int,
) -> pa.RecordBatch:
    padded = np.full((len(sequences), sequence_length), pad_id, ID)
    segments_per_sequence = []
    for row, pieces in zip(padded, sequences):
        segments, offset = [], 0
        for example_id, start, token_ids, loss_tokens, example_tokens in pieces:
            row[offset : offset + len(token_ids)] = token_ids
            segments.append(
                (example_id, start, len(token_ids), loss_tokens, example_tokens, offset)
            )
            offset += len(token_ids)
        segments_per_sequence.append(segments)
    segment_type = pa.struct([(name, pa.int64()) for name in _SEGMENT_FIELDS])
    return pa.record_batch(
        {
            "sequence_id": list(islice(sequence_ids, len(sequences))),
            "n_tokens": [
                sum(len(piece.ids) for piece in pieces) for pieces in sequences
            ],
            "n_loss_tokens": [
                sum(piece.loss_tokens for piece in pieces) for pieces in sequences
            ],
            "token_ids": pack_arrow_bytes(
                padded.ravel(), np.arange(len(padded) + 1) * sequence_length
            ),
            "segments": pa.array(segments_per_sequence, pa.list_(segment_type)),
        }
    )
