"""NumPy and Arrow helpers for ragged arrays in tasks, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2**21

# The increment, shifts and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's elements along the first axis. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    if len(nonempty_rows):
        sums[nonempty_rows] = np.add.reduceat(
            values, offsets[nonempty_rows], dtype=np.float64
        )
    return sums


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted unique values, their counts and the new row offsets."""
    sorted_values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_values[start:end].sort()
    is_run_start = np.ones(len(sorted_values) + 1, bool)
    is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        sorted_values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def unpack_arrow_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of an Arrow string or binary array, and its row offsets."""
    is_large = pa.types.is_large_string(array.type) or pa.types.is_large_binary(
        array.type
    )
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, array.offset + len(array) + 1
    )
    offsets = offsets[array.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_arrow_bytes(
    values: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow binary or string array from the raw bytes of ``values``, split at ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` bytes. An oversized row gets its own slice."""
    offsets = unpack_arrow_bytes(texts)[1]
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column_name: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of one column to bound per-batch memory usage."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[column_name], max_bytes):
            yield batch[row_slice]
