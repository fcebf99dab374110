"""Detect benchmark contamination in training documents by winnowing (Schleimer et al. 2003).

In each sliding window of words, only the word n-gram with the smallest hash is kept as a
fingerprint, so two texts that share a window also share a fingerprint inside it. Documents and
benchmark items are joined on fingerprint, and each candidate is verified by extending it word by
word in both directions. There are therefore no false negatives and no false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.scalars import unique_column_name
from tabwright.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
)
from tabwright.llm.texts import column, digest, sanitize_text
from tabwright.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    hash_ngrams,
    split_words,
)
from tabwright.operators.joins import lookup_join, adaptive_join
from tabwright.runtime import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

_FINGERPRINTS_SCHEMA = """array<struct<fingerprint: long, window: long, position: long,
    before: array<string>, gram: array<string>, after: array<string>>>"""
_MAX_FILTER_CELLS = 2**22
_FILTER_BIT_SHIFTS = (0, 6, 12)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report the word overlap of each row of ``documents`` with ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A word
    matches if it is part of ``window`` consecutive words that also occur in a benchmark item, or
    part of a full occurrence of a shorter item. The result has the id, ``n_words``, the matched
    word count ``n_hit``, the sorted ``item_ids``, the matched ``spans`` as word positions from
    ``start`` to ``end`` (exclusive), and ``contaminated``, which is true if at least one word and
    at least ``threshold_percent`` percent of all words match.

    Null and empty texts have no words. Each row is evaluated on its full text regardless of its id,
    so duplicate rows are preserved. Items with a null id produce matches but are not listed, and
    duplicate item ids are listed once. Other columns are ignored. An empty benchmark matches
    nothing, and empty ``documents`` give an empty result.
    """
    fingerprinted, overlaps = _find_overlaps(
        documents, benchmark, window, column(id_column), text_column
    )
    return lookup_join(
        fingerprinted.drop("prints"), overlaps.drop("n_words"), ["digest"], "left"
    ).select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(_is_contaminated(threshold_percent), F.lit(False)).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    join_key = unique_column_name("digest", documents.columns)
    hit_column = unique_column_name("n_hit", documents.columns)
    _, overlaps = _find_overlaps(documents, benchmark, window, F.lit(0), text_column)
    flagged = (
        overlaps.filter(_is_contaminated(threshold_percent))
        .select("digest", "n_hit")
        .toDF(join_key, hit_column)
    )
    keyed = documents.withColumn(join_key, digest(sanitize_text(text_column)))
    return (
        lookup_join(keyed, flagged, [join_key], "left")
        .filter(F.isnull(hit_column))
        .drop(join_key, hit_column)
    )


def winnow(
    hashes: np.ndarray, remaining_words: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and fingerprints selected in all windows that fit ``remaining_words``.

    Ties go to the rightmost hash, so the selection depends only on the words in the window.
    """
    ngram_length = choose_ngram_length(window)
    ngram_hashes = hash_ngrams(hashes, ngram_length)
    n_windows = max(len(ngram_hashes) - window + 1, 0)
    min_hashes = ngram_hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, window - ngram_length + 1):
        candidates = ngram_hashes[offset : offset + n_windows]
        np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset), out=min_offsets
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    selected = (np.arange(n_windows) + min_offsets)[
        remaining_words[:n_windows] >= window
    ]
    positions = selected[np.diff(selected, prepend=-1) > 0]
    return positions, mix64(ngram_hashes[positions] + np.uint64(window))


def choose_ngram_length(window: int) -> int:
    """Choose an n-gram length that makes chance matches rare but lets winnowing discard most."""
    return min(window, (window + 3) // 2)


def _find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    row_id: Column,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted documents (without text) and the overlaps per distinct text."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    item_fingerprints = materialize(_fingerprint_benchmark(benchmark, window))
    text = sanitize_text(text_column)
    texts = documents.select(
        row_id.alias("id"), digest(text).alias("digest"), text.alias("text")
    )
    fingerprinted = materialize(_fingerprint_documents(texts, item_fingerprints))

    candidate_docs = (
        fingerprinted.filter(F.size("prints") > 0).drop("id").dropDuplicates(["digest"])
    )
    doc_fingerprints = candidate_docs.select("digest", "n_words", F.inline("prints"))
    candidates = adaptive_join(
        doc_fingerprints, item_fingerprints, ["fingerprint", "window"]
    )
    start = F.col("position") - _common_prefix_length(
        F.reverse("before"), F.reverse("item_before")
    )
    end = (
        F.col("position")
        + F.size("gram")
        + _common_prefix_length(F.col("after"), F.col("item_after"))
    )
    matches = candidates.filter(F.col("gram") == F.col("item_gram")).filter(
        end - start >= F.col("window")
    )
    overlaps = matches.groupBy("digest", "n_words").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.collect_set(F.struct(start.alias("start"), end.alias("end"))).alias("spans"),
    )
    return fingerprinted, _merge_spans(overlaps)


def _fingerprint_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            words = split_words(batch["text"], NOT_ALPHANUMERIC)
            hashes, remaining_words = words.hashes(), words.room()
            window_sizes = np.repeat(np.minimum(words.counts, window), words.counts)
            selected = [
                (size, *winnow(hashes, remaining_words * (window_sizes == size), size))
                for size in np.unique(window_sizes).tolist()
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "prints": _build_fingerprint_array(words, selected),
                }
            )

    texts = benchmark.select("item_id", sanitize_text("text").alias("text"))
    fingerprinted = texts.mapInArrow(
        fingerprint_batches,
        f"item_id {texts.dtypes[0][1]}, prints {_FINGERPRINTS_SCHEMA}",
    )
    renames = {name: f"item_{name}" for name in ("before", "gram", "after")}
    deduplicated = (
        fingerprinted.select("item_id", F.inline("prints")).drop("position").distinct()
    )
    return deduplicated.withColumnsRenamed(renames)


def _fingerprint_documents(texts: DataFrame, item_fingerprints: DataFrame) -> DataFrame:
    """Compute each text's word count and the fingerprints that pass the benchmark Bloom filter."""
    window_sizes = item_fingerprints.agg(F.collect_set("window")).first()[0]
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints)
    )

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            words = split_words(batch["text"], NOT_ALPHANUMERIC)
            hashes = words.hashes()
            remaining_words = words.room()
            selected = []
            for size in window_sizes:
                positions, fingerprints = winnow(hashes, remaining_words, size)
                mask = _bloom_might_contain(bloom_filter.value, fingerprints)
                selected.append((size, positions[mask], fingerprints[mask]))
            output = batch.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            yield output.append_column(
                "prints", _build_fingerprint_array(words, selected)
            )

    schema = f"id {texts.dtypes[0][1]}, digest binary, n_words long, prints {_FINGERPRINTS_SCHEMA}"
    return texts.mapInArrow(fingerprint_batches, schema)


def _build_fingerprint_array(
    words: TokenizedTexts, selected: Sequence[tuple[int, np.ndarray, np.ndarray]]
) -> pa.Array:
    """Build each text's fingerprint list, with the context words of every enclosing window."""
    parts = [
        np.stack(
            np.broadcast_arrays(
                positions, hashes.view(np.int64), window, choose_ngram_length(window)
            )
        )
        for window, positions, hashes in selected
    ]
    table = np.concatenate([np.empty((4, 0), np.int64), *parts], axis=1)
    positions, fingerprints, windows, ngram_lengths = table[:, np.argsort(table[0])]
    text_indices = np.searchsorted(words.offsets, positions, "right") - 1
    context_starts = np.maximum(
        positions + ngram_lengths - windows, words.offsets[text_indices]
    )
    context_ends = np.minimum(positions + windows, words.offsets[text_indices + 1])

    def slice_words(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        tokens = words.vocabulary.take(
            words.codes[concat_ranges(starts, ends - starts)]
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(ends - starts), tokens)

    fields = {
        "fingerprint": fingerprints,
        "window": windows,
        "position": positions - words.offsets[text_indices],
        "before": slice_words(context_starts, positions),
        "gram": slice_words(positions, positions + ngram_lengths),
        "after": slice_words(positions + ngram_lengths, context_ends),
    }
    structs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(np.searchsorted(positions, words.offsets), structs)


def _build_bloom_filter(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 32 MiB to prune fingerprints before materializing them."""
    cells = np.zeros(
        min(4 * item_fingerprints.count() + 1, _MAX_FILTER_CELLS), np.int64
    )
    cell_index = F.shiftrightunsigned("fingerprint", 32) % len(cells)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _FILTER_BIT_SHIFTS
    )
    cell_masks = (
        item_fingerprints.groupBy(cell_index)
        .agg(F.bit_or(F.expr(bitmask_sql)))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells.view(np.uint64)


def _bloom_might_contain(
    bloom_filter: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    cells = bloom_filter[(fingerprints >> 32) % len(bloom_filter)]
    all_bits_set = np.ones(len(cells), np.uint64)
    for shift in _FILTER_BIT_SHIFTS:
        all_bits_set &= cells >> ((fingerprints >> shift) & 63)
    return all_bits_set.astype(bool)


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two word arrays."""
    is_equal = F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _merge_spans(overlaps: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans`` and count the words they cover as ``n_hit``."""
    covered = F.flatten(
        F.transform("spans", lambda span: F.sequence(span.start, span.end - 1))
    )
    positions = F.col("hit")
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = F.zip_with(
        starts,
        inclusive_ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
    with_positions = overlaps.withColumn("hit", F.sort_array(F.array_distinct(covered)))
    return with_positions.withColumns(
        {"spans": spans, "n_hit": F.size(positions).cast("long")}
    ).drop("hit")


def _is_contaminated(threshold_percent: float) -> Column:
    return F.col("n_hit") * 100 >= F.col("n_words") * threshold_percent
