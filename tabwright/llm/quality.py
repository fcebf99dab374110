"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labellers vote on every document, and a label model is fitted to all those votes. Its
posteriors are the soft labels for a logistic regression over hashed features: words, word shapes,
shape bigrams and repeated phrases. This smooths the rules' hard thresholds into a single score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm import arrays
from tabwright.llm.labellers import (
    LABELLERS,
    Labeller,
    LabelModel,
    cast_votes,
    fit_label_model,
)
from tabwright.llm.scoring import with_text_columns
from tabwright.llm.texts import draw, sanitize_text
from tabwright.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    hash_ngrams,
    hash_strings,
    split_words,
)
from tabwright.runtime import collect_bounded

SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 32 * 2**20
MAX_VOTE_PATTERNS = 200_000

_NUM_HASH_BUCKETS = 2**16
_PHRASE_WORDS = 3
# Word shapes separate junk from prose in any language; words only refine that and are down-weighted.
_FEATURE_SCALES = {"word": 0.1, "shape": 1.0, "shape_pair": 1.0, "repetition": 1.0}
# Pseudocount added to the word count, so that very short texts score close to the prior.
_PRIOR_WORDS = 5
_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 2.0
_MOMENTUM = 0.9
_CHAR_SHAPE_TABLE = bytes(
    ord("A" if c.isupper() else "a" if c.islower() else "0" if c.isdigit() else c)
    for c in [*map(chr, range(128)), *"a" * 128]
)


@dataclass(frozen=True)
class QualityModel:
    """The scorer's ``weights`` and ``bias``, and the estimated accuracy of each labeller."""

    weights: np.ndarray
    bias: float
    accuracies: Mapping[str, float]


def fit_quality_model(
    documents: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on a deduplicated sample of full texts.

    The sample is limited to about ``sample_rows`` rows or ``sample_bytes``, whichever is smaller.
    Null and blank texts are ignored. Duplicate rows each count towards the label model. With no
    training text, the scorer predicts 0.5.
    """
    texts = documents.select(sanitize_text(text_column).alias("text"))
    texts = texts.filter(F.col("text").rlike(r"\S"))
    patterns, counts, total_bytes = _count_vote_patterns(texts, labellers)
    label_model = fit_label_model(patterns, counts)
    fraction = min(
        sample_rows / max(counts.sum(), 1), sample_bytes / max(total_bytes, 1)
    )
    sample_df = texts.filter(draw(F.col("text")) < float(fraction)).distinct()
    weights, bias = _fit_scorer(_training_rows(sample_df, labellers, label_model))
    return QualityModel(
        weights, bias, dict(zip(labellers, label_model.accuracies.tolist()))
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``quality`` score in [0, 1] and a ``kept`` flag for scores of at least ``threshold``.

    Texts are scored in full, and null or blank texts score 0. No rows are filtered or deduplicated.
    Existing ``quality`` and ``kept`` columns are overwritten; all other columns are preserved.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        words = split_words(texts, WHITE_SPACE, fold_case=False)
        terms = sum(
            model.weights[buckets] * scale
            for buckets, scale in _extract_features(words)
        )
        logits = (
            arrays.row_sums(terms, words.offsets) / (words.counts + _PRIOR_WORDS)
            + model.bias
        )
        quality = _sigmoid(logits) * (words.counts > 0)
        return {"quality": quality, "kept": quality >= threshold}

    return with_text_columns(
        documents, text_column, score_batch, "quality double, kept boolean"
    )


def _count_vote_patterns(
    texts: DataFrame, labellers: Mapping[str, Labeller]
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the distinct vote patterns, the text count per pattern, and the total text bytes."""

    def apply_labellers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, "text"):
            votes = cast_votes(batch["text"], labellers)
            packed = arrays.pack_arrow_bytes(
                votes.ravel(), np.arange(len(votes) + 1) * len(labellers)
            )
            yield pa.record_batch(
                {"votes": packed, "size": pc.binary_length(batch["text"])}
            )

    votes_df = texts.mapInArrow(apply_labellers, "votes binary, size int")
    totals_df = votes_df.groupBy("votes").agg(
        F.count("*").alias("texts"), F.sum("size").alias("size")
    )
    rows = sorted(collect_bounded(totals_df, MAX_VOTE_PATTERNS, "patterns of votes"))
    patterns = np.frombuffer(b"".join(row.votes for row in rows), np.int8)
    counts = np.array([row.texts for row in rows])
    return patterns.reshape(-1, len(labellers)), counts, sum(row.size for row in rows)


def _extract_features(words: TokenizedTexts) -> list[tuple[np.ndarray, float]]:
    """Return the per-word hash buckets and the scale factor for each feature type."""
    shapes = _shape_hashes(words.vocabulary)[words.codes]
    next_shapes = np.roll(shapes, -1) * (words.room() > 1)
    hashes = {
        "word": words.hashes(),
        "shape": arrays.mix64(shapes),
        "shape_pair": arrays.mix64(shapes * arrays.GOLDEN_GAMMA + next_shapes),
        "repetition": words.echoes() + 2 * _in_repeated_phrase(words),
    }
    return [
        (hashes[name].astype(np.uint16), scale)
        for name, scale in _FEATURE_SCALES.items()
    ]


def _shape_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape (its character class runs): "Hello," and "World," are both "Aa,"."""
    data, offsets = arrays.unpack_arrow_bytes(vocabulary)
    char_classes = np.frombuffer(data.tobytes().translate(_CHAR_SHAPE_TABLE), np.uint8)
    is_run_start = (char_classes != np.roll(char_classes, 1)) | ~np.isin(
        char_classes, list(b"Aa0")
    )
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    shapes = arrays.pack_arrow_bytes(
        char_classes[run_starts], np.searchsorted(run_starts, offsets)
    ).dictionary_encode()
    return hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]


def _in_repeated_phrase(words: TokenizedTexts) -> np.ndarray:
    """Flag each word that starts an n-gram occurring at least three times in the same text."""
    ngram_hashes = hash_ngrams(words.codes.astype(np.uint64), _PHRASE_WORDS)
    ngram_hashes += arrays.offsets_to_row_indices(words.offsets).astype(np.uint64)
    is_complete = words.room() >= _PHRASE_WORDS
    codes = pa.array(ngram_hashes * is_complete).dictionary_encode().indices.to_numpy()
    return is_complete & (np.bincount(codes)[codes] > 2)


def _training_rows(
    sample_df: DataFrame, labellers: Mapping[str, Labeller], label_model: LabelModel
) -> pa.Table:
    """Collect the sample as soft labels and sparse features, with ``ticket`` as the sort key."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_bytes(batches, "text"):
            words = split_words(batch["text"], WHITE_SPACE, fold_case=False)
            buckets, scales = zip(*_extract_features(words))
            flat_indices = arrays.offsets_to_row_indices(
                words.offsets
            ) * _NUM_HASH_BUCKETS + np.stack(buckets)
            flat_indices, inverse = np.unique(flat_indices.ravel(), return_inverse=True)
            row_indices, buckets = np.divmod(flat_indices, _NUM_HASH_BUCKETS)
            values = np.bincount(inverse, np.repeat(scales, len(words.codes)))
            values /= words.counts[row_indices] + _PRIOR_WORDS
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "ticket": batch["ticket"],
                    "label": label_model.posterior(
                        cast_votes(batch["text"], labellers)
                    ),
                    "slots": arrays.pack_arrow_bytes(
                        buckets.astype(np.uint16), offsets
                    ),
                    "values": arrays.pack_arrow_bytes(
                        values.astype(np.float32), offsets
                    ),
                }
            )

    keyed_df = sample_df.withColumn("ticket", draw(F.col("text")))
    schema = "ticket double, label double, slots binary, values binary"
    return keyed_df.mapInArrow(featurize, schema).toArrow()


def _fit_scorer(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Minimise cross-entropy against the soft labels using mini-batch SGD with momentum."""
    weights = np.zeros(_NUM_HASH_BUCKETS + 1)
    velocity = np.zeros(_NUM_HASH_BUCKETS + 1)
    buckets, byte_offsets = arrays.unpack_arrow_bytes(
        examples["slots"].combine_chunks()
    )
    buckets = buckets.view(np.uint16)
    offsets = byte_offsets // 2
    values = arrays.unpack_arrow_bytes(examples["values"].combine_chunks())[0].view(
        np.float32
    )
    labels = examples["label"].to_numpy()
    order = np.argsort(examples["ticket"].to_numpy())
    for step in range(_STEPS if len(examples) else 0):
        batch = order.take(
            np.arange(_BATCH_ROWS) + step * _BATCH_ROWS % len(order), mode="wrap"
        )
        lengths = offsets[batch + 1] - offsets[batch]
        indices = arrays.concat_ranges(offsets[batch], lengths)
        batch_buckets = buckets[indices]
        batch_values = values[indices]
        logits = (
            arrays.row_sums(
                weights[batch_buckets] * batch_values,
                arrays.lengths_to_offsets(lengths),
            )
            + weights[-1]
        )
        errors = (_sigmoid(logits) - labels[batch]) / _BATCH_ROWS
        velocity *= _MOMENTUM
        velocity[:-1] += np.bincount(
            batch_buckets, batch_values * np.repeat(errors, lengths), _NUM_HASH_BUCKETS
        )
        velocity[-1] += errors.sum()
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * velocity
    return weights[:-1].astype(np.float32), float(weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
