"""Language identification with error-correcting output codes (Dietterich and Bakiri 1995).

Each language is assigned a codeword. For each bit, a binary naive Bayes classifier over hashed byte
n-grams separates the languages with a 1 from those with a 0. The predicted language has the nearest
codeword under loss-weighted decoding (Escalera et al. 2010), which weights each bit by its measured
reliability for that language. Codewords differ in many bits, so a few bit errors are tolerated.
A text is flagged as ambiguous if the two nearest codewords are about equally close.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.arrays import (
    mix64,
    lengths_to_offsets,
    unique_per_row,
    row_sums,
    rebatch_by_bytes,
    unpack_arrow_bytes,
)
from tabwright.llm.scoring import with_text_columns
from tabwright.llm.texts import column, draw, sanitize_text
from tabwright.llm.words import NOT_LETTERS, split_words
from tabwright.runtime import collect_bounded, materialize

UNDETERMINED = "und"
SAMPLE_BYTES_PER_LANGUAGE = 8 * 2**20
MAX_LANGUAGES = 500
AMBIGUITY_MARGIN = 0.05

_NGRAM_SIZES = (2, 3, 4)
_NUM_HASH_BUCKETS = 2**16
_SMOOTHING = 0.01
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_RANDOM_CODE_TRIALS = 200


@dataclass(frozen=True)
class LanguageModel:
    """Per-language ``codewords`` (+1/-1) and bit ``reliability``, and per-bit n-gram ``weights``."""

    languages: Sequence[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def fit_language_model(
    documents: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_bytes: int = SAMPLE_BYTES_PER_LANGUAGE,
) -> LanguageModel:
    """Train on a sample of about ``sample_bytes`` of distinct, untruncated texts per language.

    Rows with a null label or no letters are ignored, and duplicate rows count once. If no rows
    remain, the model has no languages. More than ``MAX_LANGUAGES`` distinct labels raise an error.
    """
    label = column(label_column).cast("string")
    text = sanitize_text(text_column)
    labelled_df = documents.select(label.alias("label"), text.alias("text"))
    labelled_df = labelled_df.filter(
        F.isnotnull("label") & F.col("text").rlike(r"\p{L}")
    )
    sample_key = draw(F.col("text"))
    label_stats_df = labelled_df.groupBy("label").agg(
        F.sum(F.octet_length("text")), F.min(sample_key)
    )
    label_stats = sorted(collect_bounded(label_stats_df, MAX_LANGUAGES, "languages"))
    languages = [language for language, _, _ in label_stats]
    codewords = design_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, codewords, np.zeros((0, _NUM_HASH_BUCKETS)), codewords
        )

    sample_rates = F.lit(
        [
            max(sample_bytes / total_bytes, min_key)
            for _, total_bytes, min_key in label_stats
        ]
    )
    language_index = (F.array_position(F.lit(languages), F.col("label")) - 1).cast(
        "int"
    )
    sample_df = labelled_df.filter(sample_key <= sample_rates[language_index]).select(
        language_index.alias("language"), "text"
    )
    sample_df = materialize(sample_df.distinct())
    ngram_probs = _estimate_ngram_probabilities(sample_df, len(languages))
    odds = [
        ngram_probs[signs > 0].mean(axis=0) / ngram_probs[signs < 0].mean(axis=0)
        for signs in codewords.T
    ]
    weights = np.log(odds).astype(np.float32)
    return LanguageModel(
        languages,
        codewords,
        weights,
        _estimate_bit_reliability(sample_df, codewords, weights),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    ambiguity_margin: float = AMBIGUITY_MARGIN,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, based only on each row's full text.

    A text is ambiguous if the top two scores are within ``ambiguity_margin``; ties are broken by
    language name. Null texts and texts without letters get ``und``, score 0 and are ambiguous, as
    are all texts if the model has no languages. All rows are preserved, including duplicates.
    Existing columns with the three output names are overwritten, and all others are kept.
    """
    # Safe to broadcast: at most MAX_LANGUAGES codewords and a fixed number of weights per bit.
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        local_model = LanguageModel(**broadcast_model.value)
        scores = decode(
            _compute_margins(texts, local_model.weights),
            local_model.codewords,
            local_model.reliability,
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        # Prepend two zero-score placeholders for "no language" and "no runner-up".
        scores = np.pad(scores * has_letter[:, None], ((0, 0), (2, 0)))
        labels = np.array([UNDETERMINED, UNDETERMINED, *local_model.languages], object)
        second_score, best_score = np.sort(scores, axis=1)[:, -2:].T
        return {
            "lang_pred": labels[scores.argmax(axis=1)],
            "score": best_score,
            "ambiguous": best_score - second_score <= ambiguity_margin,
        }

    output_schema = "lang_pred string, score double, ambiguous boolean"
    return with_text_columns(documents, text_column, predict_batch, output_schema)


def design_codewords(num_languages: int) -> np.ndarray:
    """Return an exhaustive code for a few languages, otherwise the best-separated random code tried."""
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2.0 - 1
    num_bits = math.ceil(6 * math.log2(num_languages))
    balanced_code = np.tile(np.resize([1.0, -1.0], num_languages)[:, None], num_bits)
    rng = np.random.default_rng(0)
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def decode(
    margins: np.ndarray, codewords: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Convert each row of bit margins into language scores that sum to 1.

    The distance to a codeword is the logistic loss of its bits, weighted by their reliability.
    """
    distances = np.logaddexp(0, -margins) @ (reliability * (codewords > 0)).T
    distances += np.logaddexp(0, margins) @ (reliability * (codewords < 0)).T
    raw_scores = np.exp(
        distances.min(axis=1, keepdims=True, initial=np.inf) - distances
    )
    return raw_scores / raw_scores.sum(axis=1, keepdims=True)


class _NgramFeatures:
    """The distinct words of each text and the hashed byte n-grams of each space-padded word."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, NOT_LETTERS)
        self.words, _, self.text_offsets = unique_per_row(words.codes, words.offsets)
        padded_vocab = pc.binary_join_element_wise(
            " ", pc.utf8_lower(words.vocabulary), " ", ""
        )
        vocab_bytes, vocab_offsets = unpack_arrow_bytes(padded_vocab)
        remaining_bytes = np.repeat(
            vocab_offsets[1:], np.diff(vocab_offsets)
        ) - np.arange(len(vocab_bytes))
        packed_ngrams = vocab_bytes.astype(np.uint64)
        buckets = []
        for ngram_size in range(2, max(_NGRAM_SIZES) + 1):
            packed_ngrams <<= 8
            packed_ngrams[: 1 - ngram_size] |= vocab_bytes[ngram_size - 1 :]
            buckets.append(
                (mix64(packed_ngrams) & (_NUM_HASH_BUCKETS - 1)).astype(np.int32)
            )
        self.slots = np.stack(buckets, axis=1)[remaining_bytes[:, None] >= _NGRAM_SIZES]
        self.per_word = np.maximum(
            np.diff(vocab_offsets)[:, None] + 1 - _NGRAM_SIZES, 0
        ).sum(axis=1)

    def text_sums(self, word_values: np.ndarray) -> np.ndarray:
        return row_sums(word_values[self.words], self.text_offsets)


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return log odds per text and bit, divided by the square root of the overlapping n-gram count."""
    features = _NgramFeatures(texts)
    offsets = lengths_to_offsets(features.per_word)
    margins = np.empty((len(texts), len(weights)))
    for bit, bucket_weights in enumerate(weights):
        margins[:, bit] = features.text_sums(
            row_sums(bucket_weights[features.slots], offsets)
        )
    return (
        margins / np.sqrt(np.maximum(features.text_sums(features.per_word), 1))[:, None]
    )


def _estimate_ngram_probabilities(
    sample_df: DataFrame, num_languages: int
) -> np.ndarray:
    """Return the smoothed probability of each n-gram hash bucket in each language."""

    def count_ngrams(_: int, texts: pa.Array) -> np.ndarray:
        features = _NgramFeatures(texts)
        doc_freqs = np.bincount(features.words, minlength=len(features.per_word))
        return np.bincount(
            features.slots, np.repeat(doc_freqs, features.per_word), _NUM_HASH_BUCKETS
        )

    counts = _sum_by_language(
        sample_df, count_ngrams, (num_languages, _NUM_HASH_BUCKETS)
    )
    return counts / counts.sum(axis=1, keepdims=True) + _SMOOTHING / _NUM_HASH_BUCKETS


def _estimate_bit_reliability(
    sample_df: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each bit's accuracy for each language, normalised to a mean of 1 per language."""
    broadcast_weights = sample_df.sparkSession.sparkContext.broadcast(weights)

    def count_correct(language: int, texts: pa.Array) -> np.ndarray:
        return (
            _compute_margins(texts, broadcast_weights.value) * codewords[language] > 0
        ).sum(axis=0)

    correct_counts = 1 + _sum_by_language(sample_df, count_correct, codewords.shape)
    return correct_counts / correct_counts.mean(axis=1, keepdims=True)


def _sum_by_language(
    sample_df: DataFrame,
    count_fn: Callable[[int, pa.Array], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the ``count_fn(language, texts)`` vectors by language.

    Each task pre-aggregates its partition, so it shuffles only one vector per language.
    """

    def sum_vectors(
        vectors: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for language, vector in vectors:
            sums[language] = sums.get(language, 0) + vector.astype(np.uint32)
        for language, vector in sums.items():
            yield pa.record_batch({"language": [language], "sums": [vector.tobytes()]})

    def compute_vectors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in rebatch_by_bytes(batches, "text"):
            for language in batch["language"].unique().to_pylist():
                language_texts = batch["text"].filter(
                    pc.equal(batch["language"], language)
                )
                yield language, count_fn(language, language_texts)

    def deserialize_vectors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for language, sums in zip(batch["language"].to_pylist(), batch["sums"]):
                yield language, np.frombuffer(sums.as_buffer(), np.uint32)

    partial_sums_df = sample_df.mapInArrow(
        lambda batches: sum_vectors(compute_vectors(batches)),
        "language long, sums binary",
    )
    repartitioned_df = partial_sums_df.repartition("language")
    totals_df = repartitioned_df.mapInArrow(
        lambda batches: sum_vectors(deserialize_vectors(batches)),
        partial_sums_df.schema,
    )
    matrix = np.zeros(shape, np.float32)
    for language, vector in deserialize_vectors(totals_df.toArrow().to_batches()):
        matrix[language] = vector
    return matrix
