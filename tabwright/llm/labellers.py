"""Weak supervision for text quality: heuristic labelling functions and a label model.

The labellers are noisy and overlap. Expectation-maximisation (Dawid and Skene 1979) uses their
agreement to estimate each one's vote distribution on good and bad texts, without manual labels.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.arrays import unique_per_row, row_sums, unpack_arrow_bytes
from tabwright.llm.words import WHITE_SPACE, hash_ngrams, split_words

BAD, ABSTAIN, GOOD = -1, 0, 1

_MIN_WORDS = 20
_INITIAL_ACCURACY = 0.95
_MAX_ITERATIONS = 500

# ASCII character classes; all non-ASCII bytes count as lower-case letters.
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LOWER = _UPPER.lower() + bytes(range(128, 256))
_DIGITS = b"0123456789"
_SYMBOLS = b"#$%&*+<=>@\\^_`{|}~"


class TextStats:
    """Character- and word-level features for the labellers, as arrays with one entry per text."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, WHITE_SPACE, fold_case=False)
        vocab_bytes, vocab_offsets = unpack_arrow_bytes(words.vocabulary)
        self.words = words.counts
        num_words = np.maximum(self.words, 1)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return row_sums(np.asarray(word_values)[words.codes], words.offsets)

        def count_chars(char_class: bytes) -> np.ndarray:
            return row_sums(
                np.array([byte in char_class for byte in range(256)])[vocab_bytes],
                vocab_offsets,
            )

        def compute_match_ratio(pattern: str) -> np.ndarray:
            return (
                sum_per_text(pc.match_substring_regex(words.vocabulary, pattern))
                / num_words
            )

        upper = count_chars(_UPPER)
        lower = count_chars(_LOWER)
        num_bytes = np.maximum(sum_per_text(np.diff(vocab_offsets)), 1)
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
        self.alphanumeric = (
            sum_per_text(upper + lower + count_chars(_DIGITS)) / num_bytes
        )
        self.lettered_words = sum_per_text(upper + lower > 0) / num_words
        self.capitals = sum_per_text(upper) / np.maximum(sum_per_text(upper + lower), 1)
        self.symbols = sum_per_text(count_chars(_SYMBOLS)) / num_bytes
        self.word_length = sum_per_text(word_lengths) / num_words
        self.short_words = sum_per_text((word_lengths <= 3) & (lower > 0)) / num_words
        self.plain_words = compute_match_ratio(
            r"\pN|^\pP?\pL[\p{Ll}\p{Lo}\pM'’-]*\pP?$"
        )
        self.sentence_ends = compute_match_ratio(r"[\pL\pN][.!?。]$")
        self.distinct_words = (
            np.diff(unique_per_row(words.codes, words.offsets)[2]) / num_words
        )
        self.echoes = row_sums(words.echoes(), words.offsets) / num_words
        trigram_hashes = hash_ngrams(words.codes.astype(np.uint64), 3) * (
            words.room() >= 3
        )
        self.distinct_phrases = (
            np.diff(unique_per_row(trigram_hashes, words.offsets)[2]) / num_words
        )
        self.long_enough = self.words >= _MIN_WORDS


Labeller = Callable[[TextStats], np.ndarray]


def vote(is_bad: np.ndarray, is_good: np.ndarray | bool = False) -> np.ndarray:
    return np.where(is_bad, BAD, np.where(is_good, GOOD, ABSTAIN))


LABELLERS: Mapping[str, Labeller] = {
    "alphanumeric": lambda stats: vote(
        stats.alphanumeric < 0.7, stats.alphanumeric > 0.85
    ),
    "lettered_words": lambda stats: vote(stats.lettered_words < 0.6),
    "symbols": lambda stats: vote(stats.symbols > 0.08),
    "shouting": lambda stats: vote((stats.words > 3) & (stats.capitals > 0.6)),
    "plain_words": lambda stats: vote(stats.plain_words < 0.6, stats.plain_words > 0.8),
    "stutter": lambda stats: vote((stats.words > 5) & (stats.echoes > 0.3)),
    "word_length": lambda stats: vote(
        stats.long_enough & ((stats.word_length < 3) | (stats.word_length > 12))
    ),
    "short_words": lambda stats: vote(stats.long_enough & (stats.short_words < 0.06)),
    "sentences": lambda stats: vote(
        stats.long_enough & (stats.sentence_ends < 0.01), stats.sentence_ends > 0.03
    ),
    "vocabulary": lambda stats: vote(
        stats.distinct_words < 0.1, stats.distinct_words > 0.3
    ),
    "phrases": lambda stats: vote(
        stats.long_enough & (stats.distinct_phrases < 0.4), stats.distinct_phrases > 0.8
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model.

    ``prior`` holds the class probabilities (bad, good). ``chances`` holds the conditional vote
    probabilities, indexed by class, labeller and vote.
    """

    prior: np.ndarray
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of votes."""
        likelihoods = self.chances[:, np.arange(votes.shape[1]), votes - BAD]
        log_bad, log_good = np.log(self.prior)[:, None] + np.log(likelihoods).sum(
            axis=2
        )
        return np.exp(log_good - np.logaddexp(log_bad, log_good))

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint_bad, joint_good = self.prior[:, None, None] * self.chances
        correct = joint_bad[:, 0] + joint_good[:, 2]
        incorrect = joint_bad[:, 2] + joint_good[:, 0]
        return correct / (correct + incorrect)


def cast_votes(texts: pa.Array, labellers: Mapping[str, Labeller]) -> np.ndarray:
    stats = TextStats(texts)
    return np.stack(
        [labeller(stats) for labeller in labellers.values()], axis=1
    ).astype(np.int8)


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by EM, given distinct vote patterns and the text count of each."""
    one_hot_votes = np.eye(3)[patterns - BAD]
    num_bad_votes = (patterns == BAD).sum(axis=1)
    p_good = np.select(
        [num_bad_votes == 0, num_bad_votes == 1],
        [_INITIAL_ACCURACY, 0.5],
        1 - _INITIAL_ACCURACY,
    )
    for _ in range(_MAX_ITERATIONS):
        expected_counts = np.stack([1 - p_good, p_good]) * counts
        vote_counts = np.einsum("cp,plv->clv", expected_counts, one_hot_votes) + 1
        class_counts = expected_counts.sum(axis=1) + 1
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if np.allclose(prev_p_good, p_good, atol=1e-9):
            break
    return model
