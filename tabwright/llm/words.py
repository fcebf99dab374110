"""Vectorised word tokenization of text batches, dictionary-encoded with a per-batch vocabulary."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tabwright.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    pack_arrow_bytes,
    unique_per_row,
    unpack_arrow_bytes,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` consists of the ``vocabulary`` entries ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]

    def echoes(self) -> np.ndarray:
        """Return a mask of the tokens that equal the next token in the same text."""
        return (self.codes == np.roll(self.codes, -1)) & (self.room() > 1)

    def room(self) -> np.ndarray:
        """For each token, return the number of tokens remaining in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.codes))


def split_words(
    texts: pa.Array, separators: bytes, fold_case: bool = True
) -> TokenizedTexts:
    """Tokenize texts on the ASCII characters in ``separators``. Case folding affects only A-Z."""
    data, text_offsets = unpack_arrow_bytes(texts)
    raw = data.tobytes()
    in_token = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    is_continuation = np.zeros(len(raw) + 1, bool)
    is_continuation[1:-1] = in_token[1:] & in_token[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_token & ~is_continuation[:-1])
    ends = np.flatnonzero(in_token & ~is_continuation[1:]) + 1
    token_bytes = np.frombuffer(
        raw.translate(_LOWERCASE_TABLE if fold_case else None, separators), np.uint8
    )
    tokens = pack_arrow_bytes(
        token_bytes, lengths_to_offsets(ends - starts), pa.string()
    ).dictionary_encode()
    return TokenizedTexts(
        tokens.dictionary,
        tokens.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_ngrams(token_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each token position, ignoring text boundaries."""
    ngram_hashes = token_hashes.copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes[:-shift] += token_hashes[shift:]
    return mix64(ngram_hashes)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct word shingle hashes of each text, and their offsets.

    A text with fewer than ``shingle_size`` words has one shingle. A text with no words has none.
    """
    tokens = split_words(texts, WHITE_SPACE)
    token_hashes = tokens.hashes()
    shingles = hash_ngrams(token_hashes, shingle_size)
    is_valid = tokens.room() >= shingle_size
    for num_tokens in range(1, shingle_size):
        starts = tokens.offsets[:-1][tokens.counts == num_tokens]
        short_text_hashes = token_hashes[
            starts[:, None] + np.arange(num_tokens)
        ].ravel()
        shingles[starts] = hash_ngrams(short_text_hashes, num_tokens)[::num_tokens]
        is_valid[starts] = True
    shingle_counts = np.maximum(tokens.counts - shingle_size + 1, tokens.counts > 0)
    distinct, _, offsets = unique_per_row(
        shingles[is_valid], lengths_to_offsets(shingle_counts)
    )
    return distinct, offsets
