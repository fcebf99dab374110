"""Encode full texts to token ids using a ``tokenizers`` vocabulary file.

Most tokenization time is spent re-encoding repeated words. To avoid that, texts are pre-split at
points where the tokenizer would split anyway, and each worker caches the ids of distinct pieces.
"""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabwright.llm.arrays import (
    lengths_to_offsets,
    pack_arrow_bytes,
    concat_ranges,
    unpack_arrow_bytes,
)

ID = np.dtype("<u4")
MAX_TOKENIZER_BYTES = 64 * 2**20
MEMO_BYTES = 16 * 2**20
TEXT_BYTES_PER_CALL = 4 * 2**20

_PIECES_PER_CALL = 4096
_PROBE_TEXT = "It's  a naïve, étude.\n\n Déjà vu , été à 12 345.6\t ΟΔΟΣ 'll x..   漢字 a,b\n z.\nNew Word "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Tokenizes texts on executors. The tokenizer file is read once on the driver and broadcast.

    No special tokens are added, and special token strings in the input are encoded as plain text.
    Texts are not pre-split if the tokenizer does not itself split on word boundaries.
    """

    def __init__(self, spark: SparkSession, path: str):
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes.")
        definition = Path(path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text if given."""
        # Workers reuse broadcast values across tasks, so a cache stored in one is reused too.
        state = self._shared.value
        if "memo" not in state:
            state["memo"] = PieceCache(state["definition"])
        ids, offsets = state["memo"].encode(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class PieceCache:
    """Caches the token ids for up to ``MEMO_BYTES`` of text pieces.

    When full, it evicts the newer half, since the most frequent pieces tend to be seen first.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pieces = pa.array([], pa.string())
        self._ids = np.empty(0, ID)
        self._offsets = np.zeros(1, np.int64)

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = pa.array([_PROBE_TEXT])
        can_split, can_fold_case = (
            np.array_equal(
                self._by_pieces(probe, fold_case)[0], self._directly(probe)[0]
            )
            for fold_case in (False, True)
        )
        self.cuts_words = can_split and all(token.special for token in added_tokens)
        self.ignores_case_and_spaces = can_fold_case

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.cuts_words:
            return self._by_pieces(texts, self.ignores_case_and_spaces)
        return self._directly(texts)

    def _by_pieces(
        self, texts: pa.Array, fold_case: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack_arrow_bytes(texts)
        split_points = _find_split_points(data, text_offsets)
        pieces = pack_arrow_bytes(data, split_points, pa.string()).dictionary_encode()
        if fold_case:
            folded_pieces = _fold_ascii_case(pieces.dictionary).dictionary_encode()
            cache_indices = self._entries(folded_pieces.dictionary)[
                folded_pieces.indices.to_numpy()
            ]
        else:
            cache_indices = self._entries(pieces.dictionary)
        starts = self._offsets[cache_indices]
        codes = pieces.indices.to_numpy()
        lengths = (self._offsets[cache_indices + 1] - starts)[codes]
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(split_points, text_offsets)
        ]
        return self._ids[concat_ranges(starts[codes], lengths)], offsets

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, inserting cache misses. Pieces must be distinct."""
        if self._pieces.nbytes > MEMO_BYTES:
            half = len(self._pieces) // 2
            self._pieces, self._offsets = self._pieces[:half], self._offsets[: half + 1]
            self._ids = self._ids[: self._offsets[-1]]
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))

        new_pieces = pieces.take(misses)
        ids, offsets = self._directly(new_pieces)
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._offsets = np.concatenate([self._offsets, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _directly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays, lengths = [np.empty(0, ID)], []
        for start in range(0, len(texts), _PIECES_PER_CALL):
            batch = (
                texts[start : start + _PIECES_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            id_arrays.append(np.fromiter(chain.from_iterable(ids), ID))
            lengths.extend(map(len, ids))
        return np.concatenate(id_arrays), lengths_to_offsets(
            np.array(lengths, np.int64)
        )


def _fold_ascii_case(pieces: pa.Array) -> pa.Array:
    folded = pc.ascii_lower(pc.ascii_ltrim(pieces, " "))
    return pc.if_else(pc.string_is_ascii(pieces), folded, pieces)


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans, including all text boundaries.

    Splits fall before a space adjacent to a visible character, after a newline between two visible
    characters, and between an ASCII letter and a following comma, full stop or newline.
    """
    # Printable ASCII, plus the UTF-8 lead bytes of U+00C0 to U+07FF, a range with no whitespace.
    is_visible = ((data > 0x20) & (data < 0x7F)) | ((data >= 0xC3) & (data <= 0xDF))
    is_space = data == ord(" ")
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_delimiter = (data == ord(",")) | (data == ord(".")) | (data == ord("\n"))
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (is_space[1:] & is_visible[:-1]) | (
        is_delimiter[1:] & is_letter[:-1]
    )
    is_split[:-2] |= is_space[:-1] & is_visible[1:] & ~is_text_boundary[1:-1]
    is_split[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    return np.flatnonzero(is_split | is_text_boundary)
