from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tabwright.llm.tokenizer import PieceCache, tokenizer_path
from tests.llm.corpora import load_reference_encoder, generate_text

EDGE_CASE_FRAGMENTS = [
    *"abZ é,.\n\t\r'1Σς漢😀́  　\x85\x1c",
    "  ",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
) | st.text(max_size=30)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return PieceCache(
        Path(tokenizer_path(request.param)).read_text()
    ), load_reference_encoder(request.param)


def encode_texts(cache, texts):
    ids, offsets = cache.encode(pa.array(["skipped", *texts])[1:])
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_piecewise_encoding_matches_reference_encoder(encoders, texts):
    cache, reference_encoder = encoders
    assert cache.cuts_words
    assert encode_texts(cache, texts) == [reference_encoder(text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr("tabwright.llm.tokenizer.MEMO_BYTES", 500)
    cache, reference_encoder = encoders
    for seed in range(5):
        assert encode_texts(cache, [generate_text(seed, 200)]) == [
            reference_encoder(generate_text(seed, 200))
        ]


def test_encodes_whole_texts_when_tokens_span_words():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b": 1}, unk_token="?"))
    cache = PieceCache(tokenizer.to_str())
    assert not cache.cuts_words
    assert encode_texts(cache, ["a b", "b"]) == [[1], [0]]


def test_trailing_spaces_are_not_split_by_next_text():
    tokenizer = Tokenizer(models.BPE({"a": 0, "Ġ": 1, "ĠĠ": 2}, [("Ġ", "Ġ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    cache = PieceCache(tokenizer.to_str())
    assert cache.cuts_words
    assert encode_texts(cache, ["a  ", "a"]) == [[0, 2], [0]]
