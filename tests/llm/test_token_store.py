import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from tabwright.llm import queries, token_store
from tabwright.llm.tokenizer import ID, TextEncoder, tokenizer_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    create_test_dataframe,
    make_edge_case_documents,
    load_reference_encoder,
    generate_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, tokenizer_path(queries.STORE_TOKENIZER))


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("count", [1, 7, 8, 1001])
def test_bit_planes_round_trip(plane_bits, count):
    ids = np.random.default_rng(count).integers(0, 2**32, count, dtype=np.uint32)
    planes = token_store.to_planes(ids, plane_bits)
    assert len(planes) == 32 // plane_bits
    assert np.array_equal(token_store.from_planes(planes, count), ids)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_unused_high_bits_add_negligible_storage(plane_bits):
    ids = np.random.default_rng(0).integers(0, 2**16, 50_000, dtype=np.uint32)
    assert sum(map(len, token_store.to_planes(ids, plane_bits))) < 2.02 * len(ids)


@pytest.mark.parametrize("chunk_ids, plane_bits", [(97, 8), (5000, 1)])
def test_edge_case_documents_round_trip_in_order(
    spark, encoder, tmp_path, chunk_ids, plane_bits
):
    rows = [
        (50 - n, generate_text(n, n)) for n in range(50)
    ] + make_edge_case_documents()
    documents = create_test_dataframe(
        spark, rows, clashing=["id", "start", "shard", "tie"]
    )
    store_path = str(tmp_path)
    token_store.write_tokens(
        documents, store_path, encoder, 2, chunk_ids=chunk_ids, plane_bits=plane_bits
    )
    stored_rows = token_store.read_tokens(spark, store_path).orderBy("start").collect()

    reference_encoder = load_reference_encoder(queries.STORE_TOKENIZER)
    expected = Counter(
        (doc_id, np.array([*reference_encoder(text), 2], ID).tobytes())
        for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, bytes(row.token_ids)) for row in stored_rows) == expected
    )
    doc_ids = [-1 if row.doc_id is None else row.doc_id for row in stored_rows]
    assert doc_ids == sorted(doc_ids)
    end_offsets = np.cumsum([row.n_tokens for row in stored_rows]).tolist()
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]

    token_bytes = b"".join(row.token_ids for row in stored_rows)
    range_rows = (
        token_store.read_token_range(spark, store_path, 150, 7001)
        .orderBy("start")
        .collect()
    )
    assert (
        b"".join(row.token_ids for row in range_rows) == token_bytes[4 * 150 : 4 * 7001]
    )
    index = token_store.read_index(spark, store_path).collect()
    partial_chunk_counts = Counter(row.shard for row in index if row.n_ids != chunk_ids)
    assert (
        max(partial_chunk_counts.values()) == 1
        and sum(row.n_ids for row in index) == end_offsets[-1]
    )


def test_empty_store_is_readable_and_not_overwritten(spark, encoder, tmp_path):
    token_store.write_tokens(
        create_test_dataframe(spark, []), str(tmp_path), encoder, 2
    )
    assert token_store.read_tokens(spark, str(tmp_path)).count() == 0
    assert token_store.read_token_range(spark, str(tmp_path), 0, 9).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        token_store.write_tokens(
            create_test_dataframe(spark, []), str(tmp_path), encoder, 2
        )


def test_read_fails_on_checksum_mismatch(spark, encoder, tmp_path):
    token_store.write_tokens(
        create_test_dataframe(spark, [(1, "some words")]),
        f"{tmp_path}/good",
        encoder,
        2,
    )
    # Simulate corruption by copying the store with an incorrect checksum.
    for name, overrides in (("index", {}), ("chunks", {"crc32": [0]})):
        table = pq.read_table(tmp_path / "good" / name)
        (tmp_path / "bad" / name).mkdir(parents=True)
        modified_table = pa.table({**table.to_pydict(), **overrides}, table.schema)
        pq.write_table(modified_table, tmp_path / "bad" / name / "part.parquet")
    with pytest.raises(PythonException, match="damaged"):
        token_store.read_tokens(spark, f"{tmp_path}/bad").collect()


def test_sample_corpus_matches_reference_tokenizer(spark, tiny_dir):
    reference_encoder = load_reference_encoder(queries.STORE_TOKENIZER)
    start = 0
    expected = []
    for doc_id, text in sorted(
        read_table_rows(tiny_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*reference_encoder(text), 2], ID)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.stored_tokens(spark, tiny_dir)) == expected
