import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from tabwright.llm import queries
from tabwright.llm.arrays import mix64
from tabwright.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    create_test_dataframe,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)

ITEM_SCHEMA = "item_id long, text string"
CONFLICTING_COLUMNS = ["digest", "n_hit", "id", "_slice", "window"]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(documents, items, window=13):
    """Yield each document's id, word count, matched word positions and matched item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in documents:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None})


def assert_matches_brute_force(spark, documents, items, window=13):
    results = find_contamination(
        create_test_dataframe(spark, documents, clashing=CONFLICTING_COLUMNS),
        create_test_dataframe(spark, items, ITEM_SCHEMA, CONFLICTING_COLUMNS),
        window,
    ).collect()
    actual = []
    for row in results:
        hit_positions = [
            pos for span in row.spans for pos in range(span.start, span.end)
        ]
        assert row.n_hit == len(hit_positions)
        assert row.contaminated == (0 < len(hit_positions) >= row.n_words / 20)
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))
        actual.append((row.doc_id, row.n_words, hit_positions, row.item_ids))
    assert sorted(actual, key=repr) == sorted(
        brute_force_contamination(documents, items, window), key=repr
    )
    return results


def test_winnowing_covers_every_window_at_expected_density():
    hashes = mix64(np.arange(20_000, dtype=np.uint64))
    positions, _ = winnow(hashes, np.arange(20_000, 0, -1), 13)
    assert np.diff(positions).max() <= 6
    assert len(positions) / 20_000 == pytest.approx(2 / 7, abs=0.02)


def test_detects_injected_passages_of_at_least_thirteen_words(spark):
    item_words = generate_text("item", 40).split()
    items = [
        (1, " ".join(item_words)),
        (2, "Short, ITEM é!"),
        (3, None),
        (4, "?!"),
        (None, "no id here"),
    ]
    items += [(10, " ".join(item_words[20:])), (10, " ".join(item_words[20:]))]
    documents = [
        (
            100 * size + offset,
            f"{generate_text(offset, offset)} {', '.join(item_words[offset : offset + size]).upper()}",
        )
        for size in (12, 13, 14, 30)
        for offset in range(10)
    ]
    documents += [
        (1, "a short item é"),
        (2, "short item"),
        (3, "No id here."),
        *make_edge_case_documents(),
    ]
    documents += [(4, f"{generate_text(4, 247)} {' '.join(item_words[:13])}")]
    documents += [(5, f"{' '.join(item_words[:13])} {generate_text(5, 248)}")]
    flagged_ids = {
        r.doc_id
        for r in assert_matches_brute_force(spark, documents, items)
        if r.contaminated
    }
    assert {1, 3, 4, 1300, 1309} <= flagged_ids and not {2, 5, 1200, 1209} & flagged_ids

    documents_df = create_test_dataframe(spark, documents, clashing=CONFLICTING_COLUMNS)
    clean_df = drop_contaminated(
        documents_df, create_test_dataframe(spark, items, ITEM_SCHEMA)
    )
    assert clean_df.columns == documents_df.columns
    assert collect_sorted_rows(clean_df) == [
        row for row in collect_sorted_rows(documents_df) if row[0] not in flagged_ids
    ]


@pytest.mark.parametrize("window, vocabulary", [(13, 2), (5, 4)])
def test_repetitive_texts_with_tied_hashes(spark, window, vocabulary, monkeypatch):
    monkeypatch.setattr("tabwright.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("tabwright.operators.joins.ROWS_PER_SLICE", 20)
    items = [
        (n, generate_text(-n, window - 4 + n, vocabulary)) for n in range(1, 12)
    ] + [(0, "w0 " * 30)]
    documents = [(n, generate_text(n, 3 * n, vocabulary)) for n in range(80)] + [
        (99, "w0 " * 200)
    ] * 50
    assert_matches_brute_force(spark, documents, items, window)


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [])
    assert_matches_brute_force(spark, [], [(1, "some words")])


def test_sample_corpus_matches_brute_force(spark, data_dir):
    documents = read_table_rows(data_dir, "documents", "doc_id", "text")
    items = read_table_rows(data_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, num_words, hit_positions, matched_ids in brute_force_contamination(
        documents, items
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                num_words,
                len(hit_positions),
                len(matched_ids),
                digest,
                0 < len(hit_positions) >= num_words / 20,
            )
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(queries.benchmark_overlap(spark, data_dir)) == sorted(
        expected
    )
