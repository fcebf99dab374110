import random
from collections import Counter

import numpy as np
import pytest

from tabwright.llm import queries, set_sketch
from tabwright.llm.arrays import mix64, lengths_to_offsets
from tabwright.llm.near_dedup import (
    JaccardLSHConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    create_test_dataframe,
    make_edge_case_documents,
    generate_text,
    reference_connected_components,
    read_table_rows,
)

CONFLICTING_COLUMNS = ["digest", "group", "id", "kept", "node"]


def build_sketches(*sets):
    elements = mix64(np.concatenate([np.asarray(values, np.uint64) for values in sets]))
    return set_sketch.sketch_sets(
        elements, lengths_to_offsets([len(values) for values in sets])
    )


def brute_force_dedup(rows, shingle_size, threshold_percent):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (a, b)
        for a, left in enumerate(shingle_sets)
        for b, right in enumerate(shingle_sets[:a])
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    roots = reference_connected_components(range(len(rows)), edges)
    for i, (doc_id, _) in enumerate(rows):
        component_ids = {rows[j][0] for j, root in roots.items() if root == roots[i]}
        min_id = min(component_ids - {None}, default=None)
        yield doc_id, len(shingle_sets[i]), min_id, doc_id == min_id


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def planted():
    base = generate_text("base", 200)
    passage = generate_text("passage", 80)
    texts = [mutate_text(base, n, n % 8) for n in range(120)]
    texts += [f"{passage} {generate_text(n, 4 + n % 20)}" for n in range(60)]
    chain_words = generate_text("chain", 600).split()
    texts += [" ".join(chain_words[n : n + 100]) for n in range(0, 200, 5)]
    texts += ["one", "ONE\n", "one two", "one  Two", "two one", "É b c", "é b c"]
    # These two texts share exactly 17 of 20 three-word shingles (Jaccard similarity 0.85).
    texts += [
        generate_text("edge", 22),
        " ".join(generate_text("edge", 22).split()[:19]),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


def test_merged_sketches_equal_sketch_of_union():
    subsets = [range(1), range(3, 90), range(50, 30_000), range(0)]
    union_sketch = build_sketches(sorted(set().union(*subsets)))[0]
    assert np.array_equal(
        set_sketch.merge_sketches(build_sketches(*subsets)), union_sketch
    )


@pytest.mark.parametrize(
    "size, other, shared", [(1000, 1000, 900), (20, 17, 17), (300, 900, 200)]
)
def test_likelihood_estimate_is_as_precise_as_counting_estimator(size, other, shared):
    true_jaccard = shared / (size + other - shared)
    errors = []
    for start in range(0, 2_000_000, 10_000):
        other_start = start + size - shared
        a, b = build_sketches(
            range(start, start + size), range(other_start, other_start + other)
        )
        errors.append(
            set_sketch.estimate_jaccard(a, size, b[None], np.array([other]))[0]
            - true_jaccard
        )
    counting_std_error = np.sqrt(
        true_jaccard * (1 - true_jaccard) / set_sketch.NUM_REGISTERS
    )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 1.15 * counting_std_error


@pytest.mark.parametrize(
    "words, percent, tile", [(3, 85, 1000), (3, 85, 16), (5, 80, 40)]
)
def test_duplicate_groups_match_brute_force(spark, planted, words, percent, tile):
    documents = create_test_dataframe(spark, planted, clashing=CONFLICTING_COLUMNS)
    result = find_near_duplicates(
        documents, JaccardLSHConfig(words, percent / 100), tile_documents=tile
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        brute_force_dedup(planted, words, percent)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, planted, monkeypatch):
    monkeypatch.setattr("tabwright.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("tabwright.operators.joins.ROWS_PER_SLICE", 10)
    documents = create_test_dataframe(spark, planted, clashing=CONFLICTING_COLUMNS)
    deduplicated = drop_near_duplicates(documents)
    expected = {
        row
        for row, reference_row in zip(planted, brute_force_dedup(planted, 5, 80))
        if reference_row[-1]
    }
    assert deduplicated.columns == documents.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_test_dataframe(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, data_dir):
    expected = Counter(
        brute_force_dedup(
            read_table_rows(data_dir, "documents", "doc_id", "text"), 3, 85
        )
    )
    assert (
        Counter(map(tuple, queries.duplicate_groups(spark, data_dir).collect()))
        == expected
    )
