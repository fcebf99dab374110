import math
from collections import Counter

import numpy as np
import pytest

from tabwright.llm import queries
from tabwright.llm.embedding_dedup import (
    CosineLSHConfig,
    count_collisions,
    find_similar_vectors,
)
from tests.llm.corpora import (
    create_test_dataframe,
    reference_connected_components,
    read_table_rows,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows):
    unit_vectors = {}
    for i, (_, vector, label) in enumerate(rows):
        if label is not None and vector and None not in vector:
            if 0 < (norm := math.hypot(*vector)) < math.inf:
                unit_vectors[i] = (label, len(vector)), np.array(vector) / norm
    edges = [
        (a, b)
        for a, (key_a, vector_a) in unit_vectors.items()
        for b, (key_b, vector_b) in unit_vectors.items()
        if a < b and key_a == key_b and vector_a @ vector_b >= 0.98
    ]
    roots = reference_connected_components(range(len(rows)), edges)
    degrees = Counter(np.ravel(edges).tolist())
    for i, (vec_id, _, _) in enumerate(rows):
        member_ids = {rows[j][0] for j, root in roots.items() if root == roots[i]}
        min_id = min(member_ids - {None}, default=None)
        yield vec_id, degrees[i], min_id, vec_id == min_id


@pytest.fixture(scope="module")
def planted():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(200, 16))
    # The noise puts many pairs just above and just below the similarity threshold.
    cluster_ids = np.concatenate([np.zeros(200, int), rng.integers(0, 200, 500)])
    vectors = (
        centroids[cluster_ids] + 0.14 * rng.normal(size=(700, 16))
    ) * rng.uniform(1, 9, (700, 1))
    rows = [(n, vector.tolist(), int(n % 9 == 0)) for n, vector in enumerate(vectors)]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 2.0],
    ]
    rows += [(1000 + n, vector, 0) for n, vector in enumerate(edge_cases * 2)]
    rows += [
        (2000, [1.0, 2.0], None),
        (None, [2e300, 4e300], 0),
        (None, [1.0], 5),
        *rows[:3],
    ]
    return rows


@pytest.mark.parametrize("size", [255, 256, 300])
def test_count_collisions_matches_brute_force(size):
    query_projections, target_projections = np.random.default_rng(1).normal(
        size=(2, size, 12)
    )
    expected = (np.abs(query_projections[:, None] - target_projections) <= 0.4).sum(
        axis=2
    )
    assert np.array_equal(
        count_collisions(query_projections, target_projections, 0.4), expected
    )


def test_collision_threshold_separates_similar_and_dissimilar_pairs():
    config = CosineLSHConfig()
    rng = np.random.default_rng(2)
    for cosine, expected_rate in ((0.98, 1.0), (0.3, 0.0)):
        diffs = rng.normal(
            scale=math.sqrt(2 - 2 * cosine), size=(50_000, config.projections)
        )
        is_candidate = (np.abs(diffs) <= config.reach).sum(
            axis=1
        ) >= config.collisions_needed
        assert is_candidate.mean() == pytest.approx(expected_rate, abs=1e-4)


def test_only_large_label_groups_use_lsh_buckets():
    assert CosineLSHConfig().layout(5000, 2048) == (0, 1)
    assert CosineLSHConfig().layout(600, 16)[0] > 0
    num_bits, num_tables = CosineLSHConfig().layout(10**9, 2048)
    assert 10**9 / 2**num_bits < 2048 and num_tables < 100


@pytest.mark.parametrize("block", [2048, 100, 16])
def test_find_similar_vectors_matches_brute_force(spark, planted, block):
    df = create_test_dataframe(
        spark, planted, VECTOR_SCHEMA, ["key", "node", "n_links", "vector"]
    )
    actual = find_similar_vectors(df, block_vectors=block).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_dedup(planted))


def test_empty_input_returns_no_rows(spark):
    assert (
        find_similar_vectors(create_test_dataframe(spark, [], VECTOR_SCHEMA)).count()
        == 0
    )


def test_sample_vectors_match_brute_force(spark, data_dir):
    rows = read_table_rows(data_dir, "embeddings", "vec_id", "embedding", "label")
    actual = queries.similar_vectors(spark, data_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_dedup(rows))
