import random

import numpy as np
import pytest

from tabwright.llm.components import connected_components, find_local_roots
from tabwright.llm.grouped_links import find_spanning_links, find_spanning_roots
from tests.llm.corpora import create_test_dataframe, reference_connected_components

MEMBER_SCHEMA = (
    "group long, node long, weight long, payload binary, group_weight long, anchor long"
)


def classes(labels):
    return {
        frozenset(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    }


def test_find_local_roots_resolves_long_chains():
    nodes = np.random.default_rng(0).permutation(5000)
    assert not find_local_roots(5000, nodes[1:], nodes[:-1]).any()


@pytest.mark.parametrize("links_per_task", [100_000, 20])
def test_connected_components_on_path_star_and_random_graphs(
    spark, links_per_task, monkeypatch
):
    monkeypatch.setattr("tabwright.llm.components.LINKS_PER_TASK", links_per_task)
    randrange = random.Random(0).randrange
    edges = [(n, n + 1) for n in range(60)] + [(100, 100 + n) for n in range(1, 200)]
    edges += [(1000 + randrange(150), 2000 + randrange(150)) for _ in range(120)]
    actual = dict(
        connected_components(
            create_test_dataframe(spark, edges, "node long, other long")
        ).collect()
    )
    assert classes(actual) == classes(
        reference_connected_components(sum(edges, ()), edges)
    )


def test_duplicate_group_needs_one_comparison_per_member():
    comparison_counts = []
    roots = find_spanning_roots(
        1000,
        lambda index, candidates: comparison_counts.append(len(candidates))
        or candidates >= 0,
    )
    assert not roots.any() and comparison_counts == [999]


def test_tiled_comparison_matches_all_pairs_components(spark):
    randrange = random.Random(1).randrange
    values = [0] * 150 + [randrange(256) for _ in range(100)]
    rows = [(7, n, 1, bytes([value]), len(values), 0) for n, value in enumerate(values)]

    def make_matcher(payloads):
        numbers = np.array([payload[0] for payload in payloads])
        return lambda index, candidates: abs(numbers[candidates] - numbers[index]) <= 2

    edges = find_spanning_links(
        create_test_dataframe(spark, rows, MEMBER_SCHEMA), make_matcher, tile_weight=25
    ).collect()
    nodes = range(len(values))
    matching_pairs = [
        (a, b) for a in nodes for b in range(a) if abs(values[a] - values[b]) <= 2
    ]
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, matching_pairs)
    assert len(edges) < len(matching_pairs) / 5
