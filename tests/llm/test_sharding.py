import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tabwright.llm import queries
from tabwright.llm.sharding import assign_shards
from tests.llm.corpora import create_test_dataframe

ROW_SCHEMA = "doc_id long, size long, group string"


def optimal_max_shard_size(sizes, num_shards):
    """Minimize the largest shard size over all contiguous partitions by dynamic programming."""
    best = prefix_sums = list(accumulate(sizes, initial=0))
    for _ in range(num_shards - 1):
        best = [
            min(
                max(best[split], total - prefix_sums[split]) for split in range(end + 1)
            )
            for end, total in enumerate(prefix_sums)
        ]
    return best[-1]


def check_shard_sizes(rows):
    """Assert that slots are contiguous and no group spans shards, then return the shard sizes."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row.group].add(row.shard)
        sizes[row.shard] += max(row.size or 0, 0)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return [sizes[shard] for shard in range(len(sizes))]


@pytest.mark.parametrize("seed, per_pass", [(0, 4096), (1, 16), (2, 16), (3, 4)])
def test_minimizes_max_shard_size(spark, seed, per_pass):
    rng = random.Random(seed)
    ids = sorted(rng.sample(range(-(10**6), 10**6), 250))
    rows = [
        (n, int(10 * rng.paretovariate(1.1)), f"g{rng.randrange(200)}") for n in ids
    ]
    group_sizes = Counter()
    for _, size, group in rows:
        group_sizes[group] += size
    result = assign_shards(
        create_test_dataframe(spark, rows, ROW_SCHEMA), 6, stretches_per_pass=per_pass
    ).collect()
    sizes = check_shard_sizes(result)
    assert len(sizes) == 6 and max(sizes) == optimal_max_shard_size(
        group_sizes.values(), 6
    )
    shard_by_group = {row.group: row.shard for row in result}
    assert [shard_by_group[group] for group in group_sizes] == sorted(
        shard_by_group.values()
    )


def test_skewed_group_leaves_other_shards_balanced(spark):
    rows = [(n, 10, "copies" if n % 3 == 0 else str(n)) for n in range(2100)]
    assert (
        check_shard_sizes(
            assign_shards(create_test_dataframe(spark, rows, ROW_SCHEMA), 8).collect()
        )
        == [7000] + [2000] * 7
    )


def test_no_shard_is_empty_when_another_can_be_split(spark):
    rows = [(n, 5, str(n)) for n in range(9)]
    sizes = check_shard_sizes(
        assign_shards(create_test_dataframe(spark, rows, ROW_SCHEMA), 8).collect()
    )
    assert sorted(sizes) == [5] * 7 + [10]


def test_assigns_shards_to_all_edge_case_rows(spark):
    rows = [
        (None, 3, "a"),
        (None, None, None),
        (2**63 - 1, 4, "b"),
        (7, -2, "c"),
        (5, 0, "e"),
    ]
    rows += [(1, 2, "d")] * 3
    df = create_test_dataframe(
        spark, rows, ROW_SCHEMA, ["shard", "slot", "place", "row", "rows", "_block"]
    )
    result = assign_shards(df, 8, stretches_per_pass=2)
    assert result.columns == [*df.drop("shard", "slot").columns, "shard", "slot"]
    assert Counter(row[:3] for row in result.collect()) == Counter(rows)
    assert check_shard_sizes(result.collect()) == [3, 6, 4]
    assert assign_shards(create_test_dataframe(spark, [], ROW_SCHEMA), 8).count() == 0


def test_sample_corpus_shards_are_balanced_by_bytes(spark, data_dir):
    result = queries.balanced_shards(spark, data_dir).withColumnRenamed(
        "text_crc32", "group"
    )
    sizes = check_shard_sizes(result.collect())
    assert len(sizes) == 8 and max(sizes) < 1.02 * sum(sizes) / 8
