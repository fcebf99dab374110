import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabwright.operators import splits
from tabwright.operators.ordering import index_by_order, add_running_totals
from tests.helpers import assert_same_rows, get_query_plan, collect_sorted_rows


def sizes(df, column="split"):
    return dict(df.groupBy(column).count().collect())


def test_index_by_order_avoids_single_partition(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("value"))
    indexed_df, row_count = index_by_order(df, [F.desc("value")])
    assert row_count == 1000
    assert collect_sorted_rows(indexed_df) == [
        (value, 999 - value) for value in range(1000)
    ]
    assert "SinglePartition" not in get_query_plan(indexed_df)


@pytest.mark.parametrize("groups", [[], ["group"]])
def test_running_totals_match_window_function(spark, groups):
    group_col = F.when(F.col("id") % 2 == 0, 7).when(
        F.col("id") % 3 == 0, F.col("id") % 50
    )
    df = spark.range(3000).select(
        "id", group_col.alias("group"), (F.col("id") % 5).alias("x")
    )
    window = Window.partitionBy(*groups)
    running_sum = F.sum("x").over(window.orderBy(F.desc("id")))
    expected_df = df.withColumns(
        {"x_through": running_sum, "x_total": F.sum("x").over(window)}
    )
    totals_df = add_running_totals(df, [F.desc("id")], ["x"], groups)
    assert_same_rows(totals_df, expected_df)
    assert "SinglePartition" not in get_query_plan(totals_df)


@pytest.mark.parametrize(
    "size, expected",
    [
        (0, {}),
        (1, {"test": 1}),
        (19, {"train": 15, "validation": 2, "test": 2}),
        (5000, {"train": 4000, "validation": 500, "test": 500}),
    ],
)
def test_exact_split_methods_agree_and_produce_expected_sizes(spark, size, expected):
    split_args = (spark.range(size), ["id"], splits.TRAIN_VALIDATION_BOUNDARIES, "test")
    shuffled_df = splits.shuffle_and_split(*split_args)
    unshuffled_df = splits.assign_exact_splits(*split_args)
    assert sizes(unshuffled_df) == expected
    assert collect_sorted_rows(unshuffled_df) == collect_sorted_rows(
        shuffled_df.drop("position")
    )
    assert sorted(row.position for row in shuffled_df.collect()) == list(range(size))
    assert "Exchange" not in get_query_plan(unshuffled_df)


def test_exact_split_finds_boundary_in_buckets_too_large_to_sort(spark, monkeypatch):
    monkeypatch.setattr(splits, "_SORTABLE_DRAWS", 0)
    df = splits.assign_exact_splits(
        spark.range(9001), ["id"], {"a": splits.share(0.3, math.ceil)}, "b"
    )
    assert sizes(df) == {"a": 2701, "b": 6300}


def test_exact_split_can_assign_all_rows_to_one_split(spark):
    df = splits.assign_exact_splits(
        spark.range(1), ["id"], {"a": splits.share(0.3, math.ceil)}, "b"
    )
    assert sizes(df) == {"a": 1}


def test_split_fractions_avoid_floating_point_error():
    assert splits.share(0.07, math.ceil)(100) == 7
    assert splits.share(0.29)(100) == 29
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.share(80)


def test_splits_depend_on_seed_not_row_order_or_partitioning(spark):
    def split_with_seed(df, seed):
        return collect_sorted_rows(
            splits.shuffle_and_split(df, ["id"], {"a": splits.share(0.5)}, "b", seed)
        )

    df = spark.range(500)
    assert split_with_seed(df, 1) == split_with_seed(
        df.orderBy(F.desc("id")).repartition(3), 1
    )
    assert split_with_seed(df, 1) != split_with_seed(df, 2)


def test_random_split_sizes_approximate_requested_fractions(spark):
    df = splits.assign_random_splits(
        spark.range(20_000), ["id"], {"a": 0.5, "b": 0.2}, "c"
    )
    assert sizes(df) == pytest.approx({"a": 10_000, "b": 4000, "c": 6000}, rel=0.05)


def test_split_tail_flags_last_rows_in_sort_order(spark):
    df = splits.split_tail(spark.range(0, 33, 3).repartition(4), ["id"])
    assert collect_sorted_rows(df) == [
        (3 * position, position, position >= 8) for position in range(11)
    ]


def test_folds_are_balanced_and_stratified_by_label(spark):
    df = spark.range(1003).withColumn(
        "label", F.when(F.col("id") < 107, 1).otherwise(0)
    )
    rows = splits.assign_folds(df, ["id"], "label").collect()
    for labels in ({0}, {1}, {0, 1}):
        fold_sizes = Counter(row.fold for row in rows if row.label in labels)
        assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    assert sum(row.fold == row.id % 5 for row in rows) < 300


def test_each_epoch_is_an_independent_permutation(spark):
    batches = splits.shuffle_into_batches(
        spark.range(900), ["id"], 32, epochs=4
    ).toPandas()
    assert (batches.batch_id == batches.position // 32).all()
    positions = batches.pivot(
        index="id", columns="epoch", values="position"
    ).reset_index()
    assert all(sorted(positions[epoch]) == list(range(900)) for epoch in range(4))
    assert np.abs(positions.corr().to_numpy() - np.eye(5)).max() < 4 / math.sqrt(900)
