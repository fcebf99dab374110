import pytest
from pyspark.sql import functions as F

from tabwright.operators.joins import lookup_join, salted_join
from tests.helpers import assert_same_rows, get_query_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows are identical and some keys are null or unmatched."""
    join_key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 7 != 0, F.col("id") % 120
    )
    return spark.range(0, 6000, numPartitions=24).select(
        join_key.alias("key"), F.lit(1).alias("amount")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(100).select(F.col("id").alias("key"), F.hex("id").alias("name"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    salted = salted_join(facts, lookup, ["key"], how, rows_per_slice=100)
    assert "_slice" in get_query_plan(salted)
    assert_same_rows(salted, facts.join(lookup, "key", how))


def test_salted_join_spreads_identical_rows_across_partitions(facts, lookup):
    joined = salted_join(facts, lookup, ["key"], rows_per_slice=100, hint="merge")
    key_partitions = (
        joined.select("key", F.spark_partition_id().alias("task")).distinct().collect()
    )
    assert len({row.task for row in key_partitions if row.key == 0}) >= 3


def test_salted_join_skips_salting_without_hot_keys(facts, lookup):
    assert "_slice" not in get_query_plan(salted_join(facts, lookup, ["key"]))


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(facts, lookup):
    with pytest.raises(ValueError, match="inner"):
        salted_join(facts, lookup, ["key"], "full")


@pytest.mark.parametrize(
    "limit, strategy",
    [(10_000, "BroadcastHashJoin"), (2_000, "ShuffledHashJoin"), (10, "SortMergeJoin")],
)
def test_lookup_join_broadcasts_only_small_tables(
    facts, lookup, limit, strategy, monkeypatch
):
    monkeypatch.setattr("tabwright.operators.joins.BROADCAST_BYTES", limit)
    joined = lookup_join(facts, lookup, ["key"], "left")
    assert strategy in get_query_plan(joined)
    assert_same_rows(joined, facts.join(lookup, "key", "left"))
