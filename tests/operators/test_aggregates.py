import pytest
from pyspark.sql import functions as F

from tabwright.operators.aggregates import (
    approx_distinct_counts,
    latest_values,
    top_k,
    value_counts,
)
from tests.helpers import get_query_plan


def test_value_counts_skip_nulls_and_are_case_sensitive(spark):
    df = spark.createDataFrame([("a",), ("A",), ("a",), ("",), (None,)], "word string")
    assert value_counts(df, "word").collect() == [
        ("a", 2, 0.5),
        ("", 1, 0.25),
        ("A", 1, 0.25),
    ]
    assert value_counts(df.limit(0), "word").collect() == []


def test_latest_values_come_from_one_row_and_break_ties_nulls_last(spark):
    rows = [
        (1, "a", "a"),
        (2, None, "a"),
        (2, "c", None),
        (2, "c", "z"),
        (None, "a", "a"),
    ]
    df = spark.createDataFrame(rows, "time long, x string, y string")
    latest = df.agg(latest_values(F.col("time"), {"x": df.x, "y": df.y})).first()[0]
    assert (latest.x, latest.y) == ("c", "z")


def test_top_k_avoids_global_sort(spark):
    result = top_k(spark.range(1000), [F.desc("id")], 2)
    assert result.collect() == [(1, 999), (2, 998)]
    assert "TakeOrderedAndProject" in get_query_plan(result)


def test_approx_distinct_counts_are_accurate_and_ignore_order_and_duplicates(spark):
    df = spark.range(600_000).select(F.col("id").cast("string").alias("name"), "id")
    subsets = {"all": F.lit(True), "few": F.col("id") < 50, "none": F.lit(False)}
    estimates = approx_distinct_counts(df, "name", subsets).first()
    assert estimates == (pytest.approx(600_000, rel=0.015), 50, 0)
    assert (
        approx_distinct_counts(df.union(df).repartition(5), "name", subsets).first()
        == estimates
    )
