import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabwright.operators import drift
from tabwright.operators.drift import TrainingBins, TumblingWindows

HOURLY_WINDOWS = TumblingWindows("time")
FEATURE_SCHEMA = "word string, number double"


def instances(spark, rows_by_hour):
    rows = [
        (hour * 3600 + 3599, *row)
        for hour, rows in rows_by_hour.items()
        for row in rows
    ]
    df = spark.createDataFrame(rows, f"time long, {FEATURE_SCHEMA}")
    return df.withColumn("time", F.timestamp_seconds("time"))


def collect_by_hour_and_feature(df, column="distance"):
    return {
        (row.window_start.timestamp() / 3600, row.feature): row[column]
        for row in df.collect()
    }


def brute_force_drift(current_rows, baseline_rows, training_rows):
    numbers = sorted(number for _, number in training_rows)
    bin_edges = {numbers[math.ceil(len(numbers) * k / 10) - 1] for k in range(1, 10)}
    vocabulary = {None, *(word for word, _ in training_rows)}

    def compute_proportions(assign_bin):
        a = Counter(map(assign_bin, current_rows))
        b = Counter(map(assign_bin, baseline_rows))
        return [
            (a[key] / len(current_rows), b[key] / len(baseline_rows)) for key in a | b
        ]

    word_proportions = compute_proportions(
        lambda row: row[0] if row[0] in vocabulary else 0
    )
    number_proportions = compute_proportions(
        lambda row: None if row[1] is None else sum(edge < row[1] for edge in bin_edges)
    )
    return {
        "word": max(abs(p - q) for p, q in word_proportions),
        "number": sum(
            s * math.log2(2 * s / (p + q))
            for p, q in number_proportions
            for s in (p, q)
            if s
        )
        / 2,
    }


def test_distances_match_brute_force(spark):
    rng = random.Random(3)

    def sample_rows(size, words, numbers):
        return [(rng.choice(words), rng.choice(numbers)) for _ in range(size)]

    training_rows = sample_rows(
        60, [*"aaaabbccd", "other", None], [1.0, 1.0, 2.0, 3.0, 5.0, 8.0]
    )
    serving_by_hour = {
        h: sample_rows(1 + h, [*"abcdxy", None], [0.0, 1.0, 2.5, 9.0, None])
        for h in range(12)
    }
    del serving_by_hour[5]
    serving_by_hour[12] = training_rows
    bins = TrainingBins.fit(
        spark.createDataFrame(training_rows, FEATURE_SCHEMA), ["word", "number"]
    )
    counts = drift.bin_counts(instances(spark, serving_by_hour), HOURLY_WINDOWS, bins)
    skews = collect_by_hour_and_feature(drift.feature_skew(counts, bins))
    drifts = collect_by_hour_and_feature(
        drift.feature_drift(counts, bins, HOURLY_WINDOWS)
    )

    assert (
        set(skews)
        == set(drifts)
        == {(h, f) for h in serving_by_hour for f in ("word", "number")}
    )
    assert skews[12, "word"] == skews[12, "number"] == 0
    for hour, feature in skews:
        current_rows = serving_by_hour[hour]
        previous_rows = serving_by_hour.get(hour - 1)
        assert skews[hour, feature] == pytest.approx(
            brute_force_drift(current_rows, training_rows, training_rows)[feature]
        )
        expected = (
            pytest.approx(
                brute_force_drift(current_rows, previous_rows, training_rows)[feature]
            )
            if previous_rows
            else None
        )
        assert drifts[hour, feature] == expected


def test_skew_includes_training_bins_missing_from_window(spark):
    training_df = spark.createDataFrame(
        [(word, 1.0) for word in "aaaabbbbcd"], FEATURE_SCHEMA
    )
    bins = TrainingBins.fit(training_df, ["word", "number"])
    counts = drift.bin_counts(
        instances(spark, {0: [(w, None) for w in "acd"]}), HOURLY_WINDOWS, bins
    )
    assert collect_by_hour_and_feature(drift.feature_skew(counts, bins)) == {
        (0, "word"): 0.4,
        (0, "number"): 1,
    }


def test_skew_is_null_without_training_rows(spark):
    bins = TrainingBins.fit(
        spark.createDataFrame([], FEATURE_SCHEMA), ["word", "number"]
    )
    counts = drift.bin_counts(instances(spark, {0: [("a", 4.0)]}), HOURLY_WINDOWS, bins)
    assert collect_by_hour_and_feature(counts, "bin") == {
        (0, "word"): "other",
        (0, "number"): "0",
    }
    assert set(
        collect_by_hour_and_feature(drift.feature_skew(counts, bins)).values()
    ) == {None}


def test_attribution_skew_and_drift(spark):
    serving_df = instances(
        spark, {0: [("", 1.0), ("", -1.0)], 1: [("", 3.0)], 3: [("", 0.0)]}
    )
    attributions = {"number": F.col("number"), "word": F.signum("number")}
    sums = drift.sum_attributions(serving_df, HOURLY_WINDOWS, attributions, ["number"])
    skews = collect_by_hour_and_feature(drift.attribution_skew(sums, {"number": 0.25}))
    assert skews == {(0, "number"): 0.25, (1, "number"): 0.5, (3, "number"): None}
    drifts = collect_by_hour_and_feature(drift.attribution_drift(sums, HOURLY_WINDOWS))
    assert drifts == {(0, "number"): None, (1, "number"): 0.25, (3, "number"): None}
