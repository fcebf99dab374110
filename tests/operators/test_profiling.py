"""Test the profiling operators against NumPy and pandas, with nulls, ties and large offsets."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabwright.operators import distributions, profile, quantiles
from tabwright.operators.correlation import correlation_matrix
from tests.helpers import collect_sorted_rows

SIZE = 400


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(5)
    skewed = rng.exponential(size=SIZE)
    null_mask = rng.random(SIZE) < 0.3
    return pd.DataFrame(
        {
            "skewed": skewed,
            "offset": np.where(
                null_mask, np.nan, 1e9 + 50 * skewed + 20 * rng.normal(size=SIZE)
            ),
            "tied": np.where(rng.random(SIZE) < 0.6, 3.0, rng.integers(0, 9, SIZE)),
            "flat_beside_offset": np.where(null_mask, skewed, 0.1),
            "flat": 0.1,
            "single": np.where(np.arange(SIZE) == 3, 4.0, np.nan),
            "blank": np.nan,
        }
    )


@pytest.fixture(scope="module")
def df(spark, frame):
    return spark.createDataFrame(
        frame, ", ".join(f"{c} double" for c in frame)
    ).repartition(5)


def test_describe_matches_pandas(df, frame):
    summary = (
        profile.describe(df, df.columns)
        .toPandas()
        .set_index("column_name")
        .loc[df.columns]
    )
    expected = frame.describe().T.assign(skew=frame.skew())
    np.testing.assert_allclose(
        summary.drop(columns="null_count"), expected, rtol=1e-6, atol=1e-12
    )
    assert (summary.null_count + summary.value_count == SIZE).all()


def test_summaries_return_one_row_per_column_for_empty_input(df):
    assert collect_sorted_rows(profile.describe(df.limit(0), ["tied"])) == [
        ("tied", 0, 0, *[None] * 8)
    ]
    assert collect_sorted_rows(profile.describe_approx(df.limit(0), ["tied"])) == [
        ("tied", 0, *[None] * 7)
    ]
    assert collect_sorted_rows(correlation_matrix(df.limit(0), ["tied"])) == [
        ("tied", "tied", 0, None)
    ]
    assert collect_sorted_rows(
        profile.count_missing_values(df.select("tied").limit(0))
    ) == [("tied", "double", 0, 0)]


@pytest.mark.parametrize(
    "operator",
    [
        distributions.histograms,
        distributions.pair_counts,
        distributions.densities,
        profile.box_stats,
    ],
)
def test_distributions_return_no_rows_for_empty_input(df, operator):
    assert operator(df.limit(0), ["tied", "skewed"]).collect() == []


def test_approx_quartiles_are_within_rank_error_tolerance(spark):
    row_count = 500_000
    row = profile.describe_approx(spark.range(row_count), ["id"]).first()
    assert (row.value_count, row.min_value, row.max_value) == (
        row_count,
        0,
        row_count - 1,
    )
    assert [row.q25, row.q50, row.q75] == pytest.approx(
        [125_000, 250_000, 375_000], abs=row_count / 1000
    )


def test_missing_counts_include_nan_but_not_infinity_or_empty_string(spark):
    rows = [(math.nan, ""), (math.inf, "NaN"), (None, None)]
    counts_df = profile.count_missing_values(
        spark.createDataFrame(rows, "x double, word string")
    )
    assert collect_sorted_rows(counts_df) == [
        ("word", "string", 1, 2),
        ("x", "double", 2, 1),
    ]


def test_correlations_use_pairwise_complete_rows(df, frame):
    pairs = (
        correlation_matrix(df, df.columns)
        .toPandas()
        .set_index(["column_a", "column_b"])
    )
    for (a, b), row in pairs.iterrows():
        complete_rows = frame[frame[a].notna() & frame[b].notna()]
        has_variance = min(complete_rows[a].nunique(), complete_rows[b].nunique()) > 1
        expected = (
            np.corrcoef(complete_rows[a], complete_rows[b])[0, 1]
            if has_variance
            else math.nan
        )
        assert row.pair_count == len(complete_rows)
        assert row.correlation == pytest.approx(expected, abs=1e-7, nan_ok=True), (a, b)


def test_box_plot_whiskers_end_at_extreme_values_within_iqr_fences(spark):
    df = spark.createDataFrame(
        [(x,) for x in (-9, -1, 2, 2, 3, 4, 4, 7, 8, None)], "x int"
    )
    assert collect_sorted_rows(profile.box_stats(df, ["x"])) == [
        ("x", 2, 3, 4, -1, 7, 2)
    ]


def test_histograms_match_numpy(df, frame):
    bins = (
        distributions.histograms(df, df.columns)
        .toPandas()
        .sort_values("bin")
        .groupby("feature")
    )
    for name in ("skewed", "offset", "tied"):
        counts, edges = np.histogram(frame[name].dropna())
        assert bins.get_group(name).row_count.tolist() == counts.tolist()
        np.testing.assert_allclose(bins.get_group(name).upper_edge, edges[1:])
    assert bins.get_group("flat").row_count.tolist() == [0] * 9 + [SIZE]
    assert "blank" not in bins.groups


def test_histograms_bin_integers_exactly_at_bin_edges(spark):
    low, high = -(2**31), 2**31 - 6
    edges = [low + k * (high - low) // 10 for k in range(11)]
    df = spark.createDataFrame(
        [(x,) for x in edges + [e - 1 for e in edges[1:]]], "x int"
    )
    assert [
        row[-1] for row in collect_sorted_rows(distributions.histograms(df, ["x"]))
    ] == [2] * 9 + [3]


def test_pair_counts_match_numpy(df, frame):
    complete_rows = frame.dropna(subset="offset")
    ranges = [(frame[name].min(), frame[name].max()) for name in ("skewed", "offset")]
    counts, *_ = np.histogram2d(
        complete_rows.skewed, complete_rows.offset, range=ranges
    )
    expected = [
        ("skewed", "offset", a, b, counts[a, b]) for a, b in np.argwhere(counts)
    ]
    assert (
        collect_sorted_rows(
            distributions.pair_counts(df, ["skewed", "blank", "offset"])
        )
        == expected
    )


def test_densities_match_exact_gaussian_kde(df, frame):
    curves = distributions.densities(
        df, ["skewed", "tied", "flat", "single", "blank"]
    ).toPandas()
    assert set(curves.feature) == {"skewed", "tied"}
    for name, curve in curves.sort_values("point").groupby("feature"):
        values = frame[name].to_numpy()
        bandwidth = values.std(ddof=1) * SIZE**-0.2
        x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
        kernels = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2) / (
            bandwidth * math.sqrt(2 * math.pi)
        )
        np.testing.assert_allclose(curve.x, x, atol=1e-12)
        np.testing.assert_allclose(
            curve.density, kernels.mean(axis=1), rtol=1e-9, atol=1e-12
        )


def test_medians_and_quantile_boundaries_are_exact(df, frame):
    medians = quantiles.compute_column_medians(df, ["skewed", "blank"])
    assert medians == {"skewed": pytest.approx(frame.skewed.median()), "blank": None}
    deciles = sorted({np.sort(frame.tied)[SIZE * k // 10 - 1] for k in range(1, 10)})
    assert quantiles.compute_quantile_boundaries(df, ["tied", "blank"], 10) == {
        "tied": deciles,
        "blank": [],
    }


def test_grouped_medians_handle_skewed_group_sizes(spark):
    group_col = (
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 100).alias("group")
    )
    df = spark.range(3000).select(group_col, F.sin("id").alias("x"))
    expected = dict(df.groupBy("group").agg(F.median("x")).collect())
    assert dict(
        quantiles.compute_grouped_medians(df, ["group"], "x").collect()
    ) == pytest.approx(expected)


def test_equal_frequency_bins_are_balanced_and_keep_ties_together(df, frame):
    all_bins = quantiles.compute_equal_frequency_bins(
        df, ["skewed", "tied", "flat"], max_bins=16
    ).toPandas()
    for name, bins in all_bins.sort_values("bin").groupby("feature"):
        assert bins.bin.tolist() == list(range(len(bins))) and len(bins) <= 16
        assert bins.row_count.sum() == SIZE
        for row in bins.itertuples():
            bin_values = frame[name][frame[name].between(row.min_value, row.max_value)]
            assert len(bin_values) == row.row_count
            assert len(bin_values) - bin_values.value_counts().max() <= SIZE / 16
