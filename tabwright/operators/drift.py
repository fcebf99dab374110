"""Training-serving skew and drift over time for served instances.

Instances are first reduced to small additive aggregates per time window. All distances are derived
from these, so a streaming job can update them incrementally and match the results of a batch run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.scalars import collection_literal, flag, sum_columns
from tabwright.operators.joins import adaptive_join
from tabwright.operators.quantiles import compute_quantile_boundaries
from tabwright.runtime import materialize

MISSING, OTHER = "missing", "other"
CATEGORY_PREFIX = "="

WINDOW_KEYS = ["window_start", "feature"]
BIN_COUNTS_SCHEMA = (
    "window_start timestamp, feature string, bin string, instance_count bigint"
)
ATTRIBUTION_SUMS_SCHEMA = "window_start timestamp, feature string, instance_count bigint, own double, overall double"


@dataclass(frozen=True)
class TumblingWindows:
    """Fixed-size, non-overlapping windows over the column ``time``, aligned to the Unix epoch."""

    time: str
    seconds: int = 3600

    def start(self) -> Column:
        epoch_seconds = F.unix_seconds(self.time)
        start_seconds = epoch_seconds - F.pmod(epoch_seconds, F.lit(self.seconds))
        return F.timestamp_seconds(start_seconds).alias("window_start")

    def delayed(self, df: DataFrame) -> DataFrame:
        """Shift each row's ``window_start`` forward by one window."""
        next_start = F.timestamp_seconds(F.unix_seconds("window_start") + self.seconds)
        return df.withColumn("window_start", next_start)


@dataclass(frozen=True)
class TrainingBins:
    """Bin boundaries per monitored feature, and ``training_rows`` by ``feature`` and ``bin``.

    A numeric value's bin is the number of ``cuts`` below it. A categorical feature, whose cuts are
    ``None``, has one bin per category seen in training and one for all unseen categories.
    """

    cuts: Mapping[str, Sequence[float] | None]
    counts: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], num_bins: int = 10
    ) -> TrainingBins:
        dtypes = dict(train_df.dtypes)
        numeric_cols = [name for name in features if dtypes[name] != "string"]
        cuts = dict.fromkeys(features) | (
            compute_quantile_boundaries(train_df, numeric_cols, num_bins)
            if numeric_cols
            else {}
        )
        counts = (
            train_df.select(_explode_feature_bins(cuts))
            .groupBy("feature", "bin")
            .count()
        )
        return cls(
            cuts, materialize(counts.withColumnRenamed("count", "training_rows"))
        )

    def is_categorical(self) -> Column:
        return F.col("feature").isin(
            [name for name, cuts in self.cuts.items() if cuts is None]
        )


def bin_counts(
    instances: DataFrame, windows: TumblingWindows, bins: TrainingBins
) -> DataFrame:
    """Compute ``instance_count`` by window, feature and bin.

    Rows are aggregated before the join to known categories, so a hot category cannot skew it.
    """
    binned_df = instances.select(windows.start(), _explode_feature_bins(bins.cuts))
    counts_df = materialize(binned_df.groupBy(*WINDOW_KEYS, "bin").count())
    joined_df = adaptive_join(counts_df, bins.counts, ["feature", "bin"], "left")
    is_unseen = (
        F.col("bin").startswith(CATEGORY_PREFIX) & F.col("training_rows").isNull()
    )
    final_bin = F.when(is_unseen, OTHER).otherwise(F.col("bin")).alias("bin")
    return joined_df.groupBy(*WINDOW_KEYS, final_bin).agg(
        F.sum("count").alias("instance_count")
    )


def sum_attributions(
    instances: DataFrame,
    windows: TumblingWindows,
    attributions: Mapping[str, Column],
    features: Sequence[str],
) -> DataFrame:
    """Sum absolute attributions per window, by monitored feature (``own``) and ``overall``."""
    sums_df = instances.groupBy(windows.start()).agg(
        F.count("*").alias("instance_count"),
        F.sum(sum_columns(map(F.abs, attributions.values()))).alias("overall"),
        *[F.sum(F.abs(attributions[name])).alias(name) for name in features],
    )
    return sums_df.unpivot(
        ["window_start", "instance_count", "overall"], None, "feature", "own"
    )


def feature_skew(counts_df: DataFrame, bins: TrainingBins) -> DataFrame:
    """Compute each window's ``distance`` from the training distribution (null if that is empty).

    Only bins present in a window are joined. For the rest, only their total and maximum training
    counts are needed. To find the maximum, bins are grouped by training count, and the largest
    count whose bins are not all present in the window is taken.
    """
    bin_size = F.col("training_rows")
    size_histogram = F.collect_list(F.struct("training_rows", "count"))
    training_stats_df = (
        bins.counts.groupBy("feature", "training_rows")
        .count()
        .groupBy("feature")
        .agg(
            F.sum(bin_size * F.col("count")).alias("other_total"),
            size_histogram.alias("classes"),
        )
    )
    joined_df = counts_df.join(bins.counts, ["feature", "bin"], "left").fillna(
        0, "training_rows"
    )
    totals_df = (
        joined_df.groupBy(*WINDOW_KEYS, "training_rows")
        .agg(F.count("*").alias("count"), F.sum("instance_count").alias("rows"))
        .groupBy(WINDOW_KEYS)
        .agg(F.sum("rows").alias("own_total"), size_histogram.alias("covered"))
        .join(training_stats_df, "feature", "left")
        .select(
            *WINDOW_KEYS,
            "own_total",
            "other_total",
            F.array_max(F.array_except("classes", "covered"))["training_rows"].alias(
                "left_out"
            ),
        )
    )
    paired_df = joined_df.withColumnsRenamed(
        {"instance_count": "own", "training_rows": "other"}
    )
    return _compute_distances(paired_df, totals_df, bins)


def feature_drift(
    counts_df: DataFrame, bins: TrainingBins, windows: TumblingWindows
) -> DataFrame:
    """Compute each window's ``distance`` from the previous window (null if that is empty)."""
    current_df = counts_df.withColumnRenamed("instance_count", "own")
    previous_df = windows.delayed(counts_df).withColumnRenamed(
        "instance_count", "other"
    )
    paired_df = (
        current_df.unionByName(previous_df, allowMissingColumns=True)
        .fillna(0, ["own", "other"])
        .groupBy(*WINDOW_KEYS, "bin")
        .agg(F.sum("own").alias("own"), F.sum("other").alias("other"))
    )
    totals_df = paired_df.groupBy(WINDOW_KEYS).agg(
        F.sum("own").alias("own_total"),
        F.sum("other").alias("other_total"),
        F.lit(0).alias("left_out"),
    )
    return _compute_distances(paired_df, totals_df.filter(F.col("own_total") > 0), bins)


def attribution_skew(
    sums_df: DataFrame, training_shares: Mapping[str, float | None]
) -> DataFrame:
    """Compute each feature's attribution ``share`` per window and ``distance`` from training."""
    baseline = collection_literal(dict(training_shares), "map<string,double>")[
        F.col("feature")
    ]
    return _compute_attribution_shares(sums_df).withColumn(
        "distance", F.abs(F.col("share") - baseline)
    )


def attribution_drift(sums_df: DataFrame, windows: TumblingWindows) -> DataFrame:
    """Compute each feature's attribution ``share`` and its change from the previous window."""
    shares_df = _compute_attribution_shares(sums_df)
    previous_df = windows.delayed(shares_df).select(
        *WINDOW_KEYS, F.col("share").alias("before")
    )
    change = F.abs(F.col("share") - F.col("before"))
    return (
        shares_df.join(previous_df, WINDOW_KEYS, "left")
        .withColumn("distance", change)
        .drop("before")
    )


def _explode_feature_bins(cuts: Mapping[str, Sequence[float] | None]) -> Column:
    """Return a generator that emits one (``feature``, ``bin``) row per monitored feature."""
    entries = []
    for name, feature_cuts in cuts.items():
        value = F.col(name)
        if feature_cuts is None:
            label = F.concat(F.lit(CATEGORY_PREFIX), value)
        else:
            label = sum((flag(value > cut) for cut in feature_cuts), F.lit(0)).cast(
                "string"
            )
        label = F.when(value.isNull(), MISSING).otherwise(label)
        entries.append(F.struct(F.lit(name).alias("feature"), label.alias("bin")))
    return F.inline(F.array(*entries))


def _compute_distances(
    paired_df: DataFrame, totals_df: DataFrame, bins: TrainingBins
) -> DataFrame:
    """Compute L-infinity distance (categorical) or base-2 Jensen-Shannon divergence (numeric).

    ``paired_df`` holds the current (``own``) and baseline (``other``) counts by bin. It may omit
    baseline-only bins, in which case ``left_out`` in ``totals_df`` is the largest omitted count.
    """
    p = F.col("own") / F.col("own_total")
    q = F.try_divide("other", "other_total")
    l_infinity = F.greatest(
        F.max(F.abs(p - q)), F.try_divide("left_out", "other_total")
    )
    kl_terms = [
        F.when(s > 0, s * F.log2(F.try_divide(2 * s, p + q))).otherwise(0.0)
        for s in (p, q)
    ]
    omitted_mass = F.try_divide(F.col("other_total") - F.sum("other"), "other_total")
    js_divergence = F.least(
        F.greatest((F.sum(sum_columns(kl_terms)) + omitted_mass) / 2, F.lit(0.0)),
        F.lit(1.0),
    )
    distance = F.when(bins.is_categorical(), l_infinity).otherwise(js_divergence)
    return (
        paired_df.join(totals_df, WINDOW_KEYS)
        .groupBy(*totals_df.columns)
        .agg(F.when(F.col("other_total") > 0, distance).alias("distance"))
        .select(*WINDOW_KEYS, F.col("own_total").alias("instance_count"), "distance")
    )


def _compute_attribution_shares(sums_df: DataFrame) -> DataFrame:
    share = F.try_divide("own", "overall").alias("share")
    return sums_df.select(*WINDOW_KEYS, "instance_count", share)
