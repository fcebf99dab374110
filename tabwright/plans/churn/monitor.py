"""Skew and drift monitoring for the features and feature attributions of churn requests."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.scalars import collection_literal
from tabwright.ml.explain import LinearExplainer
from tabwright.ml.linear import LinearModel, load_model
from tabwright.operators import drift
from tabwright.operators.drift import WINDOW_KEYS, TrainingBins, TumblingWindows
from tabwright.plans.churn.models import MODEL_NAME
from tabwright.plans.churn.streams import ENDPOINT, churn_instances
from tabwright.plans.churn.users import SERVED_FEATURES, build_training_set
from tabwright.runtime import cached, collect_bounded, materialize, run_concurrently
from tabwright.sources.requests import filter_valid_instances
from tabwright.sources.schemas import APP_EVENTS
from tabwright.sources.tables import read_source, write_table
from tabwright.storage import read_document, write_document
from tabwright.streaming.keyed_table import KeyedTable
from tabwright.streaming.requests import read_request_stream
from tabwright.streaming.runner import StreamOptions

DISTANCES_SCHEMA = (
    "window_start timestamp, feature string, check_name string, distance double"
)
MAX_WINDOWS_PER_BATCH = 100_000


@dataclass(frozen=True)
class MonitorSettings:
    """Monitored features, window interval and alert thresholds.

    ``thresholds`` overrides the default threshold per check and feature, for example
    ``{"feature_drift": {"country": 0.05}}``.
    """

    features: tuple[str, ...] = ("country", "cnt_user_engagement")
    interval_seconds: int = 3600
    default_threshold: float = 0.001
    thresholds: Mapping[str, Mapping[str, float]] = field(default_factory=dict)

    @property
    def windows(self) -> TumblingWindows:
        return TumblingWindows("received_at", self.interval_seconds)

    def with_alerts(self, distances: DataFrame, check_name: str) -> DataFrame:
        """Add an ``alert`` flag for distances above their threshold. Null distances never alert."""
        overrides = collection_literal(
            dict(self.thresholds.get(check_name, {})), "map<string,double>"
        )
        threshold = F.coalesce(
            overrides[F.col("feature")], F.lit(self.default_threshold)
        )
        return distances.withColumn(
            "alert", (F.col("distance") > threshold).eqNullSafe(True)
        )


@dataclass(frozen=True)
class TrainingAttributions:
    """The explainer fitted on the training set and each feature's baseline attribution share."""

    explainer: LinearExplainer
    shares: Mapping[str, float | None]

    @classmethod
    def fit(cls, training_df: DataFrame, model: LinearModel) -> TrainingAttributions:
        explainer = LinearExplainer.fit(model, training_df, SERVED_FEATURES.names)
        shares = explainer.importance(training_df).select("feature", "share").collect()
        return cls(explainer, dict(shares))

    def window_sums(self, instances: DataFrame, settings: MonitorSettings) -> DataFrame:
        """Sum absolute attributions per window, using zeros if the training set was empty."""
        attributions = self.explainer.attributions(instances.schema)
        if not self.shares:
            attributions = dict.fromkeys(attributions, F.lit(0.0))
        return drift.sum_attributions(
            instances, settings.windows, attributions, settings.features
        )


def profile_churn_requests(
    spark: SparkSession,
    source: str,
    events: str,
    folder: str,
    settings: MonitorSettings = MonitorSettings(),
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain per-window histograms of the monitored features, using the training set's bins."""
    baseline = _StoredBaseline(spark, events, folder, settings)
    bins = baseline.bins()
    counts_table = _open_bin_counts_table(spark, folder)

    def update_bin_counts(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(
            drift.bin_counts(filter_valid_instances(batch_df), settings.windows, bins)
        )
        window_starts = _collect_window_starts(batch_counts, F.col("window_start"))
        counts_table.add(batch_counts, batch_id, _window_filter(window_starts))

    request_stream = read_request_stream(
        spark, source, ENDPOINT, churn_instances, options
    )
    request_stream.run(update_bin_counts, folder, options)
    return counts_table.read()


def monitor_churn_requests(
    spark: SparkSession,
    source: str,
    events: str,
    weights: str,
    folder: str,
    settings: MonitorSettings = MonitorSettings(),
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Check every window of churn requests for skew and drift, and return the current alerts.

    Late-arriving requests are assigned to a window by ``received_at``. Distances for that window
    and the next are then recomputed, and their alerts are updated or deleted.
    """
    baseline = _StoredBaseline(spark, events, folder, settings)
    model = load_model(spark, weights, MODEL_NAME)
    monitor = _MonitorState(
        spark, folder, settings, baseline.bins(), baseline.attributions(model)
    )
    request_stream = read_request_stream(
        spark, source, ENDPOINT, churn_instances, options
    )
    request_stream.run(monitor.take_batch, folder, options)
    return monitor.alerts.read()


class _StoredBaseline:
    """Training baseline for all checks, computed on the first run and persisted for restarts."""

    def __init__(
        self, spark: SparkSession, events: str, folder: str, settings: MonitorSettings
    ):
        self._spark = spark
        self._events = events
        self._settings = settings
        self._folder = f"{folder}/baseline"
        self._training_rows = None

    def bins(self) -> TrainingBins:
        path = f"{self._folder}/bins.json"
        counts_path = f"{self._folder}/bin_counts"
        layout = [list(self._settings.features), self._settings.interval_seconds]
        stored = read_document(self._spark, path)
        if stored is None:
            fitted = TrainingBins.fit(self._training(), self._settings.features)
            write_table(fitted.counts, counts_path)
            stored = {"layout": layout, "cuts": fitted.cuts}
            write_document(self._spark, path, stored)
        if stored["layout"] != layout:
            raise ValueError(
                "Features and interval cannot change on a restart; use a new folder."
            )
        return TrainingBins(stored["cuts"], self._spark.read.parquet(counts_path))

    def attributions(self, model: LinearModel) -> TrainingAttributions:
        path = f"{self._folder}/attributions.json"
        stored = read_document(self._spark, path)
        if stored is None:
            fitted = TrainingAttributions.fit(self._training(), model)
            centres = fitted.explainer.centres
            stored = {"model": vars(model), "centres": centres, "shares": fitted.shares}
            write_document(self._spark, path, stored)
        if stored["model"] != vars(model):
            raise ValueError("The model cannot change on a restart; use a new folder.")
        return TrainingAttributions(
            LinearExplainer(model, stored["centres"]), stored["shares"]
        )

    def _training(self) -> DataFrame:
        if self._training_rows is None:
            events = read_source(self._spark, self._events, APP_EVENTS)
            self._training_rows = materialize(build_training_set(events))
        return self._training_rows


class _MonitorState:
    """Holds the monitor's state tables and updates them for each micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: MonitorSettings,
        bins: TrainingBins,
        attributions: TrainingAttributions,
    ):
        self._spark = spark
        self._folder = folder
        self._settings = settings
        self._bins = bins
        self._attributions = attributions
        check_keys = [*WINDOW_KEYS, "check_name"]
        self.counts = _open_bin_counts_table(spark, folder)
        self.sums = KeyedTable(
            spark, f"{folder}/attributions", drift.ATTRIBUTION_SUMS_SCHEMA, WINDOW_KEYS
        )
        self.distances = KeyedTable(
            spark, f"{folder}/distances", DISTANCES_SCHEMA, check_keys
        )
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", DISTANCES_SCHEMA, check_keys
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            window_starts = _collect_window_starts(
                batch_df, self._settings.windows.start()
            )
            self._add_instances(batch_df, batch_id, _window_filter(window_starts))
        interval = self._settings.interval_seconds
        affected_starts = window_starts | {start + interval for start in window_starts}
        input_starts = affected_starts | {start - interval for start in window_starts}
        results = materialize(
            self._checks(_window_filter(input_starts)).filter(
                _window_filter(affected_starts)
            )
        )
        run_concurrently(
            self._spark,
            lambda: self.distances.upsert(results, batch_id),
            lambda: self.alerts.upsert(results, batch_id, remove=~F.col("alert")),
        )

    def _add_instances(
        self, batch_df: DataFrame, batch_id: int, window_filter: Column
    ) -> None:
        instances = filter_valid_instances(batch_df)
        windows = self._settings.windows
        rejects = batch_df.select("request_id", "instance_index", "reason").dropna(
            subset="reason"
        )
        counts = drift.bin_counts(instances, windows, self._bins)
        sums = self._attributions.window_sums(instances, self._settings)
        run_concurrently(
            self._spark,
            lambda: write_table(rejects, f"{self._folder}/rejects/batch={batch_id}"),
            lambda: self.counts.add(counts, batch_id, window_filter),
            lambda: self.sums.add(sums, batch_id, window_filter),
        )

    def _checks(self, window_filter: Column) -> DataFrame:
        counts = self.counts.read().filter(window_filter)
        sums = self.sums.read().filter(window_filter)
        windows = self._settings.windows
        distances_by_check = {
            "feature_skew": drift.feature_skew(counts, self._bins),
            "feature_drift": drift.feature_drift(counts, self._bins, windows),
            "attribution_skew": drift.attribution_skew(sums, self._attributions.shares),
            "attribution_drift": drift.attribution_drift(sums, windows),
        }
        check_results = [
            self._settings.with_alerts(distances, check_name).select(
                *WINDOW_KEYS, F.lit(check_name).alias("check_name"), "distance", "alert"
            )
            for check_name, distances in distances_by_check.items()
        ]
        return reduce(DataFrame.union, check_results)


def _collect_window_starts(df: DataFrame, window_start: Column) -> set[int]:
    """Return the distinct window start times in a batch, as Unix seconds."""
    starts_df = df.select(F.unix_seconds(window_start)).distinct()
    return {
        start
        for (start,) in collect_bounded(starts_df, MAX_WINDOWS_PER_BATCH, "windows")
    }


def _window_filter(window_starts: set[int]) -> Column:
    timestamps_sql = ", ".join(
        f"timestamp_seconds({start:d})" for start in sorted(window_starts)
    )
    return (
        F.expr(f"window_start IN ({timestamps_sql})") if window_starts else F.lit(False)
    )


def _open_bin_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/bin_counts", drift.BIN_COUNTS_SCHEMA, [*WINDOW_KEYS, "bin"]
    )
