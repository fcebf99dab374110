"""Predictions and per-split metrics that every training job writes alongside its model."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.sources.tables import write_table
from tabwright.storage import write_document

_log = logging.getLogger(__name__)


class Report(NamedTuple):
    """Saved predictions, with the row count (``rows``) and metrics for each ``split`` present."""

    predictions: DataFrame
    metrics: Mapping[str, Mapping[str, float]]

    def metric(self, split: str, name: str) -> float | None:
        return self.metrics.get(split, {}).get(name)

    def with_metric(self, split: str, name: str) -> DataFrame:
        """Return the predictions with a metric as a literal column, such as ``test_accuracy``."""
        value = F.lit(self.metric(split, name)).cast("double")
        return self.predictions.withColumn(f"{split}_{name}", value)


def write_report(scored_df: DataFrame, output_dir: str, **aggregates: Column) -> Report:
    """Write ``predictions``, then derive ``metrics.json`` from them to avoid scoring twice."""
    predictions = write_table(scored_df, f"{output_dir}/predictions")
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    metrics_df = predictions.groupBy("split").agg(
        F.struct(F.count("*").alias("rows"), *metric_exprs)
    )
    metrics = {
        split: split_metrics.asDict() for split, split_metrics in metrics_df.collect()
    }
    write_document(scored_df.sparkSession, f"{output_dir}/metrics.json", metrics)
    _log.info("Metrics by split: %s", metrics)
    return Report(predictions, metrics)
