"""Jobs that process stored trial logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.histories import Goal, best_values, release_decisions
from tabwright.runtime import run_concurrently, ensure_min_partitions
from tabwright.sources.metric_histories import (
    history_documents,
    history_rows,
    unreadable_histories,
)
from tabwright.sources.schemas import TRIAL_LOGS
from tabwright.sources.tables import read_source, write_table
from tabwright.sources.text_files import write_json_lines

LOSS_OBJECTIVE = Goal("mlogloss", higher_is_better=False)
ACCURACY = Goal("accuracy", higher_is_better=True)

# Metrics to maximize. All other metrics are treated as losses.
HIGHER_IS_BETTER_METRICS = ("accuracy", "auc")


def read_logs(spark: SparkSession, source: str) -> DataFrame:
    return ensure_min_partitions(read_source(spark, source, TRIAL_LOGS))


def normalize_histories(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Write each trial's history as normalized JSON and return the rows parsed from that output.

    Logs with a malformed history are written to ``folder/quarantine``.
    """
    logs = read_logs(spark, source)
    documents = history_documents(history_rows(logs))
    malformed_logs = unreadable_histories(logs)
    saved_histories, _ = run_concurrently(
        spark,
        lambda: write_json_lines(documents, f"{folder}/histories"),
        lambda: write_table(malformed_logs, f"{folder}/quarantine"),
    )
    return history_rows(saved_histories)


def gate_releases(
    spark: SparkSession,
    source: str,
    folder: str,
    goal: Goal = LOSS_OBJECTIVE,
    threshold: float = 0.5,
) -> DataFrame:
    """Check whether each trial's best value for the ``goal`` metric is better than ``threshold``.

    Writes ``best_values`` for all metrics and the release ``decisions``, and returns the decisions.
    """
    logs = read_logs(spark, source)
    metric = F.col("metric")
    higher_is_better = F.when(metric == goal.metric, goal.higher_is_better).otherwise(
        metric.isin(*HIGHER_IS_BETTER_METRICS)
    )
    best_metrics = write_table(
        best_values(history_rows(logs), higher_is_better), f"{folder}/best_values"
    )
    return write_table(
        release_decisions(logs, best_metrics, goal, threshold), f"{folder}/decisions"
    )
