"""Trial log queries and jobs over a data directory. Jobs write to a new shared run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tabwright.plans.trials import jobs
from tabwright.sources.tables import table_path
from tabwright.storage import run_folder

PATIENCE = 5


def metric_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the JSON metric histories to long format via a write/read round trip."""
    source = table_path(data_dir, "trial_logs")
    return jobs.normalize_histories(spark, source, run_folder(spark, "histories"))


def release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each trial's model can be released, based on its best log loss."""
    source = table_path(data_dir, "trial_logs")
    decisions = jobs.gate_releases(spark, source, run_folder(spark, "release_gate"))
    return decisions.withColumnRenamed("best_value", "best_loss")


def _load_trial_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.read_logs(spark, table_path(data_dir, "trial_logs"))
