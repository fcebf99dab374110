"""Wholesale jobs over a data directory. Jobs write to a new shared run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tabwright.sources.tables import load_table, table_path
from tabwright.storage import run_folder

# Two batches of full-length trials. The job's default of 100 trials runs about 40,000 Spark jobs.
ADAPTIVE_BUDGET = 8


def _get_job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "wholesale_lines"), run_folder(spark, "wholesale")
