"""Request log jobs over a data directory. Jobs write to a new shared run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.plans.requests import jobs
from tabwright.sources.tables import load_table, table_path
from tabwright.storage import run_folder
from tabwright.streaming.requests import log_request_sample


def request_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten request bodies in any payload format into one row per instance value."""
    source = table_path(data_dir, "scoring_requests")
    return jobs.unpack_requests(spark, source, run_folder(spark, "request_values"))


def request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose body contains no instances, with the rejection reason."""
    return jobs.find_malformed_requests(load_table(spark, data_dir, "scoring_requests"))


def request_sampling_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an 80% random sample of all requests to a monitoring log."""
    source = table_path(data_dir, "scoring_requests")
    return log_request_sample(spark, source, run_folder(spark, "request_sample"))
