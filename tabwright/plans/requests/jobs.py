"""Jobs that parse and flatten the logged requests from all endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.sources.requests import explode_instance_values, unreadable_requests
from tabwright.sources.schemas import SCORING_REQUESTS
from tabwright.sources.tables import read_source, write_tables
from tabwright.streaming.requests import deduplicate_requests


def request_values(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and explode them to one row per instance value, for any payload format."""
    values = explode_instance_values(
        deduplicate_requests(requests.select("request_id", "endpoint", "body"))
    )
    return values.select(
        "request_id",
        "instance_index",
        "field",
        "endpoint",
        "number_value",
        "text_value",
    )


def find_malformed_requests(requests: DataFrame) -> DataFrame:
    """Return requests with no instances. Deduplication runs after filtering, when few rows remain."""
    return deduplicate_requests(
        unreadable_requests(requests.select("request_id", "endpoint", "body"))
    )


def unpack_requests(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Write flattened requests to the ``values`` table and malformed requests to ``quarantine``."""
    requests = read_source(spark, source, SCORING_REQUESTS)
    outputs = {
        "values": lambda: request_values(requests),
        "quarantine": lambda: find_malformed_requests(requests),
    }
    return write_tables(spark, folder, outputs)["values"]
