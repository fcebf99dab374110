"""Exploratory analysis of the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.randomness import DEFAULT_SEED
from tabwright.operators.splits import sample_rows


def summarize_events(events_df: DataFrame) -> DataFrame:
    """Return exact counts of distinct users and of events with a non-null timestamp."""
    return events_df.agg(
        F.count_distinct("user_pseudo_id").alias("count_distinct_users"),
        F.count("event_timestamp").alias("count_events"),
    )


def sample(
    events_df: DataFrame, fraction: float = 0.01, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of a Parquet event log.

    Events have no primary key, so the sampling key is the file and row index. Duplicate rows are
    therefore sampled independently, and the result does not depend on how Spark splits the files.
    """
    row_key = ["shard_date", "_metadata.file_name", "_metadata.row_index"]
    return sample_rows(events_df, row_key, fraction, seed)
