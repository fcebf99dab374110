"""Data quality reports over a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.profile import count_missing_values
from tabwright.sources.tables import load_table

TRAINING_TABLES = ("cover_cells", "tumour_samples", "penguin_records")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the training tables."""
    profiles = [
        count_missing_values(load_table(spark, data_dir, table_name)).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name in TRAINING_TABLES
    ]
    return reduce(DataFrame.union, profiles)
