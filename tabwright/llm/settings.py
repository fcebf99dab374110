"""Spark session configuration for corpus jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    With Spark's 64 MB default, every running task makes several large off-heap copies of a batch.
    The setting does not affect results. It is not restored, as Spark reads it at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4000000")
