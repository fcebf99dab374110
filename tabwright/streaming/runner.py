"""Helpers for reading streams and running streaming queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabwright.runtime import default_settings
from tabwright.storage import is_file

# Use RocksDB with changelog checkpointing so memory and batch duration don't grow with state size.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size options. By default a query processes all available data and stops.

    Set ``every`` to a trigger interval such as ``"1 minute"`` to keep it running.
    ``files_per_batch`` limits the number of files in each micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None


def read_stream(
    spark: SparkSession, source: str, schema: str, options: StreamOptions
) -> DataFrame:
    """Read a Parquet file, directory or glob pattern as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    if is_file(spark, source):
        # Spark only streams directories and globs, so turn a single file path into a glob.
        parent_dir, separator, filename = source.rpartition("/")
        source = f"{parent_dir}{separator}{{{filename}}}"
    return reader.parquet(source)


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, options: StreamOptions
) -> None:
    """Run a streaming query until it terminates, checkpointing under ``folder``."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    with default_settings(spark, STATE_STORE_DEFAULTS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
