"""Structured Streaming jobs that score and sample the request log.

The log has at-least-once delivery. Duplicates of a request are identical, so they share the same
received hour. Processed ids are partitioned by that hour, and each micro-batch reads only the
partitions for its own hours. This removes duplicates however late they arrive, without any
streaming state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.randomness import DEFAULT_SEED
from tabwright.operators.splits import sample_rows
from tabwright.runtime import (
    cached,
    collect_bounded,
    run_concurrently,
    create_local_dataframe,
)
from tabwright.sources.schemas import SCORING_REQUESTS
from tabwright.sources.tables import write_table
from tabwright.storage import claim_output, exists, list_completed_outputs
from tabwright.streaming.runner import StreamOptions, read_stream, run_stream

MAX_HOURS_PER_BATCH = 100_000

Transform = Callable[[DataFrame], DataFrame]


class Answers(NamedTuple):
    """The predictions and rejected rows (with reasons) written by a scoring stream so far."""

    predictions: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class RequestStream:
    """A streaming request ``log`` and the ``parse`` transform applied after deduplication."""

    log: DataFrame
    parse: Transform

    def run(
        self,
        handler: Callable[[DataFrame, int], object],
        folder: str,
        options: StreamOptions,
    ) -> None:
        """Call ``handler(parsed_df, batch_id)`` per micro-batch. Replays get the same rows."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            seen_path = claim_output(batch_df.sparkSession, f"{folder}/seen")
            with cached(
                _deduplicate_across_batches(batch_df, seen_path, batch_id)
            ) as new_df:
                ids_df = new_df.selectExpr(
                    "request_id", "hour", f"{batch_id:d}L AS batch"
                )
                ids_writer = ids_df.hint("rebalance", "hour").write.partitionBy("hour")
                run_concurrently(
                    batch_df.sparkSession,
                    lambda: handler(self.parse(new_df.drop("hour")), batch_id),
                    lambda: ids_writer.parquet(seen_path, mode="append"),
                )

        writer = self.log.writeStream.foreachBatch(process_batch)
        run_stream(self.log.sparkSession, writer, folder, options)

    def store(
        self, transform: Transform, folder: str, name: str, options: StreamOptions
    ) -> DataFrame:
        """Append ``transform(parsed_df)`` to ``folder/name`` exactly once and return the table."""
        spark = self.log.sparkSession
        path = f"{folder}/{name}"
        empty_df = transform(
            self.parse(create_local_dataframe(spark, [], self.log.schema))
        )
        self.run(
            lambda rows, batch_id: write_table(
                transform(rows), f"{path}/batch={batch_id}"
            ),
            folder,
            options,
        )
        batch_paths = [
            f"{path}/{batch}" for batch in list_completed_outputs(spark, path)
        ]
        return (
            spark.read.schema(empty_df.schema).parquet(*batch_paths)
            if batch_paths
            else empty_df
        )


def deduplicate_requests(log_df: DataFrame) -> DataFrame:
    return log_df.dropDuplicates(["request_id"])


def get_endpoint_requests(log_df: DataFrame, endpoint: str) -> DataFrame:
    """Return ``request_id``, ``received_at`` and ``body`` for an endpoint's distinct requests."""
    return deduplicate_requests(_filter_by_endpoint(log_df, endpoint))


def read_request_stream(
    spark: SparkSession,
    source: str,
    endpoint: str,
    parse: Transform,
    options: StreamOptions,
) -> RequestStream:
    log_df = read_stream(spark, source, SCORING_REQUESTS, options)
    return RequestStream(_filter_by_endpoint(log_df, endpoint), parse)


def run_scoring_stream(
    request_stream: RequestStream,
    score: Transform,
    output_cols: Sequence[str],
    folder: str,
    options: StreamOptions,
) -> Answers:
    """Score a stream of parsed instances and write ``output_cols`` for each one.

    Predictions and rejected rows share one table, so each request is read and parsed only once
    and both outputs are committed together.
    """
    is_valid = F.col("reason").isNull()
    key_cols = ["request_id", "instance_index"]

    def score_batch(parsed_df: DataFrame) -> DataFrame:
        result_cols = [
            F.when(is_valid, F.col(name)).alias(name) for name in output_cols
        ]
        return score(parsed_df).select(*key_cols, *result_cols, "reason")

    results_df = request_stream.store(score_batch, folder, "answers", options)
    predictions_df = results_df.filter(is_valid).select(*key_cols, *output_cols)
    return Answers(
        predictions_df, results_df.filter(~is_valid).select(*key_cols, "reason")
    )


def log_request_sample(
    spark: SparkSession,
    source: str,
    folder: str,
    rate: float = 0.8,
    seed: int = DEFAULT_SEED,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append a random sample of all requests to a monitoring log.

    Sampling is deterministic per request id, so unsampled requests do not need to be tracked.
    """
    log_df = read_stream(spark, source, SCORING_REQUESTS, options)
    sampled_df = sample_rows(log_df, ["request_id"], rate, seed)
    entries_df = sampled_df.select("request_id", "endpoint", "received_at", "body")
    return RequestStream(entries_df, _identity).store(_identity, folder, "log", options)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _filter_by_endpoint(log_df: DataFrame, endpoint: str) -> DataFrame:
    return log_df.filter(F.col("endpoint") == endpoint).select(
        "request_id", "received_at", "body"
    )


def _deduplicate_across_batches(
    batch_df: DataFrame, seen_path: str, batch_id: int
) -> DataFrame:
    """Return the distinct requests not seen in an earlier batch, with an added ``hour`` column."""
    spark = batch_df.sparkSession
    with_hour_df = batch_df.withColumn(
        "hour", F.floor(F.unix_seconds("received_at") / 3600)
    )
    deduped_df = deduplicate_requests(with_hour_df)
    if batch_id == 0:
        return deduped_df
    hours = collect_bounded(
        with_hour_df.select("hour").distinct(), MAX_HOURS_PER_BATCH, "hours"
    )
    partition_paths = [
        path for (hour,) in hours if exists(spark, path := f"{seen_path}/hour={hour}")
    ]
    if not partition_paths:
        return deduped_df
    seen_df = spark.read.schema("request_id long, batch long").parquet(*partition_paths)
    return deduped_df.join(
        seen_df.filter(F.col("batch") < batch_id), "request_id", "left_anti"
    )
