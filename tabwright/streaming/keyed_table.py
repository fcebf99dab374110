"""Streaming upserts into plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.runtime import create_local_dataframe
from tabwright.sources.tables import write_table
from tabwright.storage import list_completed_outputs

# Part of the storage format: batches whose ID is a multiple of this hold a full snapshot.
SNAPSHOT_INTERVAL = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, updated in order by one stream's micro-batches.

    Each batch writes only its changed rows to its own folder, and readers take the latest version
    of each key. Partially written folders are ignored, and replaying a batch is idempotent.
    Periodic snapshots limit the number of versions that have to be read.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table state just prior to batch ID ``before``."""
        if before is None:
            before = (
                max(
                    map(int, list_completed_outputs(self.spark, self.folder)),
                    default=-1,
                )
                + 1
            )
        batch_ids = _batches_since_snapshot(before)
        versions = self._versions(batch_ids)
        latest = versions if len(batch_ids) < 2 else self._newest(versions)
        return latest.filter(~F.col("_removed")).select(self._columns)

    def upsert(
        self, changes: DataFrame, batch_id: int, remove: Column | None = None
    ) -> None:
        """Insert or replace rows by key. Rows matching ``remove`` delete their key instead."""
        versions = changes.select(
            *self._columns,
            F.lit(batch_id).cast("bigint").alias("_batch"),
            (F.lit(False) if remove is None else remove).alias("_removed"),
        )
        if batch_id % SNAPSHOT_INTERVAL == 0:
            if prior_batch_ids := _batches_since_snapshot(batch_id):
                versions = self._newest(
                    self._versions(prior_batch_ids).unionByName(versions)
                )
            versions = versions.filter(~F.col("_removed"))
        write_table(versions, f"{self.folder}/{batch_id}")

    def add(
        self, increments: DataFrame, batch_id: int, key_filter: Column | str = "true"
    ) -> None:
        """Add a batch's increments to the stored totals for each key.

        ``key_filter`` is a predicate on the key columns that limits which stored rows are read.
        Every row in ``increments`` must satisfy it.
        """
        existing = (
            self.read(before=batch_id)
            .filter(key_filter)
            .withColumn("_changed", F.lit(False))
        )
        totals = (
            existing.unionByName(increments.withColumn("_changed", F.lit(True)))
            .groupBy(*self.keys)
            .agg(
                F.max("_changed").alias("_changed"),
                *[F.sum(v).alias(v) for v in self._values],
            )
        )
        self.upsert(totals.filter("_changed"), batch_id)

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _values(self) -> list[str]:
        return [name for name in self._columns if name not in self.keys]

    def _versions(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, _batch bigint, _removed boolean"
        if not batch_ids:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.folder}/{n}" for n in batch_ids]
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest = F.max_by(
            F.struct(*self._values, "_batch", "_removed"), "_batch"
        ).alias("_row")
        return versions.groupBy(*self.keys).agg(latest).select(*self.keys, "_row.*")


def _batches_since_snapshot(before: int) -> range:
    return range(max(before - 1, 0) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL, before)
