"""Persisted rankings that support pagination without re-sorting the full table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.ordering import SortOrder, index_by_order
from tabwright.sources.tables import write_table


@dataclass(frozen=True)
class Ranking:
    """Rows ranked by a one-based ``place`` column.

    Files hold contiguous ranges of ``place``, so reading a page scans only a few files.
    """

    rows: DataFrame

    @classmethod
    def store(
        cls,
        df: DataFrame,
        order: SortOrder,
        path: str,
        page_size: int = 10,
        tail_size: int = 5,
    ) -> Ranking:
        """Write ``df`` with ``place``, ``page`` and ``in_tail`` added. Ties get consecutive ranks."""
        if page_size < 1 or tail_size < 0:
            raise ValueError(
                "A page has at least one row, and a tail no fewer than none."
            )
        indexed_df, row_count = index_by_order(df, order)
        ranked_df = indexed_df.select(
            (F.col("position") + 1).alias("place"),
            F.expr(f"position div {page_size:d} + 1").alias("page"),
            *df.columns,
            (F.col("position") >= row_count - tail_size).alias("in_tail"),
        )
        return cls(write_table(ranked_df.sortWithinPartitions("place"), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ranking:
        return cls(spark.read.parquet(path))

    def slice(self, offset: int, size: int) -> DataFrame:
        """Return up to ``size`` rows in rank order, skipping the first ``offset`` rows."""
        return self.rows.filter(
            F.col("place").between(offset + 1, offset + size)
        ).orderBy("place")

    def tail(self, size: int) -> DataFrame:
        """Return the last ``size`` rows in rank order."""
        return self.slice(self.rows.count() - size, size)
