"""Encoding of string labels as integer class indices."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.joins import lookup_join
from tabwright.operators.ordering import index_by_order
from tabwright.runtime import collect_bounded

LABEL_INDEX = "label_index"
MAX_CLASSES = 10_000


@dataclass(frozen=True)
class LabelIndex:
    """Zero-based label indices, ordered by first occurrence so later rows never change them.

    ``table`` holds each label with its ``label_index``, first occurrence and ``row_count``.
    """

    label: str
    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, label: str, order: str) -> LabelIndex:
        first_seen_col = f"first_{order}"
        labels_df = (
            df.filter(F.col(label).isNotNull())
            .groupBy(label)
            .agg(F.min(order).alias(first_seen_col), F.count("*").alias("row_count"))
        )
        indexed_df, _ = index_by_order(labels_df, [first_seen_col, label])
        index = F.col("position").cast("int").alias(LABEL_INDEX)
        return cls(label, indexed_df.select(label, index, first_seen_col, "row_count"))

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``label_index`` onto ``df``. A left join keeps rows with null or unseen labels."""
        return lookup_join(
            df, self.table.select(self.label, LABEL_INDEX), [self.label], how
        )

    def names(self) -> list[str]:
        """Collect the labels in index order, to be stored with a model."""
        rows = collect_bounded(
            self.table.select(LABEL_INDEX, self.label), MAX_CLASSES, "classes"
        )
        return [name for _, name in sorted(rows)]
