"""Indicators, recoding and other helper expressions for building feature columns."""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it is not in ``existing_names``, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += "_"
    return name


def sql_double_literal(value: float) -> str:
    """Format a float as a SQL double literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def collection_literal(value: Any, data_type: str) -> Column:
    """Encode a list or mapping of any size as a single literal of ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def map_lookup(key: Column, mapping: Mapping[str, Any], value_type: str) -> Column:
    """Look up a string key in a constant mapping, returning null if it is missing.

    Spark map lookups are linear scans, so the mapping is split into small hash buckets.
    """
    buckets = [{} for _ in range(len(mapping) // 4 + 1)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    bucket_index = (F.crc32(key) % len(buckets)).cast("int")
    return collection_literal(buckets, f"array<map<string,{value_type}>>")[
        bucket_index
    ][key]


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive column expressions so that Spark evaluates them only once per row.

    The optimiser inlines a regular column's expression into every filter and aggregate that
    references it. Generator output is never inlined, so this uses a single-row generator.
    """
    return F.inline(
        F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
    )


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``, or 0.0 if there are none."""
    return reduce(add, columns, F.lit(0.0))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def finite(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    cast_sql = f"double({quoted(name)})"
    return F.expr(f"if(abs({cast_sql}) < double('inf'), {cast_sql}, null)")


def bucket_by_thresholds(
    value: Column, thresholds: Sequence[tuple[float, str]], default: str
) -> Column:
    """Return the label of the first threshold ``value`` exceeds, or ``default`` (also for null)."""
    return F.coalesce(
        *[F.when(value > threshold, label) for threshold, label in thresholds],
        F.lit(default),
    )


def recode(
    value: Column, mapping: Mapping[Any, Any], keep_other: bool = False
) -> Column:
    """Replace values using ``mapping``. Unmapped values become null unless ``keep_other`` is set."""
    replacements = [F.when(value == old, new) for old, new in mapping.items()]
    return F.coalesce(*replacements, value if keep_other else F.lit(None))


def one_hot_columns(
    value: Column, column_names: Mapping[Any, str]
) -> dict[str, Column]:
    """Return one 0/1 column per category. Null and unknown values encode as all zeros."""
    return {name: flag(value == category) for category, name in column_names.items()}


def from_millionths(amount: Column, digits: int = 2) -> Column:
    """Convert integer millionths to a double, rounding in decimal with ties away from zero."""
    return F.round(amount.cast("decimal(30,0)") / 1_000_000, digits).cast("double")
