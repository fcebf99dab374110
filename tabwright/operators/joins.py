"""Skew-resistant lookup joins that keep partitions balanced when a hot key dominates the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tabwright.functions.scalars import quoted, sum_columns, unique_column_name
from tabwright.runtime import materialize, get_shuffle_partitions

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SLICE = 200_000
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_SALT = 200
_BYTES_PER_FIELD = 16


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup_df`` and join it to ``fact_df`` with :func:`adaptive_join`."""
    return adaptive_join(fact_df, materialize(lookup_df), keys, how)


def adaptive_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large fact table to a materialized lookup table with one or a few rows per key.

    The lookup's size is estimated first. A small lookup is broadcast, so ``fact_df`` is never
    shuffled; a larger one is joined with :func:`salted_join`.
    """
    size_bytes = _estimate_size_bytes(lookup_df)
    if size_bytes <= BROADCAST_BYTES:
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    # If each lookup partition fits in memory, a shuffle hash join avoids sorting the fact table.
    partition_fits_memory = (
        size_bytes / get_shuffle_partitions(fact_df.sparkSession) <= BROADCAST_BYTES
    )
    hint = "shuffle_hash" if partition_fits_memory else "merge"
    return salted_join(fact_df, lookup_df, keys, how, ROWS_PER_SLICE, hint)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SLICE,
    hint: str | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their rows across tasks.

    Lookup rows for a hot key are replicated once per salt value. A fact row's salt is derived
    from its input partition ID and its ``spread_by`` columns, so duplicate rows are also spread out
    and task retries are deterministic. Hot key detection affects only the partition balance,
    never the result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}.")
    keys = list(keys)
    salt_col = unique_column_name("_slice", [*fact_df.columns, *lookup_df.columns])
    hot_keys_df = _find_hot_keys(fact_df, keys, rows_per_slice).toDF(salt_col)
    if not hot_keys_df.isEmpty():
        num_salts = F.coalesce(F.col(salt_col)["slices"], F.lit(1))
        salt_seed = F.spark_partition_id() + (
            F.hash(*spread_by).cast("long") if spread_by else 0
        )
        fact_df = _add_salt(fact_df, hot_keys_df, keys, F.pmod(salt_seed, num_salts))
        lookup_df = _add_salt(
            lookup_df, hot_keys_df, keys, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        keys.append(salt_col)
    return fact_df.join(lookup_df.hint(hint) if hint else lookup_df, keys, how).drop(
        salt_col
    )


def _add_salt(
    df: DataFrame, hot_keys_df: DataFrame, keys: list[str], salt_expr: Column
) -> DataFrame:
    (salt_col,) = hot_keys_df.columns
    join_condition = [
        F.col(quoted(key)).eqNullSafe(F.col(salt_col)["key"][key]) for key in keys
    ]
    return df.join(F.broadcast(hot_keys_df), join_condition, "left").withColumn(
        salt_col, salt_expr
    )


def _find_hot_keys(
    fact_df: DataFrame, keys: list[str], rows_per_slice: int
) -> DataFrame:
    """Estimate the hot keys, and the number of salt values each needs, from a sample."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_slice)
    sampled_per_salt = rows_per_slice * fraction
    sample_df = fact_df.select(F.struct(*map(quoted, keys)).alias("key")).sample(
        fraction, seed=0
    )
    frequent_keys_df = (
        sample_df.groupBy("key").count().filter(F.col("count") > sampled_per_salt)
    )
    num_salts = F.ceil(F.col("count") / sampled_per_salt).alias("slices")
    hot_keys_df = frequent_keys_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS)
    return materialize(hot_keys_df.select(F.struct("key", num_salts)))


def _estimate_size_bytes(df: DataFrame) -> float:
    """Estimate the in-memory size of ``df`` in bytes."""
    sizes = [F.lit(_BYTES_PER_FIELD * len(df.columns))]
    for field in df.schema:
        value = F.col(quoted(field.name))
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.coalesce(F.octet_length(value), F.lit(0)))
        elif not isinstance(field.dataType, AtomicType):
            sizes.append(F.coalesce(F.octet_length(F.to_json(value)), F.lit(0)))
    return df.agg(F.sum(sum_columns(sizes))).first()[0] or 0.0
