"""Deterministic random values derived from a seed and a row key.

Unlike ``rand``, the results are unaffected by partitioning, row order and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.scalars import collection_literal

Key = Sequence[str | Column]
Seed = int | str

DEFAULT_SEED = 42

# Beyond this count, the Poisson(1) tail probability is below the resolution of a 53-bit sample.
_MAX_BOOTSTRAP_COUNT = 18


def seeded_hash(key: Key, seed: Seed) -> Column:
    """Hash a key to a uniform 64-bit integer. Different seeds give independent values."""
    key_cols = [F.col(column) if isinstance(column, str) else column for column in key]
    # xxhash64 skips nulls, so null flags are needed to distinguish (null, 'a') from ('a', null).
    null_flags = [column.isNull() for column in key_cols] if len(key_cols) > 1 else []
    return F.xxhash64(F.lit(str(seed)), *null_flags, *key_cols)


def uniform(key: Key, seed: Seed) -> Column:
    """Return a uniform sample from [0, 1) for each key."""
    return F.shiftrightunsigned(seeded_hash(key, seed), 11) / float(2**53)


def bootstrap_count(key: Key, seed: Seed) -> Column:
    """Sample a row's number of occurrences in a full-size bootstrap sample from Poisson(1)."""
    pmf = (math.exp(-1) / math.factorial(k) for k in range(_MAX_BOOTSTRAP_COUNT))
    cdf = collection_literal(list(accumulate(pmf)), "array<double>")
    sample = uniform(key, seed)
    return F.size(F.filter(cdf, lambda threshold: threshold <= sample))
