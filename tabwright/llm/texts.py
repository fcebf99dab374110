"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.scalars import quoted

_DIGEST_BYTES = 16


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting any special characters."""
    return F.col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def digest(text: Column) -> Column:
    """Return a 128-bit content hash, so that results can be keyed without relying on row ids."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, _DIGEST_BYTES)


def draw(*values: Column) -> Column:
    """Hash ``values`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)
