"""Strictly typed JSON accessors built on Spark's variant type.

``from_json`` coerces the number 3 to the string "3", and one malformed field can null out an entire
record. These helpers preserve each value's JSON type and return null on a type mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a variant column that is null unless ``input_col`` is exactly one valid JSON value.

    Enables duplicate object keys in the session config. The last value for a key takes precedence.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark ignores trailing content after the first value. To detect it, parse
    # [text, "<hash of text>"] and check that the second element is the hash.
    sentinel = F.xxhash64(input_col).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), F.col(input_col), F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_valid = F.try_variant_get(output_col, "$[1]", "string") == sentinel
    return df.withColumn(output_col, wrapped).withColumn(
        output_col, F.when(is_valid, F.try_variant_get(output_col, "$[0]", "variant"))
    )


def json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for other types, including quoted numbers."""
    type_prefix = F.substring(F.schema_of_variant(value), 1, 7)
    return F.when(
        type_prefix.isin("BIGINT", "DOUBLE", "DECIMAL"), value.try_cast("double")
    )


def json_text(value: Column) -> Column:
    """Return an unescaped JSON string, or null for other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_json_array(value: Column) -> Column:
    """Return a JSON array as an array of variants, or null for other types."""
    return value.try_cast("array<variant>")


def as_json_object(value: Column) -> Column:
    """Return a JSON object as a map with case-sensitive keys, or null for other types."""
    return value.try_cast("map<string,variant>")


def unwrapped(value: Column) -> Column:
    """Unwrap a single-element array, returning any other value unchanged."""
    has_no_second_element = F.try_variant_get(value, "$[1]", "variant").isNull()
    return F.coalesce(
        F.when(has_no_second_element, F.try_variant_get(value, "$[0]", "variant")),
        value,
    )
