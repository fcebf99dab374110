"""Readers and writers for CSV, JSON Lines and plain text, including order-sensitive files."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tabwright.functions.scalars import quoted
from tabwright.operators.ordering import IndexedRows, SortOrder, index_by_block
from tabwright.runtime import materialize, parallel_map
from tabwright.storage import claim_output

# RFC 4180 quoting: embedded quotes are doubled, and there is no other escape character.
_CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_DIGIT_PAD_WIDTH = 20


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write CSV that round-trips losslessly through :func:`read_csv`.

    Nulls are written as empty fields and empty strings as ``""``. Whitespace is preserved.
    """
    df.write.mode("overwrite").options(**_CSV_QUOTE_OPTIONS).csv(
        claim_output(df.sparkSession, path),
        header=header,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # With a single column, a null would otherwise produce a blank line, which readers skip.
        quoteAll=len(df.columns) == 1,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    header: bool = True,
    single_line: bool = False,
) -> DataFrame:
    """Read CSV files, failing on any header or row that does not match the schema.

    Types are inferred if no schema is given. Set ``single_line`` if no value contains a line
    break, so that large files can be split across tasks. Otherwise each file with string columns
    is read by a single task and, if it has no header, must use LF line endings.
    """
    reader = spark.read.options(header=header, mode="FAILFAST", **_CSV_QUOTE_OPTIONS)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if _get_string_columns(struct):
        # Use a null sentinel that never occurs in the data so that "" is not read as null.
        reader = reader.options(multiLine=not single_line, nullValue=uuid.uuid4().hex)
        if not (header or single_line):
            # Spark would otherwise infer the separator from the first line break, even a quoted one.
            reader = reader.option("lineSep", "\n")
    return reader.csv(path, schema=struct, enforceSchema=False)


def has_no_line_breaks(df: DataFrame) -> bool:
    """Return whether no string column contains a line break, so each row is one CSV line."""
    concatenated = F.concat_ws("", *map(quoted, _get_string_columns(df.schema)))
    return df.filter(concatenated.rlike(r"[\r\n]")).isEmpty()


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines, including null fields, and read it back."""
    df.write.mode("overwrite").json(
        claim_output(df.sparkSession, path), ignoreNullFields=False
    )
    return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id`` (1-based, in file order), ``file_name`` and ``line_text``."""
    lines = spark.read.text(path).select(
        "_metadata.file_name", F.col("value").alias("line_text")
    )
    rows, _ = number_in_file_order(lines)
    return rows.select(
        (F.col("position") + 1).alias("line_id"), "file_name", "line_text"
    )


def number_in_file_order(scan: DataFrame) -> IndexedRows:
    """Index the rows of a file scan by file path, then by position within the file.

    Paths use natural sort order, so ``part9`` precedes ``part10``.
    """
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return index_by_block(
        scan, file_split, lambda split: _natural_sort_key(split["file_path"])
    )


def write_aligned_csv(
    df: DataFrame, order: SortOrder, outputs: Mapping[str, Sequence[str]]
) -> None:
    """Write groups of columns to separate CSV paths, all with the same row ``order``."""
    sorted_df = materialize(df.orderBy(*order))
    parallel_map(
        df.sparkSession, lambda p: write_csv(sorted_df.select(*outputs[p]), p), outputs
    )


def join_by_position(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Join two file scans on row position, regardless of how each is split into files."""
    left, right = parallel_map(
        features.sparkSession, number_in_file_order, [features, labels]
    )
    if left.size != right.size:
        raise ValueError(
            f"Cannot pair {left.size} feature rows with {right.size} label rows."
        )
    return left.rows.join(right.rows, "position").drop("position")


def _get_string_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def _natural_sort_key(path: Column) -> Column:
    """Zero-pad each digit sequence in ``path`` to a fixed width so that it sorts numerically."""
    padded = F.regexp_replace(path, "([0-9]+)", "0" * _DIGIT_PAD_WIDTH + "$1")
    return F.regexp_replace(padded, f"0*([0-9]{{{_DIGIT_PAD_WIDTH},}})", "$1")
