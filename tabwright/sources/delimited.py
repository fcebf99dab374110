"""Parse delimited text into typed records, quarantining malformed lines."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.scalars import evaluate_once
from tabwright.sources.tables import write_tables

# At most nine digits, so the cast to int cannot overflow.
_DIGITS = "[0-9]{1,9}"
_NUMBER_PATTERNS = {"int": _DIGITS, "double": rf"-?{_DIGITS}(?:\.[0-9]*)?"}


class ParsedLines(NamedTuple):
    """Parsed ``records`` (``line_id`` and fields) and ``quarantine`` lines with a ``reason``."""

    records: DataFrame
    quarantine: DataFrame

    def store(self, folder: str) -> DataFrame:
        """Write both tables to ``folder`` and return the records read back from storage."""
        tables = {
            "records": lambda: self.records,
            "quarantine": lambda: self.quarantine,
        }
        return write_tables(self.records.sparkSession, folder, tables)["records"]


def parse_space_delimited_numbers(
    lines: DataFrame,
    types: Mapping[str, str],
    null_value: str = "?",
    comment: str = "\t",
) -> ParsedLines:
    """Parse numeric fields separated by one or more spaces.

    ``null_value`` is read as null and ``comment`` starts a trailing comment. Blank and
    comment-only lines are skipped.
    """
    content = F.trim(F.substring_index("line_text", comment, 1))
    patterns = [
        f"(?:{re.escape(null_value)}|{_NUMBER_PATTERNS[dtype]})"
        for dtype in types.values()
    ]
    return _parse_delimited_lines(
        _filter_nonempty_lines(lines, content),
        separator=" +",
        types=types,
        patterns=patterns,
        clean=lambda field: F.nullif(field, F.lit(null_value)),
    )


def parse_integer_csv(
    lines: DataFrame, names: tuple[str, ...], header_prefix: str
) -> ParsedLines:
    """Parse comma-separated, optionally quoted integers, reading empty fields as null.

    Empty lines and headers are skipped anywhere in the input, with or without a byte order mark.
    """
    content = F.regexp_replace("line_text", "^\N{BYTE ORDER MARK}", "")
    int_pattern = f"(?:-?{_DIGITS})?"
    return _parse_delimited_lines(
        _filter_nonempty_lines(lines, content).filter(
            ~F.col("_content").startswith(header_prefix)
        ),
        separator=",",
        types=dict.fromkeys(names, "int"),
        patterns=[f'(?:"{int_pattern}"|{int_pattern})'] * len(names),
        clean=lambda field: F.nullif(F.btrim(field, F.lit('"')), F.lit("")),
    )


def _filter_nonempty_lines(lines: DataFrame, content: Column) -> DataFrame:
    return lines.select("*", evaluate_once(_content=content)).filter(
        F.col("_content") != ""
    )


def _parse_delimited_lines(
    lines: DataFrame,
    separator: str,
    types: Mapping[str, str],
    patterns: list[str],
    clean: Callable[[Column], Column],
) -> ParsedLines:
    is_valid = F.col("_content").rlike(rf"\A{separator.join(patterns)}\z")
    split_fields = evaluate_once(_fields=F.split("_content", separator))
    fields = F.col("_fields")
    values = [
        clean(fields[i]).cast(dtype).alias(n)
        for i, (n, dtype) in enumerate(types.items())
    ]
    reason = F.coalesce(
        F.when(F.size(fields) < len(types), "too few fields"),
        F.when(F.size(fields) > len(types), "too many fields"),
        *[
            F.when(~F.get(fields, i).rlike(rf"\A{pattern}\z"), f"invalid {name}")
            for i, (name, pattern) in enumerate(zip(types, patterns))
        ],
    )
    valid, invalid = (
        lines.filter(cond).select("*", split_fields) for cond in (is_valid, ~is_valid)
    )
    quarantine = invalid.withColumn("reason", reason).drop("_content", "_fields")
    return ParsedLines(valid.select("line_id", *values), quarantine)
