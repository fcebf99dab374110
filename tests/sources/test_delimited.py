"""Test the delimited text parsers on synthetic lines, many of them deliberately malformed."""

from tabwright.sources.delimited import parse_integer_csv, parse_space_delimited_numbers
from tabwright.sources.schemas import TEXT_LINES

SKIPPED = None


def collect_parse_outcomes(spark, lines, parse_fn):
    """Map each line to its parsed values, its quarantine reason, or ``SKIPPED``."""
    records_df, quarantine_df = parse_fn(
        spark.createDataFrame(list(enumerate(lines)), TEXT_LINES)
    )
    outcomes = [(row[0], row[1:]) for row in records_df.collect()]
    outcomes += [(row.line_id, row.reason) for row in quarantine_df.collect()]
    assert len(outcomes) == len(dict(outcomes))
    return {line: dict(outcomes).get(line_id) for line_id, line in enumerate(lines)}


def test_parses_space_delimited_numbers(spark):
    expected = {
        '18.5   8\t"a car"': (18.5, 8),
        "  -2750.  007  ": (-2750.0, 7),
        "? ?\t1 2 3": (None, None),
        "": SKIPPED,
        "   \t1 2": SKIPPED,
        "1\t2": "too few fields",
        "1 2 3": "too many fields",
        "21,5 4": "invalid x",
        ".5 4": "invalid x",
        "1e3 4": "invalid x",
        "1 -4": "invalid n",
        "1 4.0": "invalid n",
        "1 1234567890": "invalid n",
        "1 ٤": "invalid n",
        "1 4\n": "invalid n",
    }
    column_types = {"x": "double", "n": "int"}
    assert (
        collect_parse_outcomes(
            spark, expected, lambda df: parse_space_delimited_numbers(df, column_types)
        )
        == expected
    )


def test_parses_comma_separated_integers(spark):
    expected = {
        "1,-2": (1, -2),
        '"1",""': (1, None),
        ",": (None, None),
        "\N{BYTE ORDER MARK}3,4": (3, 4),
        "": SKIPPED,
        "\N{BYTE ORDER MARK}": SKIPPED,
        "A,B": SKIPPED,
        "\N{BYTE ORDER MARK}A,B,C": SKIPPED,
        " ": "too few fields",
        '1,"1,250"': "too many fields",
        "1, 2": "invalid b",
        '"1,2': "invalid a",
        "-,2": "invalid a",
        "n/a,2": "invalid a",
    }
    assert (
        collect_parse_outcomes(
            spark, expected, lambda df: parse_integer_csv(df, ("a", "b"), "A,")
        )
        == expected
    )
