import math

import pytest

from tabwright.runtime import default_settings
from tabwright.sources import text_files
from tests.helpers import assert_same_rows, collect_sorted_rows

# Synthetic strings that naive CSV handling would corrupt.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash",
        "\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "cr\rlf\r\n",
        "\ttab",
        "#hash",
        "null",
        "\\N",
        "NaN",
        "Île 霧",
        "x" * 50_000,
    ),
]


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, header):
    rows = [(text, index or None, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    df = spark.createDataFrame(rows, "first string, number long, last string").coalesce(
        2
    )
    text_files.write_csv(df, str(tmp_path), header)
    assert collect_sorted_rows(
        text_files.read_csv(spark, str(tmp_path), df.schema, header)
    ) == collect_sorted_rows(df)


def test_single_line_csv_with_strings_is_split_across_partitions(spark, tmp_path):
    rows = [(text, index) for index, text in enumerate(EDGE_CASE_TEXTS[:-1] * 20)]
    df = spark.createDataFrame(rows, "text string, number long").coalesce(1)
    single_line_df = df.filter(~df.text.contains("\n").eqNullSafe(True))
    assert text_files.has_no_line_breaks(
        single_line_df
    ) and not text_files.has_no_line_breaks(df)
    text_files.write_csv(single_line_df, str(tmp_path))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual_df = text_files.read_csv(
            spark, str(tmp_path), df.schema, single_line=True
        )
        assert actual_df.selectExpr("spark_partition_id()").distinct().count() > 3
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(single_line_df)


def test_json_lines_round_trip_preserves_edge_case_strings(spark, tmp_path):
    df = spark.createDataFrame([(text,) for text in EDGE_CASE_TEXTS], "text string")
    assert collect_sorted_rows(
        text_files.write_json_lines(df, str(tmp_path))
    ) == collect_sorted_rows(df)


def test_single_column_csv_preserves_nulls_and_special_floats(spark, tmp_path):
    values = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 5e-324, None]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    text_files.write_csv(df, str(tmp_path))
    assert_same_rows(text_files.read_csv(spark, str(tmp_path), "x double"), df)


def test_read_csv_infers_types_without_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,word\n1,x\n", encoding="utf-8-sig")
    assert text_files.read_csv(spark, str(tmp_path)).dtypes == [
        ("n", "int"),
        ("word", "string"),
    ]


def test_read_csv_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n\n1\nmany\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        text_files.read_csv(spark, str(tmp_path), "n int").collect()


@pytest.mark.parametrize("schema", ["n int, m int", "n string, m int"])
def test_header_validation_handles_bom_and_crlf(spark, tmp_path, schema):
    (tmp_path / "right.csv").write_bytes("N,m\r\n1,2\r\n".encode("utf-8-sig"))
    (tmp_path / "swapped.csv").write_text("m,n\n2,1\n")
    assert text_files.read_csv(spark, f"{tmp_path}/right.csv", schema).first().m == 2
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        text_files.read_csv(spark, f"{tmp_path}/swapped.csv", schema).collect()


def test_join_by_position_aligns_rows_across_files_splits_and_boms(spark, tmp_path):
    (tmp_path / "x").mkdir()
    for part in range(12):
        lines = ["x", *map(str, range(part * 100, part * 100 + 100))]
        (tmp_path / "x" / f"part{part}.csv").write_text(
            "\n".join(lines), encoding="utf-8-sig"
        )
    (tmp_path / "y.csv").write_text("\n".join(["y", *map(str, range(1200))]))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        joined_df = text_files.join_by_position(
            text_files.read_csv(spark, f"{tmp_path}/x", "x int"),
            text_files.read_csv(spark, f"{tmp_path}/y.csv", "y int"),
        )
    assert collect_sorted_rows(joined_df) == [(n, n) for n in range(1200)]


def test_join_by_position_is_independent_of_file_name_length(spark, tmp_path):
    files_by_column = {
        "x": ["00_north", "01_east", "2_far_south", "10_w"],
        "y": ["00", "01", "02", "10"],
    }
    for column, files in files_by_column.items():
        (tmp_path / column).mkdir()
        for index, name in enumerate(files):
            (tmp_path / column / f"{name}.csv").write_text(f"{column}\n{index}\n")
    dfs = [
        text_files.read_csv(spark, f"{tmp_path}/{name}", f"{name} int")
        for name in files_by_column
    ]
    assert collect_sorted_rows(text_files.join_by_position(*dfs)) == [
        (n, n) for n in range(4)
    ]


def test_join_by_position_raises_on_row_count_mismatch(spark, tmp_path):
    (tmp_path / "x.csv").write_text("x\n1\n2\n")
    (tmp_path / "y.csv").write_text("y\n1\n")
    dfs = [
        text_files.read_csv(spark, f"{tmp_path}/{name}.csv", f"{name} int")
        for name in "xy"
    ]
    with pytest.raises(ValueError, match="2 feature rows with 1 label rows"):
        text_files.join_by_position(*dfs)
