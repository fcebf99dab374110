import pytest

from tabwright.sources.schemas import NAMED_FILE_LINES
from tabwright.sources.tables import (
    Namespace,
    load_table,
    read_source,
    run_sql,
    write_table,
)
from tabwright.storage import generate_run_name
from tests.helpers import collect_sorted_rows


def test_glob_pattern_reads_matching_shards_as_one_table(spark, tmp_path):
    for day, name in enumerate(["events_20240101", "events_20240102", "backup"]):
        spark.range(day, day + 1).write.parquet(f"{tmp_path}/{name}")
    assert collect_sorted_rows(
        read_source(spark, f"{tmp_path}/events_*", "id bigint")
    ) == [(0,), (1,)]


def test_read_source_supports_catalog_tables_csv_and_text(spark, tmp_path):
    spark.range(1).selectExpr("'spare' AS extra", "7 AS n").createOrReplaceTempView(
        "numbers"
    )
    (tmp_path / "a.csv").write_text("n\n\n7\n")
    assert collect_sorted_rows(read_source(spark, "table:numbers", "n bigint")) == [
        (7,)
    ]
    assert collect_sorted_rows(read_source(spark, f"csv:{tmp_path}", "n bigint")) == [
        (7,)
    ]
    lines = collect_sorted_rows(
        read_source(spark, f"text:{tmp_path}", NAMED_FILE_LINES)
    )
    assert lines == [(1, "a.csv", "n"), (2, "a.csv", ""), (3, "a.csv", "7")]


def test_read_source_raises_on_missing_columns(spark, tmp_path):
    spark.range(1).toDF("ID").write.parquet(f"{tmp_path}/ids")
    with pytest.raises(ValueError, match=r"lacks the columns \['name'\]"):
        read_source(spark, f"{tmp_path}/ids", "id bigint, name string")


def test_write_table_overwrites_only_its_own_output(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/ours")
    assert write_table(spark.range(2), f"{tmp_path}/ours").count() == 2
    spark.range(3).write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError):
        write_table(spark.range(2), f"{tmp_path}/theirs")
    assert spark.read.parquet(f"{tmp_path}/theirs").count() == 3


def test_replace_table_overwrites_files_from_interrupted_run(spark, tmp_path):
    write_table(spark.range(99), f"{tmp_path}/a space/numbers")
    name = generate_run_name("test")
    for row_count in (3, 2):
        namespace = Namespace(spark, name, f"{tmp_path}/a space")
        namespace.replace_table("numbers", spark.range(row_count))
        namespace.replace_view("latest", "numbers")
        assert spark.table(f"{name}.latest").count() == row_count
    assert spark.read.parquet(f"{tmp_path}/a space/numbers").count() == 2


def test_run_sql_binds_parameters_to_prevent_injection(spark, tiny_dir):
    sql = "WITH late AS (SELECT * FROM web_sessions WHERE visit_date > :day) SELECT * FROM late"
    expected_df = load_table(spark, tiny_dir, "web_sessions").filter(
        "visit_date > '20170101'"
    )
    assert (
        run_sql(spark, sql, tiny_dir, {"day": "20170101"}).count()
        == expected_df.count()
    )
    assert run_sql(spark, sql, tiny_dir, {"day": "9' OR '1' = '1"}).isEmpty()
