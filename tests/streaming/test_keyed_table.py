import pytest
from pyspark.sql import functions as F

from tabwright.runtime import create_local_dataframe
from tabwright.streaming.keyed_table import SNAPSHOT_INTERVAL, KeyedTable
from tests.helpers import collect_sorted_rows

SCHEMA = "key string, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/table", SCHEMA, ["key"])


def create_changes_df(spark, **amounts):
    return create_local_dataframe(spark, amounts.items(), SCHEMA)


def test_upsert_keeps_latest_version_and_reinserts_deleted_keys(spark, table):
    assert collect_sorted_rows(table.read()) == []
    table.upsert(create_changes_df(spark, a=1, b=1, c=1), 0)
    table.upsert(
        create_changes_df(spark, a=2, b=0, d=0), 1, remove=F.col("amount") == 0
    )
    assert collect_sorted_rows(table.read()) == [("a", 2), ("c", 1)]
    table.upsert(create_changes_df(spark, b=3), 2)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 3), ("c", 1)]


def test_add_is_idempotent_on_batch_replay(spark, table):
    table.add(create_changes_df(spark, a=1, b=1), 0)
    for _ in range(2):
        table.add(create_changes_df(spark, a=10, c=10), 1)
    assert collect_sorted_rows(table.read()) == [("a", 11), ("b", 1), ("c", 10)]


def test_read_ignores_uncommitted_batch(spark, table, tmp_path):
    table.upsert(create_changes_df(spark, a=1), 0)
    # Simulate the partial output of an interrupted write.
    (tmp_path / "table" / "1").mkdir()
    (tmp_path / "table" / "1" / "part-0.parquet").write_bytes(b"PAR1")
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_read_starts_from_latest_snapshot(spark, table):
    table.upsert(create_changes_df(spark, a=1, b=1, c=1), 0)
    table.upsert(create_changes_df(spark, b=0), 1, remove=F.lit(True))
    for batch_id in range(2, SNAPSHOT_INTERVAL + 1):
        table.upsert(create_changes_df(spark, c=batch_id), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("c", SNAPSHOT_INTERVAL)]
    assert all(
        f"/table/{SNAPSHOT_INTERVAL}/" in path for path in table.read().inputFiles()
    )
