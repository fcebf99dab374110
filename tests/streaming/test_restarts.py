"""Test streaming jobs with out-of-order and duplicate input, restarts and batch replays."""

import os
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tabwright.plans.churn import expected_sql as churn_sql
from tabwright.plans.churn import monitor
from tabwright.plans.churn.streams import serve_churn_requests, track_users
from tabwright.plans.requests.queries import request_sampling_stream
from tabwright.runtime import create_local_dataframe
from tabwright.sources.schemas import SCORING_REQUESTS
from tabwright.sources.tables import load_table, table_path, table_paths
from tabwright.streaming.keyed_table import KeyedTable
from tabwright.streaming.requests import log_request_sample
from tabwright.streaming.runner import StreamOptions
from tests.helpers import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.tables import write_incremental_files


def test_requests_are_processed_exactly_once_across_batches(spark, data_dir, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    weights_path = table_path(data_dir, "model_weights")
    for _ in write_incremental_files(data_dir, "scoring_requests", input_dir, 3):
        result = serve_churn_requests(spark, input_dir, weights_path, f"{tmp_path}/out")
    assert_matches_sql(result.predictions, churn_sql.CHURN_REQUEST_SCORES, data_dir)

    rejected_rows = collect_sorted_rows(result.rejects)
    assert len(set(rejected_rows)) == len(rejected_rows) > 0
    processed_df = result.predictions.select("request_id").union(
        result.rejects.select("request_id")
    )
    requests_df = load_table(spark, data_dir, "scoring_requests").filter(
        "endpoint = 'churn'"
    )
    assert set(processed_df.collect()) == set(
        requests_df.select("request_id").collect()
    )


def test_track_users_handles_out_of_order_events(spark, tiny_dir, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    options = StreamOptions(files_per_batch=1)
    for file_index in write_incremental_files(tiny_dir, "app_events", input_dir, 4):
        if file_index % 2:
            users_df = track_users(spark, input_dir, f"{tmp_path}/out", options=options)
    assert_matches_sql(users_df, churn_sql.CURRENT_USERS, tiny_dir)


def test_alerts_recover_after_crash_and_are_retracted_by_late_data(
    spark, data_dir, tmp_path, monkeypatch
):
    input_dir = f"{tmp_path}/inbox"
    original_upsert = KeyedTable.upsert
    paths = [
        input_dir,
        *table_paths(data_dir, "app_events", "model_weights"),
        f"{tmp_path}/out",
    ]
    settings = monitor.MonitorSettings(default_threshold=0.1)

    def fail_on_alerts_upsert(table, *args, **kwargs):
        if table.folder.endswith("alerts"):
            raise OSError("made up for the test: the storage is gone")
        original_upsert(table, *args, **kwargs)

    file_writer = write_incremental_files(data_dir, "scoring_requests", input_dir, 2)
    next(file_writer)
    initial_alerts = set(
        monitor.monitor_churn_requests(spark, *paths, settings)
        .drop("distance")
        .collect()
    )
    next(file_writer)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage is gone"
    ):
        patch.setattr(KeyedTable, "upsert", fail_on_alerts_upsert)
        monitor.monitor_churn_requests(spark, *paths, settings)
    alerts_df = monitor.monitor_churn_requests(spark, *paths, settings)

    expected_query = f"SELECT * FROM ({churn_sql.MONITOR_ALERTS}) WHERE distance > 0.1"
    assert_matches_sql(alerts_df, expected_query, data_dir)
    assert initial_alerts - set(alerts_df.drop("distance").collect())
    assert spark.read.parquet(f"{tmp_path}/out/rejects").count() > 0
    with pytest.raises(ValueError, match="cannot change on a restart"):
        monitor.monitor_churn_requests(
            spark, *paths, monitor.MonitorSettings(interval_seconds=60)
        )


def test_thresholds_can_differ_by_check_and_feature(spark):
    settings = monitor.MonitorSettings(thresholds={"feature_skew": {"a": 0.5}})
    df = create_local_dataframe(
        spark, [("a", 0.5), ("b", 0.5), ("c", None)], "feature string, distance double"
    )
    alerts = [
        settings.with_alerts(df, check).collect()
        for check in ("feature_skew", "feature_drift")
    ]
    assert [[row.alert for row in rows] for rows in alerts] == [
        [False, True, False],
        [True, True, False],
    ]


def test_request_sampling_is_independent_of_batch_boundaries(spark, data_dir, tmp_path):
    for _ in write_incremental_files(
        data_dir, "scoring_requests", f"{tmp_path}/inbox", 2
    ):
        sample_df = log_request_sample(spark, f"{tmp_path}/inbox", f"{tmp_path}/out")
    assert_same_rows(sample_df, request_sampling_stream(spark, data_dir))
    requests_df = (
        load_table(spark, data_dir, "scoring_requests")
        .select(sample_df.columns)
        .distinct()
    )
    assert sample_df.exceptAll(requests_df).isEmpty()
    assert sample_df.count() == pytest.approx(0.8 * requests_df.count(), rel=0.04)


def test_late_records_are_deduplicated_with_hourly_partition_pruning(spark, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    os.makedirs(input_dir)

    def ingest_file(file_index, days):
        rows = [
            (day, "x", *[datetime(2024, 3, day, tzinfo=UTC)] * 2, None) for day in days
        ]
        pq.write_table(
            create_local_dataframe(spark, rows, SCORING_REQUESTS).toArrow(),
            f"{input_dir}/{file_index}",
        )
        log_df = log_request_sample(spark, input_dir, f"{tmp_path}/out", rate=1)
        return [
            request_id
            for (request_id,) in collect_sorted_rows(log_df.select("request_id"))
        ]

    assert ingest_file(0, [10, 15, 15]) == [10, 15]
    assert ingest_file(1, [20]) == [10, 15, 20]
    # Inject a corrupt file that would fail any batch scanning this hourly partition.
    (sorted(tmp_path.glob("out/seen/hour=*"))[1] / "broken.parquet").write_bytes(
        b"PAR1"
    )
    assert ingest_file(2, [1, 10, 19, 20]) == [1, 10, 15, 19, 20]
    assert not list(tmp_path.glob("out/checkpoint/state/*"))
