import base64

from tabwright.plans.images import photos, queries
from tabwright.plans.images.expected_sql import IMAGE_REQUESTS
from tabwright.runtime import default_settings
from tabwright.sources.images import join_manifest_files
from tests.helpers import collect_sorted_rows, run_duckdb
from tests.tables import read_table


def test_builds_requests_from_text_manifest_and_image_directory(spark, tmp_path):
    # Synthetic test data: non-image bytes and a manifest that includes invalid lines.
    file_bytes = bytes(range(256)) * 2
    manifest_lines = [
        *(
            "x://a/b c.png,rose",
            "",
            "test,x://a/b c.png, rose",
            "x://a/B c.png,rose",
            "u,",
        ),
        *("a,b,c,d", "x://a/é +%.png,void"),
    ]
    (tmp_path / "files" / "a").mkdir(parents=True)
    (tmp_path / "files" / "a" / "b c.png").write_bytes(file_bytes)
    (tmp_path / "files" / "a" / "é +%.png").touch()
    (tmp_path / "manifest.csv").write_text("\n".join(manifest_lines))
    requests_df = photos.write_image_requests(
        spark,
        f"text:{tmp_path}/manifest.csv",
        f"{tmp_path}/files",
        f"{tmp_path}/out",
        "x://",
    )
    encoded = base64.b64encode(file_bytes).decode()
    assert collect_sorted_rows(requests_df) == [
        (1, "ok", "x://a/b c.png", "rose", encoded),
        (3, "ok", "x://a/b c.png", " rose", encoded),
        (4, "missing_file", "x://a/B c.png", "rose", None),
        (5, "malformed", None, None, None),
        (6, "malformed", None, None, None),
        (7, "ok", "x://a/é +%.png", "void", ""),
    ]


def test_join_distributes_skewed_uri_from_single_partition_manifest(spark):
    manifest_df = spark.range(0, 100_000, numPartitions=1)
    manifest_df = manifest_df.selectExpr(
        "id AS line_id", "if(id < 0, 'b', 'a') AS uri", "'x' AS label"
    )
    files_df = spark.createDataFrame([("a", b"bytes")], "uri string, file_bytes binary")
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_manifest_files(manifest_df, files_df).selectExpr(
            "status", "spark_partition_id() AS task"
        )
        partition_sizes = joined_df.groupBy("status", "task").count().toPandas()
    assert (
        set(partition_sizes.status) == {"ok"}
        and partition_sizes["count"].max() < partition_sizes["count"].sum() / 2
    )


def test_classifier_meets_holdout_accuracy_and_keeps_duplicates_in_same_split(
    spark, data_dir
):
    scores = queries.image_classifier_job(spark, data_dir).toPandas()
    holdout = scores[scores.split != "train"]
    assert abs(len(holdout) - 0.2 * len(scores)) <= 3
    assert (holdout.predicted_label == holdout.label).mean() > 0.75
    assert scores.confidence.between(0, 1).all()
    scores_with_bytes = scores.merge(
        read_table(data_dir, "image_files").to_pandas(), on="uri"
    )
    assert scores_with_bytes.groupby("file_bytes").split.nunique().max() == 1


def test_request_predictions_match_manifest_labels(spark, data_dir):
    predictions = queries.image_request_labels(spark, data_dir).toPandas()
    requests = run_duckdb(IMAGE_REQUESTS, data_dir).to_pandas().query("status == 'ok'")
    joined = predictions.merge(requests, on="line_id")
    assert len(joined) == len(predictions) == len(requests)
    assert (joined.predicted_label == joined.label).mean() > 0.9
    assert (joined.predicted_label.isna() == joined.confidence.isna()).all()
