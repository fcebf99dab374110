"""Jobs that process a manifest of labeled images.

``files`` is the path of a table with ``uri`` and ``file_bytes`` columns. If ``uri_prefix`` is set,
it is a directory of image files instead, and each URI is the prefix plus the file's relative path.

By default Spark decodes the images (PNG, JPEG, GIF, BMP and TIFF). Its image reader only accepts
files, so bytes from a table or request are first staged as files unless a ``decoder`` is provided.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.probability import class_log_loss
from tabwright.functions.randomness import DEFAULT_SEED
from tabwright.ml.labels import LABEL_INDEX, LabelIndex
from tabwright.ml.pixels import Decoder, colour_features, decoded_colour_features
from tabwright.ml.reports import write_report
from tabwright.ml.stages import (
    VECTOR_COLUMN,
    FeatureVector,
    load_pipeline,
    nominal,
    save_and_reload,
)
from tabwright.operators.joins import lookup_join
from tabwright.operators.metrics import accuracy, confusion_counts
from tabwright.operators.splits import (
    TRAIN_VALIDATION_BOUNDARIES,
    filter_by_split,
    assign_exact_splits,
)
from tabwright.runtime import (
    materialize,
    parallel_map,
    run_concurrently,
    ensure_min_partitions,
)
from tabwright.sources.images import (
    OK,
    encode_base64,
    content_digest,
    extract_features_from_bytes,
    extract_features_from_folder,
    join_manifest_files,
    parse_manifest,
    read_image_folder,
)
from tabwright.sources.schemas import IMAGE_FILES, TEXT_LINES
from tabwright.sources.tables import read_source, write_table
from tabwright.sources.text_files import write_json_lines

UNREADABLE_REASON = "unreadable_image"

_REQUEST_LINES_SCHEMA = "line_id bigint, instances array<struct<content: string>>"


def write_image_requests(
    spark: SparkSession,
    manifest: str,
    files: str,
    folder: str,
    uri_prefix: str | None = None,
) -> DataFrame:
    """Write a base64 JSON request for each well-formed manifest line whose file exists.

    Rejected lines are written to ``folder/report``. Returns the union of both outputs, read back
    from storage.
    """
    manifest_df, files_df = _read_inputs(spark, manifest, files, uri_prefix)
    joined_df = join_manifest_files(manifest_df, files_df)
    is_ok = F.col("status") == OK
    instances = F.array(F.struct(encode_base64(F.col("file_bytes")).alias("content")))
    payloads_df = (
        joined_df.filter(is_ok).withColumn("instances", instances).drop("file_bytes")
    )
    requests_df, rejected_df = run_concurrently(
        spark,
        lambda: write_json_lines(payloads_df, f"{folder}/requests"),
        lambda: write_table(
            joined_df.filter(~is_ok).drop("file_bytes"), f"{folder}/report"
        ),
    )
    valid_df = requests_df.withColumn("content", F.col("instances")[0]["content"]).drop(
        "instances"
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True)


def train_image_classifier(
    spark: SparkSession,
    manifest: str,
    files: str,
    folder: str,
    uri_prefix: str | None = None,
    penalties: Sequence[float] = (0.001, 0.01, 0.1),
    seed: int = DEFAULT_SEED,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Train a classifier on color features and predict a label for each usable manifest line.

    Labels are trimmed and lowercased. The 80/10/10 split is keyed on the content digest, so
    duplicate images cannot leak across splits. The L2 penalty is selected from ``penalties`` by
    validation log loss. Lines without a readable image are written to ``folder/skipped``.
    """
    manifest_df, files_df = _read_inputs(spark, manifest, files, uri_prefix)
    features_df = _extract_features(
        files_df, decoder, None if uri_prefix is None else files
    )
    images_df = _import_photos(manifest_df, features_df, folder)
    label_index = LabelIndex.fit(images_df, "label", order="line_id")
    class_names = label_index.names()
    dataset_df = assign_exact_splits(
        label_index.attach(images_df),
        ["digest"],
        TRAIN_VALIDATION_BOUNDARIES,
        "test",
        seed,
    )

    classifier = _select_best_classifier(
        FeatureVector().transform(dataset_df), len(class_names), penalties
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=class_names
    )
    model = save_and_reload(
        [FeatureVector(), classifier, label_converter], f"{folder}/model"
    )

    predictions_df = model.transform(dataset_df).drop(
        "features", VECTOR_COLUMN, "rawPrediction"
    )
    report = write_report(
        predictions_df,
        folder,
        accuracy=accuracy(LABEL_INDEX),
        log_loss=_mean_log_loss(),
    )
    test_df = filter_by_split(report.predictions, "test")
    write_table(
        confusion_counts(test_df, LABEL_INDEX, "prediction"), f"{folder}/confusion"
    )
    return report.with_metric("test", "accuracy").select(
        "line_id",
        "uri",
        "label",
        "split",
        "predicted_label",
        _confidence(),
        "test_accuracy",
    )


def label_image_requests(
    spark: SparkSession,
    requests: str,
    model: str,
    folder: str,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Score base64 image requests in JSON Lines format with a saved classifier.

    Instances that cannot be decoded as images get a null label and confidence.
    """
    instances_df = spark.read.json(requests, _REQUEST_LINES_SCHEMA).select(
        "line_id", F.posexplode("instances.content").alias("instance_index", "content")
    )
    binary_df = instances_df.withColumn(
        "file_bytes", F.try_to_binary("content", F.lit("base64"))
    )
    features_df = materialize(
        _extract_features(binary_df.drop("content"), decoder).drop("digest")
    )
    is_readable = F.col("features").isNotNull()
    scored_df = load_pipeline(model).transform(features_df.filter(is_readable))
    predictions_df = scored_df.select(
        "line_id", "instance_index", "predicted_label", _confidence()
    )
    unreadable_df = features_df.filter(~is_readable).drop("features")
    return write_table(
        predictions_df.unionByName(unreadable_df, allowMissingColumns=True),
        f"{folder}/labels",
    )


def _read_inputs(
    spark: SparkSession, manifest: str, files: str, uri_prefix: str | None
) -> tuple[DataFrame, DataFrame]:
    manifest_df = parse_manifest(read_source(spark, manifest, TEXT_LINES))
    if uri_prefix is None:
        return manifest_df, read_source(spark, files, IMAGE_FILES)
    return manifest_df, read_image_folder(spark, files, uri_prefix)


def _extract_features(
    files: DataFrame, decoder: Decoder | None, source_folder: str | None = None
) -> DataFrame:
    """Replace ``file_bytes`` with ``digest`` and ``features`` (null for unreadable images)."""
    hashed_df = files.withColumn("digest", content_digest("file_bytes"))
    if decoder:
        features = decoded_colour_features(F.col("file_bytes"), decoder)
        return (
            ensure_min_partitions(hashed_df)
            .withColumn("features", features)
            .drop("file_bytes")
        )
    if source_folder:
        features_df = extract_features_from_folder(
            files.sparkSession, source_folder, colour_features
        )
    else:
        features_df = extract_features_from_bytes(files, colour_features)
    return lookup_join(hashed_df.drop("file_bytes"), features_df, ["digest"], "left")


def _import_photos(
    manifest_df: DataFrame, features_df: DataFrame, folder: str
) -> DataFrame:
    joined_df = materialize(join_manifest_files(manifest_df, features_df))
    is_usable = F.col("features").isNotNull()
    status = F.col("status")
    reason = F.when(status == OK, UNREADABLE_REASON).otherwise(status).alias("reason")
    write_table(
        joined_df.filter(~is_usable).select("line_id", "uri", reason),
        f"{folder}/skipped",
    )
    return joined_df.filter(is_usable).withColumn("label", F.lower(F.trim("label")))


def _select_best_classifier(
    dataset_df: DataFrame, num_classes: int, penalties: Sequence[float]
) -> LogisticRegressionModel:
    target = nominal(F.col(LABEL_INDEX), "target", max(num_classes, 2))
    train_df = filter_by_split(dataset_df, "train").select(VECTOR_COLUMN, target)
    validation_df = filter_by_split(dataset_df, "validation")

    def fit_and_evaluate(penalty: float) -> tuple[float, LogisticRegressionModel]:
        model = LogisticRegression(
            featuresCol=VECTOR_COLUMN,
            labelCol="target",
            family="multinomial",
            regParam=penalty,
            tol=1e-4,
        ).fit(train_df)
        return (
            model.transform(validation_df).agg(_mean_log_loss()).first()[0] or 0.0,
            model,
        )

    candidates = parallel_map(dataset_df.sparkSession, fit_and_evaluate, penalties)
    return min(candidates, key=lambda candidate: candidate[0])[1]


def _mean_log_loss() -> Column:
    return F.avg(class_log_loss(F.col(LABEL_INDEX), vector_to_array("probability")))


def _confidence() -> Column:
    return F.array_max(vector_to_array("probability")).alias("confidence")
