"""Read labelled image datasets: a manifest of URIs and labels, and the files it references."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.joins import salted_join
from tabwright.runtime import materialize, create_local_dataframe
from tabwright.sources.thumbnails import STRIP_SCHEMA, stack_thumbnails
from tabwright.storage import qualify_path, run_folder

OK = "ok"
MALFORMED = "malformed"
MISSING_FILE = "missing_file"

# Joined rows contain entire files, so use a low threshold for salting skewed URIs.
LINES_PER_PARTITION = 5_000

_LOCATION_EXPR = "_metadata.file_path AS location"


def read_image_folder(spark: SparkSession, folder: str, uri_prefix: str) -> DataFrame:
    """Read all files under ``folder``; ``uri`` is ``uri_prefix`` plus the relative path."""
    files = _scan_folder(spark, "binaryFile", folder)
    # Spark lists empty files but returns no rows for them, so recover them from the listing.
    listing = create_local_dataframe(spark, zip(files.inputFiles()), "location string")
    empty_files = listing.select(_normalize_uri("location")).subtract(
        files.select("path")
    )
    all_files = files.select("path", "content").union(
        empty_files.withColumn("content", F.lit(b""))
    )
    relative_path = F.substr("path", F.lit(len(qualify_path(spark, folder) + "/") + 1))
    uri = F.concat(F.lit(uri_prefix), relative_path)
    return all_files.select(uri.alias("uri"), F.col("content").alias("file_bytes"))


def content_digest(file_bytes: Column | str) -> Column:
    return F.sha2(file_bytes, 256).alias("digest")


def extract_features_from_folder(
    spark: SparkSession,
    folder: str,
    describe: Callable[[Column], Column],
    trailer: int = 0,
) -> DataFrame:
    """Return the ``digest`` and ``features`` of each distinct image that Spark can decode.

    ``describe`` extracts features before the join, so decoded pixels are not shuffled. The last
    ``trailer`` bytes of each file are excluded from its digest.
    """
    digests = _read_digests(spark, folder, trailer)
    decoded = _read_decoded_images(spark, folder)
    features = decoded.select("location", describe(F.col("image")).alias("features"))
    return (
        digests.join(features, "location").drop("location").dropDuplicates(["digest"])
    )


def extract_features_from_bytes(
    files: DataFrame, describe: Callable[[Column], Column]
) -> DataFrame:
    """Like :func:`extract_features_from_folder`, but for images in a ``file_bytes`` column.

    Spark only decodes images from files, so the deduplicated contents are first staged in the
    shared folder. Per-file overhead dominates for thumbnails, so small PNGs are packed into strips.
    """
    spark = files.sparkSession
    contents = files.select("file_bytes").filter(F.length("file_bytes") > 0).distinct()
    hashed = contents.withColumn("digest", content_digest("file_bytes"))
    stacked = materialize(hashed.mapInArrow(stack_thumbnails, STRIP_SCHEMA))
    standalone = stacked.filter("parts IS NULL")
    strips = stacked.filter("parts IS NOT NULL")
    thumbnails = _split_strips(strips).select(
        "digest", describe(F.col("image")).alias("features")
    )
    return extract_features_from_folder(
        spark, _write_files(standalone), describe, trailer=1
    ).union(thumbnails)


def parse_manifest(lines: DataFrame) -> DataFrame:
    """Parse non-empty ``[use,]uri,label`` lines; ``uri`` and ``label`` are null if malformed."""
    fields = F.split("line_text", ",")
    uri, label = (F.try_element_at(fields, F.lit(index)) for index in (-2, -1))
    is_valid = F.size(fields).between(2, 3) & (uri != "") & (label != "")
    return lines.filter(F.col("line_text") != "").select(
        "line_id",
        F.when(is_valid, uri).alias("uri"),
        F.when(is_valid, label).alias("label"),
    )


def join_manifest_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Left-join a parsed manifest to ``files`` on ``uri`` and add a ``status`` column."""
    flagged_files = files.withColumn("_found", F.lit(True))
    joined = salted_join(
        manifest,
        flagged_files,
        ["uri"],
        "left",
        LINES_PER_PARTITION,
        spread_by=["line_id"],
    )
    status = (
        F.when(F.col("uri").isNull(), MALFORMED)
        .when(F.col("_found"), OK)
        .otherwise(MISSING_FILE)
    )
    file_columns = files.drop("uri").columns
    return joined.select(
        "line_id", status.alias("status"), "uri", "label", *file_columns
    )


def encode_base64(data: Column) -> Column:
    """Encode ``data`` as padded base64, removing the MIME line breaks that Spark inserts."""
    return F.replace(F.base64(data), F.lit("\r\n"))


def _write_files(contents: DataFrame) -> str:
    """Write one file per row and return the folder. Decoders ignore the trailing newline."""
    folder = run_folder(contents.sparkSession, "images")
    as_lines = contents.select(F.col("file_bytes").cast("string"))
    as_lines.write.option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep="\n"
    )
    return folder


def _split_strips(strips: DataFrame) -> DataFrame:
    """Decode the strips and return the ``digest`` and ``image`` of each thumbnail in them."""
    spark = strips.sparkSession
    folder = _write_files(strips)
    locations = _read_digests(spark, folder, trailer=1).dropDuplicates(["digest"])
    strip_parts = strips.select(content_digest("file_bytes"), "parts").join(
        locations, "digest"
    )
    # File size is a poor estimate of decoded size, so prevent Spark from broadcasting the images.
    joined = _read_decoded_images(spark, folder).join(
        strip_parts.hint("shuffle_hash"), "location"
    )
    stride = F.col("image.width") * F.col("image.nChannels")
    data = F.substring(
        "image.data", F.col("top") * stride + 1, F.col("height") * stride
    )
    image = F.col("image").withField("height", F.col("height")).withField("data", data)
    return joined.select("image", F.inline("parts")).select(
        "digest", image.alias("image")
    )


def _read_digests(spark: SparkSession, folder: str, trailer: int) -> DataFrame:
    content = F.expr(f"substring(content, 1, length(content) - {trailer:d})")
    return _scan_folder(spark, "binaryFile", folder).select(
        F.expr(_LOCATION_EXPR), content_digest(content)
    )


def _read_decoded_images(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _scan_folder(spark, "image", folder)
        .selectExpr(_LOCATION_EXPR, "image")
        .filter("image.height > 0")
    )


def _scan_folder(spark: SparkSession, kind: str, folder: str) -> DataFrame:
    return spark.read.format(kind).option("recursiveFileLookup", True).load(folder)


def _normalize_uri(uri: str) -> Column:
    """Percent-decode an ``inputFiles`` URI and drop any empty authority to match ``path``."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, "^([^:/]+):///", "$1:/").alias("path")
