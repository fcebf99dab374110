import struct
import zlib

import numpy as np
from pyspark.sql import functions as F

from tabwright.ml.pixels import FEATURE_COUNT, colour_features, decoded_colour_features
from tabwright.sources import images
from tabwright.sources.images import (
    content_digest,
    extract_features_from_bytes,
    extract_features_from_folder,
)


def encode_png(pixels, colour_type, palette=b""):
    """Encode pixels as a PNG byte by byte, cycling through the five scanline filter types."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels.astype(int), [(1, 0), (1, 0), (0, 0)])
    scanlines = bytearray()
    for y in range(height):
        scanlines.append(y % 5)
        for x, channel in np.ndindex(width, channels):
            (up_left, up), (left, current) = padded[y : y + 2, x : x + 2, channel]
            paeth = min(
                (left, up, up_left),
                key=lambda neighbour: abs(left + up - up_left - neighbour),
            )
            scanlines.append(
                (current - [0, left, up, (left + up) // 2, paeth][y % 5]) % 256
            )
    compressed = zlib.compress(scanlines)
    header = struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
    chunks = [
        b"IHDR" + header,
        *[b"PLTE" + palette] * bool(palette),
        b"IDAT" + compressed,
        b"IEND",
    ]
    framed_chunks = [
        struct.pack(">I", len(c) - 4) + c + struct.pack(">I", zlib.crc32(c))
        for c in chunks
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def make_random_pixels(*shape):
    return np.random.default_rng(0).integers(0, 256, shape, dtype=np.uint8)


def collect_features(spark, files):
    df = spark.createDataFrame(list(enumerate(files)), "number int, file_bytes binary")
    digests_df = df.select("number", content_digest("file_bytes"))
    features_df = digests_df.join(
        extract_features_from_bytes(df, colour_features), "digest", "left"
    )
    return [row.features for row in features_df.orderBy("number").collect()]


def test_spark_and_custom_decoders_produce_same_features(spark):
    rgba = make_random_pixels(11, 7, 4)
    indexes = make_random_pixels(11, 7, 1)
    palette = make_random_pixels(256, 3)
    files = [encode_png(rgba, 6), encode_png(rgba[..., :3], 2)]
    files.append(encode_png(indexes, 3, palette.tobytes()))
    raw_rgb_rows = [
        (rgb.tobytes(),)
        for rgb in (rgba[..., :3], rgba[..., :3], palette[indexes[..., 0]])
    ]

    def decode(data):
        return np.frombuffer(data, np.uint8).reshape(11, 7, 3) if data else None

    df = spark.createDataFrame([*raw_rgb_rows, (None,)], "data binary")
    expected = [
        row[0]
        for row in df.select(decoded_colour_features(F.col("data"), decode)).collect()
    ]
    assert collect_features(spark, [*files, None]) == expected


def test_features_are_fixed_length_and_null_for_invalid_files(spark):
    red_png = encode_png(np.array([[[255, 0, 0]]]), 2)
    rgb_png = encode_png(make_random_pixels(20, 31, 3), 2)
    grey_png = encode_png(make_random_pixels(4, 2, 1), 0)
    # Synthetic invalid inputs: empty, non-PNG and truncated files.
    files = [
        red_png,
        rgb_png,
        grey_png,
        None,
        b"",
        b"GIF89a",
        rgb_png[:20],
        rgb_png[:400],
    ]
    red_features, rgb_features, grey_features, *invalid_features = collect_features(
        spark, files
    )
    assert len(red_features) == len(rgb_features) == len(grey_features) == FEATURE_COUNT
    assert red_features[:27] == [1, 0, 0] * 9
    assert invalid_features == [None] * 5


def test_packing_thumbnails_into_shared_files_preserves_features(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(1)
    channels_by_colour_type = {0: 1, 2: 3, 4: 2, 6: 4}
    files = [
        encode_png(rng.integers(0, 256, (height, width, channels)), colour_type)
        for colour_type, channels in channels_by_colour_type.items()
        for width in (2, 5)
        for height in range(1, 7)
    ]
    # Synthetic cases: each filter type and an unknown one on the first scanline, plus an extra scanline.
    for scanlines in [*(bytes([n]) + rng.bytes(6) for n in range(6)), bytes(14)]:
        chunk = b"IDAT" + zlib.compress(scanlines)
        framed_chunk = (
            struct.pack(">I", len(chunk) - 4)
            + chunk
            + struct.pack(">I", zlib.crc32(chunk))
        )
        files.append(files[12][:33] + framed_chunk + files[12][-12:])
    (tmp_path / "apart").mkdir()
    for i, data in enumerate(files):
        (tmp_path / "apart" / f"{i}.png").write_bytes(data)
    expected = sorted(
        extract_features_from_folder(
            spark, f"{tmp_path}/apart", colour_features
        ).collect()
    )

    staging_dirs = (f"{tmp_path}/staged/{i}" for i in range(9))
    monkeypatch.setattr(images, "run_folder", lambda *_: next(staging_dirs))
    df = spark.createDataFrame(list(zip(files)), "file_bytes binary").coalesce(1)
    assert (
        sorted(extract_features_from_bytes(df, colour_features).collect()) == expected
    )
    assert len(expected) >= 53 and len(list(tmp_path.glob("staged/*/part-*"))) <= 36


def test_reads_jpeg_from_folder_and_table(spark, tmp_path):
    (tmp_path / "blue.png").write_bytes(
        encode_png(np.full((16, 16, 3), [20, 90, 220]), 2)
    )
    image_io = spark._jvm.javax.imageio.ImageIO
    java_file = spark._jvm.java.io.File
    image_io.write(
        image_io.read(java_file(f"{tmp_path}/blue.png")),
        "jpg",
        java_file(f"{tmp_path}/blue.jpg"),
    )
    first, second = extract_features_from_folder(
        spark, str(tmp_path), colour_features
    ).collect()
    (table_features,) = collect_features(spark, [(tmp_path / "blue.jpg").read_bytes()])
    np.testing.assert_allclose(
        [first.features, table_features], [second.features] * 2, atol=0.02
    )
