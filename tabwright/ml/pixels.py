"""Fixed-length colour features extracted from images on the executors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_GRID_SIZE = 3
_COLOUR_LEVELS = 4
FEATURE_COUNT = 3 * _GRID_SIZE**2 + _COLOUR_LEVELS**3

# Decodes file bytes to an 8-bit RGB array (height, width, 3), or returns None for a non-image.
Decoder = Callable[[bytes], np.ndarray | None]


def colour_features(image: Column) -> Column:
    """Return mean colours on a coarse grid, then a colour histogram, for a Spark image column."""

    @F.arrow_udf("array<double>")
    def featurise_images(
        heights: pa.Array, widths: pa.Array, data: pa.Array
    ) -> pa.Array:
        features = []
        for height, width, pixel_bytes in zip(
            heights.to_pylist(), widths.to_pylist(), data
        ):
            pixels = np.frombuffer(pixel_bytes.as_buffer(), np.uint8).reshape(
                height, width, -1
            )
            # Spark decodes images as single-channel greyscale, BGR or BGRA.
            features.append(
                _extract_colour_features(
                    pixels[..., [2, 1, 0] if pixels.shape[2] > 1 else [0] * 3]
                )
            )
        return pa.array(features, pa.list_(pa.float64()))

    return featurise_images(image["height"], image["width"], image["data"])


def decoded_colour_features(file_bytes: Column, decoder: Decoder) -> Column:
    """Compute :func:`colour_features` with a custom decoder, returning null for non-images."""

    @F.arrow_udf("array<double>")
    def featurise_files(files: pa.Array) -> pa.Array:
        decoded = (decoder(data.as_py() or b"") for data in files)
        features = [
            None if pixels is None else _extract_colour_features(pixels)
            for pixels in decoded
        ]
        return pa.array(features, pa.list_(pa.float64()))

    return featurise_files(file_bytes)


def _extract_colour_features(pixels: np.ndarray) -> np.ndarray:
    if min(pixels.shape[:2]) < _GRID_SIZE:
        pixels = pixels.repeat(_GRID_SIZE, axis=0).repeat(_GRID_SIZE, axis=1)
    pooled = pixels / 255
    for axis in (0, 1):
        edges = np.arange(_GRID_SIZE + 1) * pixels.shape[axis] // _GRID_SIZE
        pooled = np.add.reduceat(pooled, edges[:-1]) / np.diff(edges)[:, None, None]
        pooled = pooled.swapaxes(0, 1)
    colour_bins = (pixels // (256 // _COLOUR_LEVELS)).reshape(
        -1, 3
    ) @ _COLOUR_LEVELS ** np.arange(3)
    histogram = np.bincount(colour_bins, minlength=_COLOUR_LEVELS**3) / len(colour_bins)
    return np.concatenate([pooled.ravel(), np.sqrt(histogram)])
