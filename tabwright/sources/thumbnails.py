"""Pack small PNG images into vertical strips so that Spark can decode hundreds per file."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa

STRIP_SCHEMA = (
    "file_bytes binary, parts array<struct<digest: string, top: int, height: int>>"
)

_STRIP_BYTES = 128 * 2**10
_THUMBNAIL_BYTES = _STRIP_BYTES // 2
_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Keyed by the last five IHDR bytes: non-interlaced 8-bit greyscale or RGB, with optional alpha.
_CHANNELS_BY_PNG_FORMAT = {
    bytes([8, kind, 0, 0, 0]): count for kind, count in {0: 1, 2: 3, 4: 2, 6: 4}.items()
}
_PART_ARROW_TYPE = pa.struct(
    {"digest": pa.string(), "top": pa.int32(), "height": pa.int32()}
)
_STRIP_ARROW_SCHEMA = pa.schema(
    {"file_bytes": pa.binary(), "parts": pa.list_(_PART_ARROW_TYPE)}
)


def stack_thumbnails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack ``digest`` and ``file_bytes`` rows into strips, with each image's offset in ``parts``.

    Files other than small, intact PNGs in a supported format pass through with null ``parts``.
    """
    for batch in batches:
        files, images_by_layout = [], defaultdict(list)
        for digest, data in zip(
            batch["digest"].to_pylist(), batch["file_bytes"].to_pylist()
        ):
            if scanlines := _extract_compressed_scanlines(data):
                images_by_layout[data[16:20], data[24:29]].append((digest, *scanlines))
            else:
                files.append({"file_bytes": data})
        for (width, png_format), images in images_by_layout.items():
            files += _build_strips(width, png_format, images)
        yield pa.RecordBatch.from_pylist(files, _STRIP_ARROW_SCHEMA)


def _extract_compressed_scanlines(data: bytes) -> tuple[bytes, int] | None:
    """Return a PNG's compressed scanlines and bytes per scanline, or ``None`` if not stackable."""
    channels = _CHANNELS_BY_PNG_FORMAT.get(data[24:29])
    if not channels or not data.startswith(_PNG_SIGNATURE + b"\0\0\0\rIHDR"):
        return None
    width, height = struct.unpack_from(">II", data, 16)
    stride = 1 + width * channels
    if not width or not 0 < stride * height <= _THUMBNAIL_BYTES:
        return None
    start, compressed = 33, b""
    while (chunk_type := data[start + 4 : start + 8]) != b"IEND":
        end = start + 8 + int.from_bytes(data[start : start + 4])
        if chunk_type == b"IDAT":
            compressed += data[start + 8 : end]
        elif compressed or chunk_type == b"tRNS" or not chunk_type[:1].islower():
            return None
        start = end + 4
    decompressor = zlib.decompressobj()
    try:
        scanlines = decompressor.decompress(compressed, stride * height + 1)
    except zlib.error:
        return None
    is_valid = (
        decompressor.eof
        and len(scanlines) == stride * height
        and max(scanlines[::stride]) <= 4
    )
    return (compressed, stride) if is_valid else None


def _build_strips(
    width: bytes, png_format: bytes, images: list[tuple[str, bytes, int]]
) -> Iterator[dict]:
    buffer, parts = bytearray(), []
    for count, (digest, compressed, stride) in enumerate(images, 1):
        # Insert a zero scanline: PNG filters may use the row above, which is zero for the first row.
        buffer += bytes(stride)
        scanlines = zlib.decompress(compressed)
        parts.append(
            {
                "digest": digest,
                "top": len(buffer) // stride,
                "height": len(scanlines) // stride,
            }
        )
        buffer += scanlines
        if len(buffer) >= _STRIP_BYTES or count == len(images):
            header = width + (len(buffer) // stride).to_bytes(4) + png_format
            chunks = [b"IHDR" + header, b"IDAT" + zlib.compress(buffer, 1), b"IEND"]
            framed = [
                (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
            ]
            yield {"file_bytes": _PNG_SIGNATURE + b"".join(framed), "parts": parts}
            buffer, parts = bytearray(), []
