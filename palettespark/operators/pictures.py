"""Lossless pictures of quantized images: one PNG (8-bit RGB) per image.

The pixels of an image are never gathered in one place. Each image is cut into
bands of ``band_pixels`` successive pixels, however wide it is; every band is laid
out as PNG scanlines and deflated on its own (a full flush leaves the compressed
band byte-aligned and independent), in parallel across the cluster. A second,
small step orders the compressed bands of an image, joins them into one zlib
stream (header, bands, an empty final block, the combined Adler-32) and wraps
it in the PNG chunks. Only compressed bytes - one row per band - meet in the
per-image step.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palettespark.operators.kmeans import GID, pack_blocks

DEFAULT_BAND_PIXELS = 1 << 18
ADLER_MOD = 65521
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
ZLIB_HEADER = b"\x78\x01"          # deflate, 32 KiB window, no preset dictionary
EMPTY_FINAL_BLOCK = b"\x03\x00"    # a final fixed-Huffman block holding only end-of-block


def channel_byte(v: F.Column) -> F.Column:
    """A coordinate in thousandths as a 0-255 byte: clamped to [0, 1], times 255, floored."""
    return F.floor(F.greatest(F.least(v, F.lit(1)), F.lit(0)) * F.lit(255)).cast("int")


def adler_concat(a1: int, a2: int, len2: int) -> int:
    """Adler-32 of two byte strings joined, from their own checksums and the second's length.

    Adler-32 is (B << 16) | A with A = 1 + sum of bytes and B = sum of the running
    A's. Running through the second part with A offset by (A1 - 1) adds
    len2 * (A1 - 1) to its B.
    """
    lo1, hi1 = a1 & 0xFFFF, a1 >> 16
    lo2, hi2 = a2 & 0xFFFF, a2 >> 16
    lo = (lo1 + lo2 - 1) % ADLER_MOD
    hi = (hi1 + hi2 + len2 * (lo1 - 1)) % ADLER_MOD
    return (hi << 16) | lo


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))


def deflate_band(width: int, start: int, stop: int, idx: np.ndarray, colours: np.ndarray) -> tuple[bytes, int, int]:
    """Pixels ``start`` to ``stop`` of a picture as PNG scanlines (filter byte 0, then RGB triples), deflated with a full flush.

    Returns them with the checksum and the number of the bytes before. Positions without a point stay black.
    """
    def place(k):
        return k // width * (1 + 3 * width) + 1 + k % width * 3

    begin = place(start) - (start % width == 0)
    raw = np.zeros(place(stop - 1) + 3 - begin, np.uint8)
    shown = idx < stop
    raw[(place(idx[shown]) - begin)[:, None] + np.arange(3)] = colours[shown]
    comp = zlib.compressobj(6, zlib.DEFLATED, -15)
    return comp.compress(raw) + comp.flush(zlib.Z_FULL_FLUSH), zlib.adler32(raw), len(raw)


def assemble_png(width: int, height: int, bands: Iterable[bytes], adlers: Iterable[int], sizes: Iterable[int]) -> bytes:
    """Join the compressed bands of one image, given in order, into a PNG file."""
    adler = 1
    for a, n in zip(adlers, sizes):
        adler = adler_concat(adler, int(a), int(n))
    stream = ZLIB_HEADER + b"".join(bands) + EMPTY_FINAL_BLOCK + struct.pack(">I", adler)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return PNG_SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", stream) + _chunk(b"IEND", b"")


def _deflated(band_pixels: int):
    none = np.zeros(0, np.int64)

    @F.pandas_udf("deflated binary, adler long, n_raw long")
    def deflate(band: pd.Series, width: pd.Series, height: pd.Series, members: pd.Series, flat: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([
            deflate_band(w, b * band_pixels, min((b + 1) * band_pixels, w * h), *(none, none.reshape(0, 3)) if m is None else (m, f.reshape(-1, 3)))
            for b, w, h, m, f in zip(band.tolist(), width.tolist(), height.tolist(), members, flat)], columns=["deflated", "adler", "n_raw"])
    return deflate


def _assembled():
    @F.pandas_udf("binary")
    def assemble(width: pd.Series, height: pd.Series, deflated: pd.Series, adler: pd.Series, n_raw: pd.Series) -> pd.Series:
        return pd.Series([assemble_png(*image) for image in zip(width.tolist(), height.tolist(), deflated, adler, n_raw)], dtype=object)
    return assemble


def image_sizes(points: DataFrame) -> DataFrame:
    """Declared width and height per image (the greatest, should copies disagree)."""
    return points.groupBy("coordinate_uuid").agg(F.max("width").alias("width"), F.max("height").alias("height"))


def pictures(quantized: DataFrame, band_pixels: int = DEFAULT_BAND_PIXELS,
             sizes: DataFrame | None = None) -> DataFrame:
    """One PNG per image of ``quantized`` (coordinate_uuid, idx, width, height, x, y, z).

    Pixel (row, col) shows the point with idx = row * width + col; points past
    width * height are not shown; images with no positive size get a null png.
    ``sizes`` (coordinate_uuid, width, height) may come from a cheaper source
    than the quantized points, which are then read only once.
    """
    sizes = image_sizes(quantized) if sizes is None else sizes
    shaped = sizes.where((F.col("width") >= 1) & (F.col("height") >= 1))
    last = F.expr(f"(CAST(width AS LONG) * height - 1) div {int(band_pixels)}")
    bands = shaped.select(F.col("coordinate_uuid").alias(GID), "width", "height", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("salt"))
    placed = quantized.where("idx >= 0").select(F.col("coordinate_uuid").alias(GID), F.expr(f"idx div {int(band_pixels)}").alias("salt"), "idx", *"xyz")
    points = pack_blocks(placed, F.array(*[channel_byte(F.col(c)).cast("short") for c in "xyz"]), 3, ())
    deflated = bands.join(points, [GID, "salt"], "left").select(
        GID, "width", "height", F.struct("salt", _deflated(int(band_pixels))("salt", "width", "height", "members", "flat").alias("d")).alias("band"))
    images = deflated.groupBy(GID, "width", "height").agg(F.array_sort(F.collect_list("band")).alias("bands"))
    pngs = images.select(F.col(GID).alias("coordinate_uuid"), _assembled()("width", "height", "bands.d.deflated", "bands.d.adler", "bands.d.n_raw").alias("png"))
    return (sizes.join(pngs, "coordinate_uuid", "left")
            .select("coordinate_uuid", F.col("width").cast("int"), F.col("height").cast("int"), "png"))
