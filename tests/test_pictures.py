"""Pictures decoded back to pixels and compared with the quantized points they show."""

import struct
import zlib
from decimal import Decimal

import numpy as np

from palettespark import schemas
from palettespark.operators import pictures
from palettespark.plans import stages


def _decode_png(png: bytes):
    """Minimal PNG reader for 8-bit RGB pictures with filter 0 on every scanline."""
    assert png[:8] == pictures.PNG_SIGNATURE
    pos, idat, header = 8, b"", None
    while pos < len(png):
        n = struct.unpack(">I", png[pos:pos + 4])[0]
        kind, data = png[pos + 4:pos + 8], png[pos + 8:pos + 8 + n]
        assert struct.unpack(">I", png[pos + 8 + n:pos + 12 + n])[0] == zlib.crc32(kind + data)
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", data)
        elif kind == b"IDAT":
            idat += data
        pos += 12 + n
    w, h = header[0], header[1]
    raw = zlib.decompress(idat)
    assert len(raw) == h * (1 + 3 * w)
    px = {}
    for row in range(h):
        line = raw[row * (1 + 3 * w):(row + 1) * (1 + 3 * w)]
        assert line[0] == 0
        for col in range(w):
            px[(row, col)] = tuple(line[1 + 3 * col:4 + 3 * col])
    return w, h, px


def _d(v):
    return Decimal(v)


def test_adler_concat_matches_whole_checksum():
    a, b = b"colour quantization" * 7, bytes(range(256)) * 300
    assert pictures.adler_concat(zlib.adler32(a), zlib.adler32(b), len(b)) == zlib.adler32(a + b)


def test_pictures_show_quantized_points(spark):
    # Made up: a 3x3 image with one missing point, a duplicate, a value outside [0, 1]
    # and a point past width * height; a second 2x1 image.
    rows = [("img", 3, 3, i, _d("0.9"), _d("0.1"), _d("0.5")) for i in range(8) if i != 4]
    rows += [("img", 3, 3, 0, _d("0.9"), _d("0.1"), _d("0.5")), ("img", 3, 3, 8, _d("1.2"), _d("-0.001"), _d("0")),
             ("img", 3, 3, 9, _d("0.2"), _d("0.2"), _d("0.2")),
             ("tiny", 2, 1, 0, _d("0"), _d("0"), _d("0")), ("tiny", 2, 1, 1, _d("1"), _d("1"), _d("1"))]
    pts = spark.createDataFrame(rows, schemas.PIXEL_POINTS)
    q = stages.analyze_images(pts)
    expected = {}
    for r in q.collect():
        if r.idx < r.width * r.height:
            expected[(r.coordinate_uuid, r.idx // r.width, r.idx % r.width)] = tuple(
                int(min(max(v, 0), 1) * 255) for v in (r.x, r.y, r.z))
    got = {r.coordinate_uuid: r for r in pictures.pictures(q, band_pixels=3).collect()}
    assert set(got) == {"img", "tiny"}
    for cid, r in got.items():
        w, h, px = _decode_png(bytes(r.png))
        assert (w, h) == (r.width, r.height)
        for (row, col), rgb in px.items():
            assert rgb == expected.get((cid, row, col), (0, 0, 0))
    assert _decode_png(bytes(got["img"].png))[2][(1, 1)] == (0, 0, 0)


def test_bands_of_a_very_wide_picture_stay_small():
    width, start, stop = 10**9, 5 * 10**8, 5 * 10**8 + 4
    data, adler, size = pictures.deflate_band(width, start, stop, np.array([start + 1]), np.array([[1, 2, 3]]))
    raw = zlib.decompressobj(-15).decompress(data)
    assert raw == bytes([0, 0, 0, 1, 2, 3, 0, 0, 0, 0, 0, 0])
    assert (adler, size) == (zlib.adler32(raw), 12)
