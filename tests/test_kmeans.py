import random
import re
from decimal import Decimal
from fractions import Fraction as Fr

import numpy as np
import pytest
from pyspark.sql import functions as F

from palettespark.functions.coords import floor_thousandths
from palettespark.operators import kmeans, quantize
from palettespark.schemas import PIXEL_POINTS

from bruteforce import fit, quantize as bf_quantize


def points_df(spark, rows):
    return spark.createDataFrame(
        [(c, w, h, i, Decimal(x), Decimal(y), Decimal(z)) for c, w, h, i, x, y, z in rows], PIXEL_POINTS)


def six_pixels(spark):
    # Made up for the test: the six-pixel image of the fixtures (3 x 2).
    th = [(1000, 0, 0), (960, 39, 19), (0, 0, 1000), (39, 78, 941), (599, 599, 599), (0, 0, 0)]
    return points_df(spark, [("img", 3, 2, i, f"{a / 1000:.3f}", f"{b / 1000:.3f}", f"{c / 1000:.3f}")
                             for i, (a, b, c) in enumerate(th)])


def odd_points(spark):
    # Made up for the test: duplicates, values above 1 and below 0, a grey
    # axis with exact ties, one single-point image and a larger noisy image.
    rows = []
    for i in range(40):
        v = f"{(i * 37) % 1000 / 1000:.3f}"
        rows.append(("grey", 8, 5, i, v, v, v))
    rows.append(("grey", 8, 5, 3, rows[3][4], rows[3][5], rows[3][6]))  # repeated row
    rows += [("one", 1, 3, 0, "1.000", "3.000", "9.000")]
    for i in range(300):
        rows.append(("noisy", 20, 15, i, f"{(i * 7919) % 1200 / 1000:.3f}",
                     f"{(i * 104729) % 1000 / 1000:.3f}", f"{((i * 31) % 1001 - 1) / 1000:.3f}"))
    return points_df(spark, rows)


def reference(df):
    imgs = {}
    for r in df.dropDuplicates(["coordinate_uuid", "idx"]).collect():
        imgs.setdefault(r.coordinate_uuid, []).append(
            (r.idx, (Fr(str(r.x)), Fr(str(r.y)), Fr(str(r.z)))))
    out = {}
    for c, lst in imgs.items():
        lst.sort()
        for (i, _), q in zip(lst, bf_quantize([p for _, p in lst])):
            out[(c, i)] = q
    return out


def as_result(rows):
    return {(r.coordinate_uuid, r.idx): (r.cluster_id, int(r.x * 1000), int(r.y * 1000), int(r.z * 1000))
            for r in rows}


def test_floor_thousandths_exact(spark):
    df = spark.createDataFrame([(0.6,), (0.2,), (1.0,), (-0.0001,), (153 / 255,)], "v double")
    got = [r[0] for r in df.select(floor_thousandths(F.col("v"))).collect()]
    assert got == [599, 200, 1000, -1, 599]


@pytest.mark.parametrize("n,step,count", [(1, 256, 1), (8, 128, 8), (16, 85, 64), (27, 85, 64),
                                          (64, 64, 64), (125, 51, 216)])
def test_grid_sizes(n, step, count):
    lv = kmeans.grid_levels(n)
    assert lv[1] - lv[0] == step if len(lv) > 1 else step == 256
    assert len(kmeans.grid_seed_numerators(n)) == count


def test_six_pixel_fixture(spark):
    got = as_result(quantize.quantize_images(six_pixels(spark)).collect())
    assert [got[("img", i)] for i in range(6)] == [
        (48, 979, 19, 9), (48, 979, 19, 9), (3, 19, 38, 970), (3, 19, 38, 970),
        (42, 598, 598, 598), (0, 0, 0, 0)]


def test_mean_is_exact(spark):
    # Made up for the test: ten pixels of byte 51 (0.200); a running double sum gives 0.199.
    df = points_df(spark, [("p", 10, 1, i, "0.200", "0.200", "0.200") for i in range(10)])
    got = as_result(quantize.quantize_images(df).collect())
    assert {v[1:] for v in got.values()} == {(200, 200, 200)}


def test_matches_exact_reference_and_salting(spark):
    df = odd_points(spark)
    ref = reference(df)
    plain = as_result(quantize.quantize_images(df).collect())
    salted = as_result(quantize.quantize_images(df, block_rows=10).collect())
    assert plain == ref
    assert salted == ref


def test_fit_fixed_steps_matches_reference(spark):
    df = odd_points(spark)
    got = {(r.coordinate_uuid, r.cluster_id): (r.cx, r.cy, r.cz, r.n)
           for r in quantize.fit_fixed_steps(df).collect()}
    pts = {}
    for r in df.dropDuplicates(["coordinate_uuid", "idx"]).collect():
        pts.setdefault(r.coordinate_uuid, []).append((Fr(str(r.x)), Fr(str(r.y)), Fr(str(r.z))))
    want = {}
    for c, p in pts.items():
        cents, counts = fit(p)
        for k, v in cents.items():
            want[(c, k)] = tuple(float(x) for x in v) + (counts[k],)
    assert got == want


def test_update_keep_empty_has_all_seeds(spark):
    rows = quantize.update_keep_empty(six_pixels(spark)).collect()
    assert len(rows) == 64
    assert sum(r.n for r in rows) == 6


def test_large_groups_spread_by_position(spark):
    # Made up: a flat image of 35 equal points beside a small one, in blocks of 10.
    rows = [("big", 7, 5, i, "0.300", "0.500", "0.250") for i in range(35)]
    rows += [("small", 3, 1, i, "0.100", "0.100", "0.100") for i in range(3)]
    df = points_df(spark, rows)
    pp = kmeans.prepare_pixels(df, block_rows=10)
    sizes = {(r.gid, r.salt): r.n for r in pp.blocks.selectExpr("gid", "salt", "size(members) n").collect()}
    assert sizes == {("big", 0): 10, ("big", 1): 10, ("big", 2): 10, ("big", 3): 5, ("small", 0): 3}
    assert as_result(quantize.quantize_images(df, block_rows=10).collect()) == as_result(quantize.quantize_images(df).collect())


def test_equal_distances_are_compared_exactly(spark):
    # Made up: in the last assignment 0.140 lies exactly between the means 0.110 and 0.170.
    grey = [f"0.{v}" for v in ("180", "140", "820", "160", "080", "800")]
    got = quantize.quantize_images(points_df(spark, [("g", 6, 1, i, v, v, v) for i, v in enumerate(grey)])).collect()
    assert [r.cluster_id for r in sorted(got, key=lambda r: r.idx)] == [21, 0, 42, 21, 0, 42]


def test_blocks_hold_each_point_once_whatever_the_order(spark):
    # Made up: points of two images in mixed order, some of them twice, over several partitions.
    rows = [(image, idx, idx * 3, idx + 7) for image in "ab" for idx in range(25)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows + rows[:20], "gid string, idx long, v int, extra int").repartition(3)
    packed = kmeans.pack_blocks(df.selectExpr("*", "int(idx div 10) salt"), F.array("v", F.col("v") + 1), 2, ("extra",)).collect()
    assert sorted((r.gid, r.salt) for r in packed) == [(image, salt) for image in "ab" for salt in range(3)]
    for r in packed:
        assert r.members == list(range(r.salt * 10, min(25, r.salt * 10 + 10)))
        assert r.extra == [i + 7 for i in r.members] and r.flat == [x for i in r.members for x in (i * 3, i * 3 + 1)]


def test_palettes_fitted_side_by_side_do_not_mix(spark):
    draw = np.random.default_rng(4)
    rows = [("i", 30, 10, k, *[Decimal(int(v)).scaleb(-3) for v in draw.integers(0, 1001, 3)]) for k in range(300)]
    pp = kmeans.prepare_pixels(spark.createDataFrame(rows, PIXEL_POINTS), block_rows=64)
    found = lambda long, first=0: {r.cluster_id + first: (r.c, r.n) for r in long.collect()}
    one, eight = (kmeans.fit_grid(pp, size, 2)[0] for size in (1, 8))
    both, _ = kmeans.fit(pp, F.concat(kmeans.grid_centroids(1), kmeans.grid_centroids(8)), 9, 2, (1, 8))
    assert found(both) == found(one) | found(eight, 1)
