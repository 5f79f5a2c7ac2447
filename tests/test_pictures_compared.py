"""Regions, lookalikes and spread seeds against brute-force answers on images made up for the test."""

import itertools
from decimal import Decimal

import numpy as np
import pytest

from palettespark import schemas
from palettespark.operators import  spread


def points_of(spark, images):
    """pixel_points of images given as arrays (row, column, channel) of thousandths."""
    rows = [(name, a.shape[1], a.shape[0], r * a.shape[1] + c, *[Decimal(int(v)).scaleb(-3) for v in a[r, c]])
            for name, a in images.items() for r in range(a.shape[0]) for c in range(a.shape[1])]
    return spark.createDataFrame(rows + rows[:7], schemas.PIXEL_POINTS)


def test_nearest_candidate_is_the_first_of_equals(spark):
    colours = spark.createDataFrame([("a", 5, 0, 0, 1), ("b", 1, 1, 1, 2)], "coordinate_uuid string, x long, y long, z long, idx long").selectExpr(
        "*", "named_struct('d', 30L, 'idx', 9L) near")
    drawn = spark.createDataFrame([("a", 7, 8, 0, 0), ("a", 4, 2, 0, 0), ("a", 2, 5, 3, 0)], "coordinate_uuid string, idx long, x long, y long, z long")
    assert {r.coordinate_uuid: tuple(r.near) for r in spread._nearest(colours, drawn, 4).collect()} == {"a": (9, 2), "b": (30, 9)}
