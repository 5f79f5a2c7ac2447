"""Coordinate arithmetic: exact flooring to thousandths and fixed-point conversions.

Colours are stored as ``decimal(9,3)`` thousandths. Inside the engine a channel is
an integer number of thousandths (``long``), which keeps sums exact and makes
means independent of partitioning and row order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**27 + 1, Dekker's splitting constant for IEEE doubles.
_SPLIT = 134217729.0


def floor_thousandths(v: Column) -> Column:
    """Largest integer ``t`` with ``t / 1000 <= v`` for the exact binary value of double ``v``.

    ``floor(v * 1000)`` is wrong when the product rounds up onto an integer
    (the double 0.6 is slightly below 0.6, so the answer is 599, not 600).
    Dekker's error-free product gives the sign of the rounding error of
    ``v * 1000``; when the rounded product is an integer and the exact product
    is below it, the floor is one less.
    """
    v = v.cast("double")
    p = v * F.lit(1000.0)
    big = v * F.lit(_SPLIT)
    hi = big - (big - v)
    err = (hi * F.lit(1000.0) - p) + (v - hi) * F.lit(1000.0)
    fp = F.floor(p)
    return (fp - F.when((p == fp) & (err < 0), F.lit(1)).otherwise(F.lit(0))).cast("long")


def thousandths_to_decimal(t: Column) -> Column:
    """Integer thousandths -> ``decimal(9,3)``, exactly."""
    return (t.cast("decimal(18,0)") * F.lit(Decimal("0.001"))).cast("decimal(9,3)")


def decimal_to_thousandths(d: Column) -> Column:
    """``decimal(9,3)`` -> integer thousandths, exactly: a double is off by far less than half a thousandth."""
    return F.rint(d.cast("double") * F.lit(1000.0)).cast("long")


def floor_to_decimal(v: Column) -> Column:
    """Floor a double to thousandths on its exact value and return ``decimal(9,3)``."""
    return thousandths_to_decimal(floor_thousandths(v))


def floor_coordinates(df: DataFrame, cols: list[str], suffix: str = "") -> DataFrame:
    """Apply :func:`floor_to_decimal` to each of ``cols`` (double columns)."""
    out = df
    for c in cols:
        out = out.withColumn(c + suffix, floor_to_decimal(F.col(c)))
    return out
