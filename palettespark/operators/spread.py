"""Seeds that lie far apart: points drawn by their distance to the seeds so far, in a few parallel rounds.

Drawing one seed after another would take as many passes as seeds. Instead each
round draws several candidates per image at once, with chances in proportion to
how badly the candidates so far serve a colour. The few candidates, weighted by the
points nearest to them, are then thinned out to the wanted number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palettespark.functions.coords import decimal_to_thousandths
from palettespark.operators.quantize import CHANNELS
from palettespark.session import settled

ROUNDS = 2


def image_colours(pixel_points: DataFrame) -> DataFrame:
    """Every image's distinct colours in thousandths, with n (their points) and idx (the first of them)."""
    points = pixel_points.select("coordinate_uuid", "idx", *[decimal_to_thousandths(F.col(c)).cast("long").alias(c) for c in CHANNELS]).distinct()
    return points.groupBy("coordinate_uuid", *CHANNELS).agg(F.count("*").alias("n"), F.min("idx").alias("idx"))


def _drawn(colours: DataFrame, weight: F.Column, many: int, *seed: int) -> DataFrame:
    """``many`` colours per image, drawn without replacement by ``weight``; those of weight 0 never.

    The colours with the greatest log(u) / weight, for a uniform u of each colour's
    own, are such a draw; finding them needs no more than ``many`` rows of each task.
    """
    unit = (F.shiftrightunsigned(F.xxhash64(*map(F.lit, seed), "coordinate_uuid", *CHANNELS), 11) + 0.5) / float(1 << 53)
    best = Window.partitionBy("coordinate_uuid").orderBy(F.desc("chance"), *CHANNELS)
    ranked = colours.withColumn("weight", weight).where("weight > 0").withColumn("chance", F.log(unit) / F.col("weight"))
    return ranked.withColumn("place", F.row_number().over(best)).where(F.col("place") <= many).select("coordinate_uuid", "idx", *CHANNELS)


def _nearest(colours: DataFrame, drawn: DataFrame, many: int) -> DataFrame:
    """``colours`` with ``near``, the (squared distance, idx) of the nearest candidate, now that ``drawn``, up to ``many`` an image, are among them."""
    candidates = drawn.groupBy("coordinate_uuid").agg(F.array_sort(F.collect_list(F.struct("idx", *CHANNELS))).alias("new"))
    # Plain arithmetic per candidate, which Spark compiles; the first of the nearest has the smallest idx.
    apart = lambda s: sum(((F.col(c) - s[c]) * (F.col(c) - s[c]) for c in CHANNELS), F.lit(0))
    measured = colours.join(candidates, "coordinate_uuid", "left").withColumn("apart", F.array(*[apart(F.get("new", F.lit(k))) for k in range(many)]))
    least = measured.withColumn("d", F.array_min("apart")).withColumn("at", (F.array_position("apart", F.col("d")) - 1).cast("int"))
    nearest = F.when(F.col("d").isNotNull(), F.struct("d", F.get("new", F.col("at"))["idx"].alias("idx")))
    return least.withColumn("near", F.least("near", nearest)).drop("new", "apart", "d", "at")


def chosen(points: np.ndarray, weights: np.ndarray, k: int) -> list[int]:
    """Up to ``k`` of the points that serve all of them well: each next one saves the most weighted squared distance."""
    apart = ((points[:, None] - points[None]) ** 2).sum(2).astype(float)
    cost, picked = None, []
    for _ in range(min(k, len(points))):
        after = apart if cost is None else np.minimum(apart, cost)
        total = after @ weights
        total[picked] = np.inf
        picked.append(int(total.argmin()))
        cost = after[picked[-1]]
    return picked


def _thin_out(k: int):
    @F.pandas_udf("array<int>")
    def thin(flat: pd.Series) -> pd.Series:
        rows = [np.asarray(f, np.int64).reshape(-1, 5) for f in flat]
        return pd.Series([np.array(chosen(r[:, 2:], r[:, 1].astype(float), k), np.int32) for r in rows])
    return thin


def spread_seeds(pixel_points: DataFrame, k: int = 16, seed: int = 7) -> DataFrame:
    """``k`` points of each image that lie far apart in colour; every colour of an image that has no more than ``k``.

    Distances are whole numbers and draws depend on colours only, so the order and
    partitioning of the rows change nothing.
    """
    colours = settled(image_colours(pixel_points), "colours").withColumn("near", F.lit(None).cast("struct<d: bigint, idx: bigint>"))
    drawn, many = settled(_drawn(colours, F.col("n"), 1, seed, 0), "drawn"), 1
    every = drawn
    for number in range(1, ROUNDS + 1):
        colours = settled(_nearest(colours, drawn, many), "nearest")
        drawn, many = settled(_drawn(colours, F.col("n") * F.col("near.d"), k, seed, number), "drawn"), k
        every = every.union(drawn)
    weights = _nearest(colours, drawn, many).groupBy("coordinate_uuid", F.col("near.idx").alias("idx")).agg(F.sum("n").alias("n"))
    candidates = weights.join(every, ["coordinate_uuid", "idx"]).groupBy("coordinate_uuid").agg(
        F.sort_array(F.collect_list(F.array("idx", "n", *CHANNELS))).alias("c"))
    picked = candidates.select("coordinate_uuid", "c", F.posexplode(_thin_out(k)(F.flatten("c"))).alias("cluster_id", "at")).withColumn("s", F.expr("c[at]"))
    return picked.select("coordinate_uuid", "cluster_id", F.col("s")[0].alias("idx"),
                         *[(F.col("s")[2 + k] / F.lit(1000.0)).alias(f"c{c}") for k, c in enumerate(CHANNELS)])
