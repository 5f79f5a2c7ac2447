"""Palette fitting and quantization of pixel tables, one palette per image.

Every operator here takes a ``pixel_points`` DataFrame (``coordinate_uuid``,
``idx``, ``x``, ``y``, ``z`` as ``decimal(9,3)``; ``width``/``height`` when
carried) and returns a DataFrame keyed by ``coordinate_uuid``. Repeated
``(coordinate_uuid, idx)`` rows count once and values are used as stored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palettespark.functions.coords import floor_thousandths, thousandths_to_decimal
from palettespark.operators import kmeans as km
from palettespark.operators.kmeans import GID, PreparedPoints

CHANNELS = ("x", "y", "z")
CENTRE = ("cx", "cy", "cz")


def grid_seeds(pixel_points: DataFrame, num_colors: int = 16) -> DataFrame:
    """Grid seeds for every image that has points."""
    seeds = km.grid_seed_numerators(num_colors)
    den = float(km.GRID_DENOMINATOR)
    grid = F.array(*[F.struct(F.lit(k).alias("cluster_id"),
                              F.lit(a / den).alias("cx"), F.lit(b / den).alias("cy"),
                              F.lit(c / den).alias("cz"))
                     for k, (a, b, c) in enumerate(seeds)])
    groups = pixel_points.select("coordinate_uuid").distinct()
    return groups.select("coordinate_uuid", F.inline(grid))


def assign_nearest(pixel_points: DataFrame, num_colors: int = 16, **kw) -> DataFrame:
    """Nearest grid seed of every point and its squared distance, compared exactly."""
    pp = km.prepare_pixels(pixel_points, **kw)
    out = km.nearest_grid(pp.points, num_colors)
    return out.select(F.col(GID).alias("coordinate_uuid"), "idx",
                      F.col("cluster_id").cast("int"), F.col("dist2").cast("double"))


def classify_points(pixel_points: DataFrame, num_colors: int = 16, **kw) -> DataFrame:
    """Points grouped by nearest grid seed: count and ascending member ids.

    The member list of one cluster is one array value; keep it at the edge of a
    job (it is what this report is for).
    """
    pp = km.prepare_pixels(pixel_points, **kw)
    assigned = km.nearest_grid(pp.points, num_colors)
    return (assigned.groupBy(GID, "cluster_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("idx")).alias("members"))
            .select(F.col(GID).alias("coordinate_uuid"), F.col("cluster_id").cast("int"),
                    F.col("n").cast("long"), "members"))


def update_centroids(pixel_points: DataFrame, num_colors: int = 16, **kw) -> DataFrame:
    """One update from the grid seeds; empty clusters are dropped."""
    pp = km.prepare_pixels(pixel_points, **kw)
    long, _ = km.fit_grid(pp, num_colors, steps=1)
    return long.select(F.col(GID).alias("coordinate_uuid"), F.col("cluster_id").cast("int"),
                       *[F.col("c")[k].alias(name) for k, name in enumerate(CENTRE)],
                       F.col("n").cast("long"))


def update_keep_empty(pixel_points: DataFrame, num_colors: int = 16, **kw) -> DataFrame:
    """One update from the grid seeds; an empty cluster keeps its seed and n = 0."""
    seeds = grid_seeds(pixel_points, num_colors)
    new = update_centroids(pixel_points, num_colors, **kw)
    return (seeds.join(new.withColumnsRenamed({"cx": "nx", "cy": "ny", "cz": "nz"}),
                       ["coordinate_uuid", "cluster_id"], "left")
            .select("coordinate_uuid", "cluster_id",
                    F.coalesce("nx", "cx").alias("cx"), F.coalesce("ny", "cy").alias("cy"),
                    F.coalesce("nz", "cz").alias("cz"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def centroids_converged(pixel_points: DataFrame, eta: float = 0.1, num_colors: int = 16,
                        **kw) -> DataFrame:
    """Whether one update from the grid moved every surviving centroid by at most ``eta``
    (squared distance, paired by cluster id)."""
    new = update_centroids(pixel_points, num_colors, **kw)
    den = float(km.GRID_DENOMINATOR)
    seeds = km.grid_seed_numerators(num_colors)
    sx = F.array(*[F.lit(s[0] / den) for s in seeds])[F.col("cluster_id")]
    sy = F.array(*[F.lit(s[1] / den) for s in seeds])[F.col("cluster_id")]
    sz = F.array(*[F.lit(s[2] / den) for s in seeds])[F.col("cluster_id")]
    dx, dy, dz = F.col("cx") - sx, F.col("cy") - sy, F.col("cz") - sz
    shift = (dx * dx + dy * dy) + dz * dz
    return (new.groupBy("coordinate_uuid").agg(F.max(shift).alias("max_shift2"))
            .select("coordinate_uuid", "max_shift2",
                    (F.col("max_shift2") <= F.lit(float(eta))).alias("converged")))


def fit_fixed_steps(pixel_points: DataFrame, steps: int = 3, num_colors: int = 16, **kw) -> DataFrame:
    """Palette after a fixed number of assign-and-mean steps from the grid seeds."""
    pp = km.prepare_pixels(pixel_points, **kw)
    long, _ = km.fit_grid(pp, num_colors, steps)
    return long.select(F.col(GID).alias("coordinate_uuid"), F.col("cluster_id").cast("int"),
                       *[F.col("c")[k].alias(name) for k, name in enumerate(CENTRE)],
                       F.col("n").cast("long"), F.lit(steps).cast("int").alias("steps"))


def quantize_prepared(pp: PreparedPoints, num_colors: int = 16, steps: int = 3, per_image: DataFrame | None = None) -> DataFrame:
    """Fit every image and remap each of its points to the floored nearest centroid.

    The columns that ``per_image`` has besides ``coordinate_uuid`` go with each of the image's points.
    They join its palette, so no point is shuffled for them.
    """
    _, state = km.fit_grid(pp, num_colors, steps)
    more = () if per_image is None else tuple(c for c in per_image.columns if c != "coordinate_uuid")
    if more:
        state = state.join(per_image.withColumnRenamed("coordinate_uuid", GID), GID)
    colour = lambda c: F.named_struct(*[part for k, ch in enumerate(CHANNELS) for part in (F.lit(ch), thousandths_to_decimal(floor_thousandths(c[k])))])
    return km.remap(pp, state, colour, more).select(F.col(GID).alias("coordinate_uuid"), "idx", *pp.carry, *more, "cluster_id", "c.*")


def quantize_images(pixel_points: DataFrame, num_colors: int = 16, steps: int = 3,
                    carry: tuple[str, ...] = (), per_image: DataFrame | None = None, **kw) -> DataFrame:
    """Flagship: grid seeds, ``steps`` fitting steps, then a fresh remap of every point."""
    pp = km.prepare_pixels(pixel_points, carry=carry, **kw)
    return quantize_prepared(pp, num_colors, steps, per_image)


def remap_to_palette(pixel_points: DataFrame, num_colors: int = 16, **kw) -> DataFrame:
    """Remap every point to the palette after a single update from the grid seeds."""
    return quantize_images(pixel_points, num_colors=num_colors, steps=1, **kw)


def image_palettes(pixel_points: DataFrame, num_colors: int = 16, steps: int = 3, **kw) -> DataFrame:
    """Each image's quantized palette with point counts and shares."""
    q = quantize_images(pixel_points, num_colors, steps, **kw)
    per_colour = q.groupBy("coordinate_uuid", "cluster_id", "x", "y", "z").agg(
        F.count(F.lit(1)).alias("n"))
    # An image has at most K palette rows, so this window is small per image and
    # spares a second pass over the fitted points.
    total = F.sum("n").over(Window.partitionBy("coordinate_uuid"))
    return per_colour.select("coordinate_uuid", "cluster_id", "x", "y", "z", F.col("n").cast("long"),
                             (F.col("n") / total).cast("double").alias("share"))


def _quality(pp: PreparedPoints, sizes: tuple[int, ...], steps: int) -> DataFrame:
    """Surviving centroids, signal, noise and their ratio per image and palette size after the standard fit.

    The palettes of all sizes are fitted side by side, so each step reads the points once.
    """
    lengths = tuple(len(km.grid_seed_numerators(size)) for size in sizes)
    starts = [sum(lengths[:k]) for k in range(len(lengths))]
    seeds = F.concat(*[km.grid_centroids(size) for size in sizes])
    _, state = km.fit(pp, seeds, sum(lengths), steps, lengths)
    # The step after the last one assigns to the final centroids; its new means are not used.
    palette = reduce(lambda a, b: a + b, [(F.col("cluster_id") >= start).cast("int") for start in starts]) - 1
    judged = km.step(pp, state, lengths).groupBy(GID, palette.alias("palette")).agg(F.sum("signal").alias("signal"), F.sum("noise").alias("noise"))
    # This reads the same columns of the fit as the step does, so that Spark runs the fit once.
    alive = state.where("n_salt > 0").select(GID, F.posexplode(F.array(*[
        F.size(F.filter(F.slice("cs", start + 1, n), lambda c: c.isNotNull())) for start, n in zip(starts, lengths)])).alias("palette", "n_centroids"))
    of_palette = lambda values: F.array(*map(F.lit, values))[F.col("palette")].cast("int")
    return judged.join(alive, [GID, "palette"]).select(
        F.col(GID).alias("coordinate_uuid"), of_palette(sizes).alias("num_colors"), of_palette(lengths).alias("n_seeds"), "n_centroids", "signal", "noise",
        F.when(F.col("noise") > 0, F.col("signal") / F.col("noise")).alias("snr"))


def quantization_snr(pixel_points: DataFrame, num_colors: int = 16, steps: int = 3, **kw) -> DataFrame:
    """Signal, noise and their ratio per image after the standard fit."""
    return _quality(km.prepare_pixels(pixel_points, **kw), (num_colors,), steps).select("coordinate_uuid", "signal", "noise", "snr")


def palette_sweep(pixel_points: DataFrame, sizes=(1, 8, 27, 64, 125), steps: int = 3, **kw) -> DataFrame:
    """Quality per image for several palette sizes, all from one shuffle of the points."""
    return _quality(km.prepare_pixels(pixel_points, **kw), tuple(sizes), steps).select("coordinate_uuid", "num_colors", "n_seeds", "n_centroids", "snr")


def _squared_distances():
    @F.pandas_udf("array<double>")
    def measure(flat: pd.Series, centroids: pd.Series) -> pd.Series:
        apart = [(np.asarray(v).reshape(-1, 3) / float(km.PIXEL_SCALE) - c) ** 2 for v, c in zip(flat, centroids)]
        return pd.Series([(d[:, 0] + d[:, 1]) + d[:, 2] for d in apart])
    return measure


def pair_distances(pixel_points: DataFrame) -> DataFrame:
    """Squared distance from every point to its image's exact mean colour.

    The mean is the one centroid of a palette of one colour. Blocks of points meet
    it, not single points, and an image's blocks stay spread over the cluster.
    """
    pp = km.prepare_pixels(pixel_points)
    _, means = km.fit_grid(pp, num_colors=1, steps=1)
    measured = km.with_centroids(pp, means).withColumn("dist2", _squared_distances()("flat", "centroids"))
    return measured.select(F.col(GID).alias("coordinate_uuid"), F.inline(F.arrays_zip("members", "dist2"))).withColumnRenamed("members", "idx")


def floor_coordinates_table(pixel_points: DataFrame) -> DataFrame:
    """Exact flooring applied to stand-in doubles derived from every stored point.

    For thousandths ``u``: ``u/1000``, ``u/999`` and ``-u/1000 - 0.0001``.
    """
    pts = km.each_once(pixel_points, u=(F.col("x") * F.lit(1000)).cast("int"))
    u = F.col("u").cast("double")
    dx = u / F.lit(1000.0)
    dy = u / F.lit(999.0)
    dz = -(u * F.lit(10.0) + F.lit(1.0)) / F.lit(10000.0)
    return pts.select("coordinate_uuid", "idx",
                      *[thousandths_to_decimal(floor_thousandths(v)).alias(n)
                        for v, n in zip((dx, dy, dz), ("fx", "fy", "fz"))])
