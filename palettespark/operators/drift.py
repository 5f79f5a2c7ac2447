"""How much the palette of one source file changes from run to run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palettespark.operators.quantize import CHANNELS, image_palettes
from palettespark.operators.runlog import log_rows
from palettespark.operators.timeline import previous
from palettespark.session import settled


def first_finishes(schedule_log: DataFrame) -> DataFrame:
    """Per image its first finished log row that names a file: coordinate_uuid, ts_ms, filename."""
    named = log_rows(schedule_log).where("status = 'finished' AND filename IS NOT NULL")
    return named.groupBy("coordinate_uuid").agg(F.min(F.struct("ts_ms", "filename")).alias("r")).select("coordinate_uuid", "r.*")


def colour_distance(a: Column, b: Column) -> Column:
    squares = [(a[c] - b[c]) * (a[c] - b[c]) for c in CHANNELS]
    return F.sqrt(squares[0] + squares[1] + squares[2])


def way_to(a: str, b: str) -> Column:
    """The mean distance from a colour of palette ``a``, weighted by share, to the nearest colour of ``b``."""
    nearest = lambda p: F.array_min(F.transform(b, lambda q: colour_distance(p, q)))
    return F.aggregate(a, F.lit(0.0), lambda total, p: total + p["share"] * nearest(p))


def palette_drift(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Add ``drift``, the mean of the ways from each palette to the other, and ``changed``, whether their colours differ.

    ``a`` and ``b`` name arrays of (x, y, z, share) with double channels. Equal palettes have drift 0.
    """
    colours = lambda palette: F.array_sort(F.array_distinct(F.transform(palette, lambda p: F.struct(*[p[c].alias(c) for c in CHANNELS]))))
    return pairs.withColumn("drift", (way_to(a, b) + way_to(b, a)) / 2).withColumn("changed", colours(a) != colours(b))


def image_palette_drift(pixel_points: DataFrame, schedule_log: DataFrame, **kw) -> DataFrame:
    """Per file with several finished runs: how many changed its palette, and by how much.

    Runs of a file are compared in the order in which they finished, each with the
    one before it. Only images that take part in a comparison are quantized, each
    once. A file behind a large share of all runs is ordered in slices of time.
    """
    images = pixel_points.select("coordinate_uuid").distinct()
    runs = first_finishes(schedule_log).join(images, "coordinate_uuid")
    ordered = previous(runs, ["filename"], "ts_ms", ["coordinate_uuid"], F.col("coordinate_uuid"))
    compared = ordered.where("previous IS NOT NULL").select("filename", F.col("coordinate_uuid").alias("run"), F.inline(F.array(
        F.struct(F.col("coordinate_uuid").alias("image"), F.lit("new").alias("side")),
        F.struct(F.col("previous").alias("image"), F.lit("old").alias("side")))))
    compared = settled(compared, "compared")  # the fit below reads it at every step
    points = pixel_points.join(compared.select(F.col("image").alias("coordinate_uuid")), "coordinate_uuid", "left_semi")
    colour = F.struct(*[F.col(c).cast("double").alias(c) for c in CHANNELS], "share")
    palettes = image_palettes(points, **kw).groupBy(F.col("coordinate_uuid").alias("image")).agg(F.array_sort(F.collect_list(colour)).alias("palette"))
    side = lambda name: F.max(F.when(F.col("side") == name, F.col("palette"))).alias(name)
    pairs = palettes.join(compared, "image").groupBy("filename", "run").agg(side("old"), side("new"))
    return palette_drift(pairs, "old", "new").groupBy("filename").agg(
        (F.count("*") + 1).alias("n_runs"), F.count_if("changed").alias("n_changed"),
        F.avg("drift").alias("mean_drift"), F.max("drift").alias("max_drift"))
