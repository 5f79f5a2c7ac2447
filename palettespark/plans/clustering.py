"""Clustering and quantization jobs over ``pixel_points`` and ``embeddings``.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; keyword arguments are the operator's parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palettespark.operators import fitting, lookalikes, pictures, quantize, regions, spread
from palettespark.plans.common import table
from palettespark.plans.stages import analyze_images
from palettespark.session import scratch_path


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "pixel_points")


def floor_coordinates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantize.floor_coordinates_table(_points(spark, tables_dir))


def grid_seeds_job(spark: SparkSession, tables_dir: str, num_colors: int = 16) -> DataFrame:
    return quantize.grid_seeds(_points(spark, tables_dir), num_colors)


def sample_seeds_job(spark: SparkSession, tables_dir: str, k: int = 64, seed: int = 7) -> DataFrame:
    return fitting.sample_seeds(_points(spark, tables_dir), k, seed)


def assign_nearest_job(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return quantize.assign_nearest(_points(spark, tables_dir), **kw)


def classify_points_job(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return quantize.classify_points(_points(spark, tables_dir), **kw)


def update_centroids_job(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return quantize.update_centroids(_points(spark, tables_dir), **kw)


def update_keep_empty_job(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return quantize.update_keep_empty(_points(spark, tables_dir), **kw)


def centroids_converged_job(spark: SparkSession, tables_dir: str, eta: float = 0.1, **kw) -> DataFrame:
    return quantize.centroids_converged(_points(spark, tables_dir), eta=eta, **kw)


def quantization_snr_job(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return quantize.quantization_snr(_points(spark, tables_dir), **kw)


def fit_fixed_steps_job(spark: SparkSession, tables_dir: str, steps: int = 3, **kw) -> DataFrame:
    return quantize.fit_fixed_steps(_points(spark, tables_dir), steps=steps, **kw)


def fit_until_still_job(spark: SparkSession, tables_dir: str, eta: float = 0.1, max_steps: int = 20,
                        **kw) -> DataFrame:
    return fitting.fit_until_still(_points(spark, tables_dir), eta=eta, max_steps=max_steps, **kw)


def fit_until_snr_job(spark: SparkSession, tables_dir: str, min_snr: float = 3.0, max_steps: int = 20,
                      **kw) -> DataFrame:
    return fitting.fit_until_snr(_points(spark, tables_dir), min_snr=min_snr, max_steps=max_steps, **kw)


def quantize_images_job(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return quantize.quantize_images(_points(spark, tables_dir), **kw)


def remap_to_palette_job(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return quantize.remap_to_palette(_points(spark, tables_dir), **kw)


def image_palettes_job(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return quantize.image_palettes(_points(spark, tables_dir), **kw)


def palette_sweep_job(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return quantize.palette_sweep(_points(spark, tables_dir), **kw)


def pair_distances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantize.pair_distances(_points(spark, tables_dir))


def cluster_embeddings_job(spark: SparkSession, tables_dir: str, k: int = 8, steps: int = 3,
                           seed: int = 7, **kw) -> DataFrame:
    return fitting.cluster_embeddings(table(spark, tables_dir, "embeddings"), k, steps, seed, **kw)


def spread_seeds_job(spark: SparkSession, tables_dir: str, k: int = 16, seed: int = 7) -> DataFrame:
    return spread.spread_seeds(_points(spark, tables_dir), k, seed)


def colour_regions_job(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return regions.colour_regions(_points(spark, tables_dir), **kw)


def near_identical_images_job(spark: SparkSession, tables_dir: str, max_diff: float = 0.05) -> DataFrame:
    return lookalikes.near_identical_images(_points(spark, tables_dir), max_diff)


def write_images_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     band_pixels: int = pictures.DEFAULT_BAND_PIXELS) -> DataFrame:
    """Quantize every stored image as the analyzer does and write one PNG per image.

    The pictures are written as a table (coordinate_uuid, width, height, png) to
    ``out_dir`` (default: a fresh folder under the session's checkpoint folder)
    and read back from there.
    """
    out = out_dir or scratch_path(spark, "pictures")
    points = _points(spark, tables_dir)
    pics = pictures.pictures(analyze_images(points), band_pixels, sizes=pictures.image_sizes(points))
    pics.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
