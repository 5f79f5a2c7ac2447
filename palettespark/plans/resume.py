"""Carry runs that started but never finished on to their end.

A run can have stopped at any stage. What is stored of it decides where it goes
on: a result only lacks its log row, collected points still need quantizing, and
a bare request needs its file loaded first. All runs pass through one fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palettespark.operators import quantize, runlog, store
from palettespark.plans import stages
from palettespark.plans.common import latest, table
from palettespark.session import settled
from palettespark.sources.stage_store import store_root

#: Stages by how far a run has come.
PROGRESS = ("webserver", "collector", "analyzer")


def unfinished_runs(schedule_log: DataFrame) -> DataFrame:
    """Runs with a started but no finished log row: schedule_uuid and coordinate_uuid, that of the earliest started row."""
    per = runlog.log_rows(schedule_log).groupBy("schedule_uuid").agg(
        F.min(F.when(F.col("status") == "started", F.struct("ts_ms", "coordinate_uuid"))).alias("start"),
        F.count_if(F.col("status") == "finished").alias("finished"))
    return per.where("start IS NOT NULL AND finished = 0").select("schedule_uuid", "start.coordinate_uuid")


def furthest_payload(envelopes: DataFrame) -> DataFrame:
    """The earliest readable payload of each image's furthest stage: coordinate_uuid, stage and p (its fields)."""
    stage = F.array_position(F.array(*map(F.lit, PROGRESS)), F.col("stage"))
    known = store.decoded_envelopes(envelopes).where(F.col("stage").isin(*PROGRESS) & ~F.col("p.is_corrupt"))
    best = store.first_per_key(known.withColumn("togo", -stage), ["coordinate_uuid"], ["togo", "created_ms", "json_data"], ["stage", "p"])
    return best.select("coordinate_uuid", "stage", "p")


def resume(schedule_log: DataFrame, envelopes: DataFrame, image_files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(runs, points, quantized): each resumed run's finished row, and the points it went on with and ended with.

    Points are keyed by ``coordinate_uuid``. Runs of one image share its points. Runs of which nothing is stored are left out.
    """
    runs = settled(unfinished_runs(schedule_log), "unfinished")
    images = settled(furthest_payload(envelopes.join(runs, "coordinate_uuid", "left_semi")
                                      .select(*envelopes.columns)), "furthest")
    asked = images.where("stage = 'webserver'").select("coordinate_uuid", F.lit("").alias("schedule_uuid"), "p.filename")
    columns = ["coordinate_uuid", "idx", "width", "height", "x", "y", "z"]
    loaded = stages.load_images(asked, image_files).select(*columns)
    kept = images.where("stage = 'collector'").select("coordinate_uuid", "p.width", "p.height", F.posexplode("p.coordinates").alias("idx", "c"))
    points = settled(loaded.union(kept.select("coordinate_uuid", F.col("idx").cast("long"), "width", "height", "c.*")), "resumed")
    quantized = settled(quantize.quantize_images(points, carry=("width", "height")), "requantized")

    made = quantized.groupBy("coordinate_uuid").agg(
        F.count("*").cast("int").alias("n_points"), F.count_distinct("x", "y", "z").cast("int").alias("n_new"),
        F.max("width").alias("w"), F.max("height").alias("h"))
    is_stored, is_new = F.col("stage") == "analyzer", F.col("stage") == "webserver"
    ended = runs.join(images, "coordinate_uuid").join(made, "coordinate_uuid", "left").select(
        "schedule_uuid", "coordinate_uuid", F.col("stage").alias("resumed_from"), F.lit("finished").alias("status"), "p.filename",
        F.when(is_stored, F.col("p.num_points")).otherwise(F.coalesce("n_points", F.lit(0))).alias("number_points"),
        F.when(is_new, F.col("h")).otherwise(F.col("p.height")).alias("height"),
        F.when(is_new, F.col("w")).otherwise(F.col("p.width")).alias("width"),
        F.when(is_stored, F.size(F.array_distinct("p.coordinates"))).otherwise(F.coalesce("n_new", F.lit(0))).alias("n_colors"))
    return settled(ended, "ended"), points, quantized


def resume_unfinished_runs_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Finish every unfinished run, and store the payloads made up for and a finished log row, each once."""
    log, root = table(spark, tables_dir, "schedule_log"), store_dir or store_root(spark)
    runs, points, quantized = resume(log, table(spark, tables_dir, "payload_envelopes"), table(spark, tables_dir, "image_files"))
    stages.store_resumed(runs, points, quantized, root, latest(log, "created_ms") or 0)
    return runs
