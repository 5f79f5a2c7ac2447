"""Jobs that look back at how runs went: queues, faults, silent workers and changing palettes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palettespark.operators import drift, timeline
from palettespark.plans.common import table


def stage_queue_depth_job(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return timeline.stage_queue_depth(table(spark, tables_dir, "run_messages"), table(spark, tables_dir, "schedule_log"), **kw)


def events_of_silent_workers_job(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return timeline.events_of_silent_workers(table(spark, tables_dir, "stage_events"), table(spark, tables_dir, "worker_heartbeats"), **kw)


def run_order_faults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.run_order_faults(table(spark, tables_dir, "run_messages"), table(spark, tables_dir, "schedule_log"))


def image_palette_drift_job(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return drift.image_palette_drift(table(spark, tables_dir, "pixel_points"), table(spark, tables_dir, "schedule_log"), **kw)
