"""Jobs over the stored records: images, pixel tables, the coordinate store, the
queue log, the run log and the stage-event log.

Jobs that take a time parameter (``now_ms``) default it to the latest time in
their own input, so they answer "as of the end of the log" and give the same
result on every run over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palettespark.operators import monitoring, pixels, runlog, store
from palettespark.plans.common import latest, table
from palettespark.plans.stages import store_retries
from palettespark.sources.stage_store import batch_id_for, store_root, table_in, write_stage


def _quarantine(bad: DataFrame, tables_dir: str, name: str, quarantine_dir: str | None, time_col: str = "created_ms") -> None:
    """Store undecodable rows, by default in the session's store; a repeated run stores them once."""
    root = quarantine_dir or table_in(store_root(bad.sparkSession), "quarantine")
    write_stage(bad, table_in(root, name), batch_id_for(name, tables_dir), time_col)


# ---- images and pixel tables ----------------------------------------------

def read_images_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pixels.read_images(table(spark, tables_dir, "image_files"))


def image_to_pixels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pixels.image_to_pixels(table(spark, tables_dir, "image_files"))


def normalize_pixels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pixels.normalize_pixels(pixels.image_to_pixels(table(spark, tables_dir, "image_files")))


def default_unreadable_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pixels.default_unreadable(table(spark, tables_dir, "start_requests"),
                                     table(spark, tables_dir, "image_files"))


def unpack_rgba_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pixels.image_argb(table(spark, tables_dir, "image_files"))


def pixels_to_raster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pixels.pixels_to_raster(table(spark, tables_dir, "pixel_points"))


def pack_pixels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pixels.pack_pixels(table(spark, tables_dir, "pixel_points"))


def encode_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pixels.encode_payloads(table(spark, tables_dir, "pixel_points"))


def pack_rgba_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pixels.pack_rgba(table(spark, tables_dir, "pixel_points"))


# ---- coordinate store and queues -------------------------------------------

def read_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.read_stage(table(spark, tables_dir, "payload_envelopes"))


def first_payload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.first_payload(table(spark, tables_dir, "payload_envelopes"))


def lookup_stage_job(spark: SparkSession, tables_dir: str, column: str = "coordinate_uuid",
                     id: str | None = None) -> DataFrame:
    """Records of one id; by default the id holding the most stored records."""
    env = table(spark, tables_dir, "payload_envelopes")
    if id is None:
        top = (env.where(F.col(column).isNotNull()).groupBy(column).count()
               .orderBy(F.col("count").desc(), F.col(column)).limit(1).collect())
        id = top[0][0] if top else None
    return store.lookup_stage(env, column, id)


def result_coordinates_job(spark: SparkSession, tables_dir: str, coordinate_id: str | None = None) -> DataFrame:
    """Points of one run's result; by default the run with the largest stored result."""
    env = table(spark, tables_dir, "payload_envelopes")
    if coordinate_id is None:
        top = (env.where(F.col("stage") == F.lit("analyzer"))
               .select("coordinate_uuid", F.length("json_data").alias("n"))
               .orderBy(F.col("n").desc(), F.col("coordinate_uuid")).limit(1).collect())
        coordinate_id = top[0][0] if top else None
    return store.result_coordinates(env, coordinate_id)


def ingest_payload_envelopes_job(spark: SparkSession, tables_dir: str,
                                 quarantine_dir: str | None = None) -> DataFrame:
    kept, bad = store.ingest_payload_envelopes(table(spark, tables_dir, "payload_envelopes"))
    _quarantine(bad, tables_dir, "payload_envelopes", quarantine_dir)
    return kept


def ingest_run_messages_job(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    kept, bad = store.ingest_run_messages(table(spark, tables_dir, "run_messages"))
    _quarantine(bad, tables_dir, "run_messages", quarantine_dir, "delivered_ms")
    return kept


def attach_payload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.attach_payload(table(spark, tables_dir, "run_messages"),
                                table(spark, tables_dir, "payload_envelopes"))


def missing_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.missing_payloads(table(spark, tables_dir, "run_messages"),
                                  table(spark, tables_dir, "payload_envelopes"))


def route_retries_job(spark: SparkSession, tables_dir: str, max_tries: int = store.DEFAULT_MAX_TRIES,
                      store_dir: str | None = None) -> DataFrame:
    """Decide on every message without a payload, and store the new tries and the dead letters."""
    missing = missing_payloads_job(spark, tables_dir)
    now_ms = latest(table(spark, tables_dir, "run_messages"), "delivered_ms") or 0
    store_retries(store_dir or store_root(spark), missing, now_ms, max_tries)
    return store.route_retries(missing, max_tries)


def emit_stage_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.emit_stage_events(table(spark, tables_dir, "run_messages"),
                                   table(spark, tables_dir, "payload_envelopes"))


# ---- run log ------------------------------------------------------------------

def _log(spark, tables_dir):
    return table(spark, tables_dir, "schedule_log")


def decode_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.decode_payloads(_log(spark, tables_dir))


def ingest_schedule_log_job(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    kept, bad = runlog.ingest_schedule_log(_log(spark, tables_dir))
    _quarantine(bad, tables_dir, "schedule_log", quarantine_dir)
    return kept


def recent_runs_job(spark: SparkSession, tables_dir: str, now_ms: int | None = None,
                    window_ms: int = runlog.DEFAULT_WINDOW_MS) -> DataFrame:
    log = _log(spark, tables_dir)
    now_ms = latest(log, "created_ms") if now_ms is None else now_ms
    return runlog.recent_runs(log, now_ms or 0, window_ms)


def finished_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.finished_runs(_log(spark, tables_dir))


def list_runs_job(spark: SparkSession, tables_dir: str, now_ms: int | None = None,
                  window_ms: int = runlog.DEFAULT_WINDOW_MS, limit: int = 1000) -> DataFrame:
    log = _log(spark, tables_dir)
    now_ms = latest(log, "created_ms") if now_ms is None else now_ms
    return runlog.list_runs(log, now_ms or 0, window_ms, limit)


def run_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.run_latency(_log(spark, tables_dir))


def latest_run_latencies_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return runlog.latest_run_latencies(_log(spark, tables_dir), n)


def unseen_finished_runs_job(spark: SparkSession, tables_dir: str, seen_until_ms: int | None = None) -> DataFrame:
    """By default the viewer has been shown everything up to ten minutes before the
    end of the log, so the job returns the runs that first finished after that."""
    log = _log(spark, tables_dir)
    if seen_until_ms is None:
        end = latest(log, "created_ms")
        seen_until_ms = (end or 0) - runlog.DEFAULT_WINDOW_MS
    return runlog.unseen_finished_runs(log, seen_until_ms)


def finished_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.finished_results(_log(spark, tables_dir), table(spark, tables_dir, "payload_envelopes"))


def run_status_report_job(spark: SparkSession, tables_dir: str, max_tries: int = store.DEFAULT_MAX_TRIES) -> DataFrame:
    return runlog.run_status_report(_log(spark, tables_dir), table(spark, tables_dir, "run_messages"), max_tries)


def dead_letter_runs_job(spark: SparkSession, tables_dir: str, max_tries: int = store.DEFAULT_MAX_TRIES) -> DataFrame:
    return runlog.dead_letter_runs(_log(spark, tables_dir), table(spark, tables_dir, "run_messages"), max_tries)


# ---- stage events and workers ---------------------------------------------------

def _events(spark, tables_dir):
    return table(spark, tables_dir, "stage_events")


def bucket_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.bucket_events(_events(spark, tables_dir))


def live_events_job(spark: SparkSession, tables_dir: str, now_ms: int | None = None,
                    ttl_s: int = monitoring.EVENT_TTL_S) -> DataFrame:
    ev = _events(spark, tables_dir)
    now_ms = latest(ev, "bucket", 10) if now_ms is None else now_ms
    return monitoring.live_events(ev, now_ms or 0, ttl_s)


def latest_event_per_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.latest_event_per_bucket(_events(spark, tables_dir))


def union_node_logs_job(spark: SparkSession, tables_dir: str, nodes=monitoring.DEFAULT_NODES) -> DataFrame:
    return monitoring.union_node_logs(_events(spark, tables_dir), nodes)


def stale_workers_job(spark: SparkSession, tables_dir: str, now_ms: int | None = None,
                      ttl_s: int = monitoring.HEARTBEAT_TTL_S) -> DataFrame:
    hb = table(spark, tables_dir, "worker_heartbeats")
    now_ms = latest(hb, "seen_ms") if now_ms is None else now_ms
    return monitoring.stale_workers(table(spark, tables_dir, "worker_roster"), hb, now_ms or 0, ttl_s)


def event_dump_job(spark: SparkSession, tables_dir: str, now_ms: int | None = None,
                   ttl_s: int = monitoring.EVENT_TTL_S) -> DataFrame:
    ev = _events(spark, tables_dir)
    now_ms = latest(ev, "bucket", 10) if now_ms is None else now_ms
    return monitoring.event_dump(ev, now_ms or 0, ttl_s)
