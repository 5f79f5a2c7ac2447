"""Streaming jobs: each reads its tables as file streams, processes everything available
in micro-batches, and returns the current answer read back from its sink.

Every job keeps its checkpoint and sink under one work folder. Calling a job
again with the same ``work_dir`` resumes from the checkpoint: only new input
files are processed, and a micro-batch cut short by a failure is replayed into
its own sink partition, so no row is lost or counted twice. Without a
``work_dir`` a fresh folder under the session's checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palettespark.operators.store import DEFAULT_MAX_TRIES
from palettespark.plans.common import table
from palettespark.plans.stages import run_all_stages, store_run_batch, submit_runs
from palettespark.session import scratch_path
from palettespark.sources.stage_store import table_in
from palettespark.sources.tables import read_table_stream
from palettespark.streaming import dead_letters, flows, silence, sinks


def _folders(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or scratch_path(spark, name)
    return table_in(base, "checkpoint"), table_in(base, "out")


def _stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None) -> DataFrame:
    return read_table_stream(spark, tables_dir, name, files_per_trigger)


def stream_stage_events_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Ingest stage events into a deduplicated event table with per-event counts."""
    ckpt, out = _folders(spark, "stream_stage_events", work_dir)
    sinks.init_sink(spark, out, flows.STAGE_EVENT_COUNTS)
    events = _stream(spark, tables_dir, "stage_events", files_per_trigger)
    sinks.run_until_caught_up(events, sinks.batch_writer(out, flows.count_batch_events), ckpt)
    return flows.event_table(spark, out)


def stream_new_finished_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Emit each finished run once as the run log streams in."""
    ckpt, out = _folders(spark, "stream_new_finished", work_dir)
    sinks.init_sink(spark, out, flows.NEW_FINISHED)
    log = _stream(spark, tables_dir, "schedule_log", files_per_trigger)
    sinks.run_until_caught_up(log, flows.new_finished_writer(out), ckpt)
    return flows.new_finished_table(spark, out)


def stream_recent_runs_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Sliding ten-minute counts of run-log rows and runs per status."""
    ckpt, out = _folders(spark, "stream_recent_runs", work_dir)
    sinks.init_sink(spark, out, flows.MINUTE_RUN_ROWS)
    log = _stream(spark, tables_dir, "schedule_log", files_per_trigger)
    sinks.run_until_caught_up(log, sinks.batch_writer(out, lambda rows, _: flows.minute_run_rows(rows)), ckpt)
    return flows.sliding_run_counts(flows.count_minute_rows(sinks.read_batches(spark, out, flows.MINUTE_RUN_ROWS)))


def stream_run_latency_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           max_wait_ms: int = flows.DEFAULT_WAIT_MS, files_per_trigger: int | None = None) -> DataFrame:
    """Per run and activity session: start, first finish and latency."""
    ckpt, out = _folders(spark, "stream_run_latency", work_dir)
    sinks.init_sink(spark, out, flows.RUN_BUCKETS)
    log = _stream(spark, tables_dir, "schedule_log", files_per_trigger)
    sinks.run_until_caught_up(log, sinks.batch_writer(out, lambda rows, _: flows.run_buckets(rows, max_wait_ms)), ckpt)
    current = flows.merge_summaries(sinks.read_batches(spark, out, flows.RUN_BUCKETS), ["schedule_uuid"])
    return flows.run_session_latency(current, max_wait_ms)


def stream_worker_liveness_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                               ttl_s: int = flows.DEFAULT_TTL_S, files_per_trigger: int | None = None) -> DataFrame:
    """Per worker: periods of activity and the moment each went silent."""
    ckpt, out = _folders(spark, "stream_worker_liveness", work_dir)
    sinks.init_sink(spark, out, flows.WORKER_BUCKETS)
    beats = _stream(spark, tables_dir, "worker_heartbeats", files_per_trigger)
    sinks.run_until_caught_up(beats, sinks.batch_writer(out, lambda rows, _: flows.worker_buckets(rows, ttl_s)), ckpt)
    current = flows.merge_summaries(sinks.read_batches(spark, out, flows.WORKER_BUCKETS), ["node", "service"])
    return flows.activity_periods(current, ttl_s)


def stream_await_payload_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                             max_wait_ms: int = flows.DEFAULT_WAIT_MS, files_per_trigger: int | None = None) -> DataFrame:
    """Pair analyzer messages with their collector payload within a wait, in either arrival order."""
    base = work_dir or scratch_path(spark, "stream_await_payload")
    msgs_out, payloads_out = table_in(base, "messages"), table_in(base, "payloads")
    sinks.init_sink(spark, msgs_out, flows.AWAIT_MESSAGES)
    sinks.init_sink(spark, payloads_out, flows.AWAIT_PAYLOADS)
    messages = flows.analyzer_messages(_stream(spark, tables_dir, "run_messages", files_per_trigger))
    sinks.run_until_caught_up(messages, sinks.batch_writer(msgs_out), table_in(base, "checkpoint-messages"))
    payloads = flows.collector_payloads(_stream(spark, tables_dir, "payload_envelopes", files_per_trigger))
    sinks.run_until_caught_up(payloads, sinks.batch_writer(payloads_out), table_in(base, "checkpoint-payloads"))
    return flows.awaited_payloads(sinks.read_batches(spark, msgs_out, flows.AWAIT_MESSAGES),
                                  sinks.read_batches(spark, payloads_out, flows.AWAIT_PAYLOADS), max_wait_ms)


def stream_retry_state_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           max_tries_limit: int = flows.DEFAULT_MAX_TRIES,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Per run: highest retry count and whether it is done, dead or still retrying."""
    ckpt, out = _folders(spark, "stream_retry_state", work_dir)
    sinks.init_sink(spark, out, flows.RETRY_STATE)
    signals = flows.run_signals(_stream(spark, tables_dir, "run_messages", files_per_trigger),
                                _stream(spark, tables_dir, "schedule_log", files_per_trigger))
    sinks.run_until_caught_up(flows.retry_states(signals, max_tries_limit), sinks.batch_writer(out), ckpt, "update")
    return flows.retry_state_table(spark, out, max_tries_limit)


def stream_dead_letters_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            max_tries: int = DEFAULT_MAX_TRIES, files_per_trigger: int | None = None) -> DataFrame:
    """Runs that reach the retry limit without finishing, each reported once and withdrawn if it finishes after all."""
    ckpt, out = _folders(spark, "stream_dead_letters", work_dir)
    dead_letters.init(spark, out)
    endings = dead_letters.run_endings(_stream(spark, tables_dir, "run_messages", files_per_trigger),
                                       _stream(spark, tables_dir, "schedule_log", files_per_trigger), max_tries)
    sinks.run_until_caught_up(endings, dead_letters.writer(out), ckpt)
    return dead_letters.dead_letters(spark, out)


def stream_silence_alerts_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                              ttl_s: int = flows.DEFAULT_TTL_S, files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for expected workers that stop reporting, raised while they are silent and closed when they return."""
    ckpt, out = _folders(spark, "stream_silence_alerts", work_dir)
    silence.init(spark, out)
    workers = table(spark, tables_dir, "worker_roster")
    sinks.run_until_caught_up(_stream(spark, tables_dir, "worker_heartbeats", files_per_trigger), silence.writer(out, workers, ttl_s), ckpt)
    return silence.silence_alerts(spark, out, workers, ttl_s)


# ---- the run flow as a stream ------------------------------------------------------

RUN_RESULTS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("filename", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("number_points", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()),
    T.StructField("is_fallback", T.BooleanType()), T.StructField("n_colors", T.IntegerType()),
    T.StructField("ts_ms", T.LongType()),
])


def run_flow_writer(image_files: DataFrame, out: str, staging: str, store_dir: str):
    """``foreachBatch`` function running submit, collect, analyze and finish on new requests.

    Requests whose id already produced a run in an earlier batch are skipped.
    The batch's results are first written to a staging partition (quantizing
    once), then every stage output is stored, and only then are the results
    published to the output, so a published run always has its stages stored.
    The batch time is the newest request time of the batch, so a replayed batch
    rewrites exactly the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = sinks.read_batches(spark, out, RUN_RESULTS, before_batch=batch_id).select("request_id")
        new = batch.join(seen, "request_id", "left_anti")
        now_ms = new.agg(F.max("requested_ms")).first()[0] or 0
        result, points, quantized = run_all_stages(new, image_files, now_ms)
        sinks.write_batch(result.select(*RUN_RESULTS.names), staging, batch_id)
        staged = (sinks.read_batches(spark, staging, RUN_RESULTS)
                  .where(F.col(sinks.BATCH_COL) == F.lit(batch_id)).drop(sinks.BATCH_COL))
        store_run_batch(submit_runs(new, now_ms), result, points, quantized, store_dir, now_ms)
        sinks.write_batch(staged, out, batch_id)

    return write


def stream_runs_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Requests arriving over time run through every stage; one finished run per request id."""
    base = work_dir or scratch_path(spark, "stream_runs")
    out, staging = table_in(base, "out"), table_in(base, "staging")
    for path in (out, staging):
        sinks.init_sink(spark, path, RUN_RESULTS)
    requests = _stream(spark, tables_dir, "start_requests", files_per_trigger)
    write = run_flow_writer(table(spark, tables_dir, "image_files"), out, staging, table_in(base, "store"))
    sinks.run_until_caught_up(requests, write, table_in(base, "checkpoint"))
    return sinks.read_batches(spark, out, RUN_RESULTS).drop(sinks.BATCH_COL)
