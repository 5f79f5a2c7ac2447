"""Structured Streaming flows over the run log, the queues, stage events and heartbeats.

Every flow has two halves:

* a streaming half that turns arriving rows into small, keyed records and
  hands each micro-batch to a replay-safe sink (:mod:`palettespark.streaming.sinks`);
* a reading half that turns the sink into the current answer.

State is kept small on purpose. Where the answer is a session ("rows of one
key within a gap of each other"), the stream only keeps ``min``/``max``
summaries per key and per gap-wide time bucket: two rows of one bucket are
always within the gap, so sessions can only break between consecutive
non-empty buckets, and the reading half chains bucket summaries instead of
sorting raw rows. A key holding a third of all rows then costs one summary
per bucket, combined map-side, never one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from palettespark.functions.payloads import decode_run_log, decode_run_message
from palettespark.operators.store import DEFAULT_MAX_TRIES, all_attempts
from palettespark.streaming import sinks

DEFAULT_WAIT_MS = 600_000
DEFAULT_TTL_S = 180
MINUTE_MS = 60_000
RECENT_WINDOW_MINUTES = 10


def _event_ts(ms_col: str) -> F.Column:
    return F.timestamp_millis(F.col(ms_col))


def decoded_log(log_stream: DataFrame) -> DataFrame:
    """Run-log rows with typed payload fields, undecodable rows dropped (stateless)."""
    d = decode_run_log(log_stream)
    return d.where(~F.col("is_corrupt")).drop("is_corrupt")


# ---- stage events -----------------------------------------------------------------

STAGE_EVENT_COUNTS = T.StructType([
    T.StructField("node", T.StringType()), T.StructField("bucket", T.LongType()),
    T.StructField("source", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("schedule_id", T.StringType()), T.StructField("n", T.LongType()),
])
EVENT_KEYS = ["node", "bucket", "source", "message", "schedule_id"]


# Reference SQL for the final event table: what the stream must hold once all input is in.
EVENT_TABLE_SQL = """
SELECT node, bucket, source, message, schedule_id, bucket * 10 AS ts_ms, count(*) AS n
FROM stage_events
GROUP BY node, bucket, source, message, schedule_id
"""


def count_batch_events(batch: DataFrame, _batch_id: int) -> DataFrame:
    """Identical events of one micro-batch collapsed to one row with their count."""
    return batch.groupBy(*EVENT_KEYS).agg(F.count(F.lit(1)).alias("n"))


def event_table(spark: SparkSession, sink: str) -> DataFrame:
    """The deduplicated event table: per distinct event, its time and how often it was seen.

    Batches hold partial counts; a replayed batch overwrote its own partition,
    so summing the partitions counts every input row exactly once.
    """
    parts = sinks.read_batches(spark, sink, STAGE_EVENT_COUNTS)
    return (parts.groupBy(*EVENT_KEYS).agg(F.sum("n").alias("n"))
            .select(*EVENT_KEYS, (F.col("bucket") * F.lit(10)).alias("ts_ms"), "n"))


# ---- newly finished runs ------------------------------------------------------------

NEW_FINISHED = T.StructType([
    T.StructField("schedule_uuid", T.StringType()), T.StructField("coordinate_uuid", T.StringType()),
    T.StructField("filename", T.StringType()), T.StructField("number_points", T.IntegerType()),
    T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
    T.StructField("ts_ms", T.LongType()), T.StructField("json_data", T.StringType()),
])


def new_finished_writer(sink: str):
    """``foreachBatch`` function emitting each run's first finished row once.

    Within a batch a run keeps its earliest finished row (ties by smallest
    payload text); runs already emitted by an earlier batch are skipped, so a
    second finished row, however late, emits nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fin = decoded_log(batch).where(F.col("status") == F.lit("finished"))
        first = fin.groupBy("schedule_uuid").agg(F.min(F.struct(
            "created_ms", "json_data", "coordinate_uuid", "filename", "number_points", "height", "width"))
            .alias("r"))
        rows = first.select("schedule_uuid", F.col("r.coordinate_uuid").alias("coordinate_uuid"),
                            F.col("r.filename").alias("filename"), F.col("r.number_points").alias("number_points"),
                            F.col("r.height").alias("height"), F.col("r.width").alias("width"),
                            F.col("r.created_ms").alias("ts_ms"), F.col("r.json_data").alias("json_data"))
        seen = sinks.read_batches(spark, sink, NEW_FINISHED, before_batch=batch_id).select("schedule_uuid")
        sinks.write_batch(rows.join(seen, "schedule_uuid", "left_anti"), sink, batch_id)

    return write


def new_finished_table(spark: SparkSession, sink: str) -> DataFrame:
    return sinks.read_batches(spark, sink, NEW_FINISHED).select(*[f.name for f in NEW_FINISHED.fields
                                                                  if f.name != "json_data"])


# ---- sliding counts of recent runs ------------------------------------------------

MINUTE_RUN_ROWS = T.StructType([
    T.StructField("minute_ms", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("schedule_uuid", T.StringType()), T.StructField("row", T.StringType()),
])


def minute_run_rows(log_rows: DataFrame) -> DataFrame:
    """The distinct rows of one batch by UTC minute, status and run; ``row`` tells rows of a key apart."""
    row = F.md5(F.concat_ws("\x1f", F.col("created_ms").cast("string"), "coordinate_uuid", "json_data").cast("binary"))
    minute = F.floor(F.col("created_ms") / MINUTE_MS) * MINUTE_MS
    return decoded_log(log_rows).select(minute.cast("long").alias("minute_ms"), "status", "schedule_uuid", row.alias("row")).distinct()


def count_minute_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows per minute, status and run over all batches, whenever each arrived."""
    return rows.select("minute_ms", "status", "schedule_uuid", "row").distinct().groupBy("minute_ms", "status", "schedule_uuid").agg(F.count("*").alias("n_rows"))


def sliding_run_counts(minute_rows: DataFrame, window_minutes: int = RECENT_WINDOW_MINUTES) -> DataFrame:
    """Windows of ``window_minutes`` sliding by one minute: rows and distinct runs per status.

    A row of minute m belongs to the windows starting at minutes m-window+1 .. m.
    """
    starts = F.sequence(F.col("minute_ms") - F.lit((window_minutes - 1) * MINUTE_MS), F.col("minute_ms"),
                        F.lit(MINUTE_MS))
    per = minute_rows.select(F.explode(starts).alias("start_ms"), "status", "schedule_uuid", "n_rows")
    agg = per.groupBy("start_ms", "status").agg(F.sum("n_rows").alias("n_rows"),
                                                F.count_distinct("schedule_uuid").alias("n_runs"))
    return agg.select(F.timestamp_millis("start_ms").alias("window_start"),
                      F.timestamp_millis(F.col("start_ms") + F.lit(window_minutes * MINUTE_MS)).alias("window_end"),
                      "status", "n_rows", "n_runs")


# ---- gap sessions (run latency, worker liveness) --------------------------------------

def bucket_summaries(rows: DataFrame, keys: list[str], ts_ms: str, gap_ms: int,
                     extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Per key and ``gap_ms``-wide bucket of one batch: first and last time plus the ``extra`` aggregates."""
    extra = extra or {}
    d = rows.withColumn("event_ts", _event_ts(ts_ms))
    return (d.groupBy(*keys, F.window("event_ts", f"{gap_ms} milliseconds").alias("w"))
            .agg(F.min(ts_ms).alias("first_ms"), F.max(ts_ms).alias("last_ms"),
                 *[agg.alias(name) for name, agg in extra.items()])
            .select(*keys, F.unix_millis(F.col("w.start")).alias("bucket_ms"), "first_ms", "last_ms", *extra))


def merge_summaries(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Combine the batches' summaries of each key and bucket.

    First and last times combine in any order, so a row counts however late it arrives.
    """
    times = [c for c in summaries.columns if c.endswith("_ms") and c != "bucket_ms"]
    return summaries.groupBy(*keys, "bucket_ms").agg(*[(F.max if c == "last_ms" else F.min)(c).alias(c) for c in times])


def chain_sessions(summaries: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Number the sessions of each key: a bucket opens a new session when its first time
    lies more than ``gap_ms`` after the previous bucket's last time.

    The window runs over bucket summaries (at most one per ``gap_ms`` of time per
    key), not over raw rows.
    """
    w = Window.partitionBy(*keys).orderBy("bucket_ms")
    prev_last = F.lag("last_ms").over(w)
    starts = F.when(prev_last.isNull() | (F.col("first_ms") - prev_last > F.lit(gap_ms)), 1).otherwise(0)
    return (summaries.withColumn("_new", starts)
            .withColumn("session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_new"))


RUN_BUCKETS = T.StructType([
    T.StructField("schedule_uuid", T.StringType()), T.StructField("bucket_ms", T.LongType()),
    T.StructField("first_ms", T.LongType()), T.StructField("last_ms", T.LongType()),
    T.StructField("start_ms", T.LongType()), T.StructField("end_ms", T.LongType()),
])


def run_buckets(log_stream: DataFrame, max_wait_ms: int = DEFAULT_WAIT_MS) -> DataFrame:
    d = decoded_log(log_stream)
    extra = {"start_ms": F.min(F.when(F.col("status") == F.lit("started"), F.col("created_ms"))),
             "end_ms": F.min(F.when(F.col("status") == F.lit("finished"), F.col("created_ms")))}
    return bucket_summaries(d, ["schedule_uuid"], "created_ms", max_wait_ms, extra)


def run_session_latency(buckets: DataFrame, max_wait_ms: int = DEFAULT_WAIT_MS) -> DataFrame:
    """Per run and session: first row time, first start, first finish and their difference."""
    s = chain_sessions(buckets, ["schedule_uuid"], max_wait_ms)
    per = s.groupBy("schedule_uuid", "session").agg(
        F.min("first_ms").alias("session_start_ms"), F.min("start_ms").alias("start_ms"),
        F.min("end_ms").alias("end_ms"))
    return per.select("schedule_uuid", "session_start_ms", "start_ms", "end_ms",
                      (F.col("end_ms") - F.col("start_ms")).alias("latency_ms"))


WORKER_BUCKETS = T.StructType([
    T.StructField("node", T.StringType()), T.StructField("service", T.StringType()),
    T.StructField("bucket_ms", T.LongType()), T.StructField("first_ms", T.LongType()),
    T.StructField("last_ms", T.LongType()),
])


def worker_buckets(beats_stream: DataFrame, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    return bucket_summaries(beats_stream, ["node", "service"], "seen_ms", ttl_s * 1000)


def activity_periods(buckets: DataFrame, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Per worker: periods of beats with no gap above ``ttl_s``, and when each went stale."""
    s = chain_sessions(buckets, ["node", "service"], ttl_s * 1000)
    per = s.groupBy("node", "service", "session").agg(F.min("first_ms").alias("first_ms"),
                                                      F.max("last_ms").alias("last_ms"))
    return per.select("node", "service", "first_ms", "last_ms",
                      (F.col("last_ms") + F.lit(ttl_s * 1000)).alias("silent_from_ms"))


# ---- messages waiting for their payload ------------------------------------------------

AWAIT_MESSAGES = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("schedule_uuid", T.StringType()),
    T.StructField("coordinate_uuid", T.StringType()), T.StructField("body", T.StringType()),
    T.StructField("delivered_ms", T.LongType()),
])
AWAIT_PAYLOADS = T.StructType([
    T.StructField("coordinate_uuid", T.StringType()), T.StructField("created_ms", T.LongType()),
])


def analyzer_messages(messages_stream: DataFrame) -> DataFrame:
    """Analyzer deliveries whose body names both ids (stateless)."""
    return (messages_stream.withColumn("m", decode_run_message(F.col("body")))
            .where((F.col("queue") == F.lit("analyzer")) & ~F.col("m.is_corrupt"))
            .select("delivery_id", F.col("m.schedule_uuid").alias("schedule_uuid"),
                    F.col("m.coordinate_uuid").alias("coordinate_uuid"), "body", "delivered_ms"))


def collector_payloads(envelopes: DataFrame) -> DataFrame:
    """When the collector stored a payload for each coordinate id (stateless)."""
    stored = (F.col("stage") == F.lit("collector")) & F.col("created_ms").isNotNull()
    return envelopes.where(stored).select("coordinate_uuid", "created_ms")


def awaited_payloads(messages: DataFrame, payloads: DataFrame, max_wait_ms: int = DEFAULT_WAIT_MS) -> DataFrame:
    """One row per message (redeliveries of a body collapse to the earliest delivery):
    whether a payload was stored within ``max_wait_ms`` of it, and the earliest such time.

    Both sides are stored as they arrive and meet here, so neither can be too late.
    """
    first = (messages.groupBy("body").agg(F.min(F.struct("delivered_ms", "delivery_id", "schedule_uuid", "coordinate_uuid")).alias("r"))
             .select("r.*"))
    times = payloads.select(F.col("coordinate_uuid").alias("stored_for"), F.col("created_ms").alias("payload_ms")).distinct()
    near = (F.col("coordinate_uuid") == F.col("stored_for")) & (F.abs(F.col("payload_ms") - F.col("delivered_ms")) <= F.lit(max_wait_ms))
    return (first.join(times, near, "left").groupBy("delivery_id", "schedule_uuid", "coordinate_uuid").agg(F.min("payload_ms").alias("payload_ms"))
            .select("delivery_id", "schedule_uuid", "coordinate_uuid", F.col("payload_ms").isNotNull().alias("matched"), "payload_ms"))


# ---- retry state per run -------------------------------------------------------------

RETRY_STATE = T.StructType([
    T.StructField("schedule_uuid", T.StringType()), T.StructField("max_tries", T.IntegerType()),
    T.StructField("finished", T.BooleanType()), T.StructField("state", T.StringType()),
])
_RETRY_MEMORY = T.StructType([T.StructField("max_tries", T.IntegerType()),
                              T.StructField("finished", T.BooleanType())])


def run_signals(messages_stream: DataFrame, log_stream: DataFrame) -> DataFrame:
    """One stream of (run, retry count or null, finished flag) from both sources (stateless)."""
    tries = all_attempts(messages_stream).select("schedule_uuid", F.col("num_tries").alias("tries"),
                                                 F.lit(False).alias("finished"))
    d = decode_run_log(log_stream)
    fin = d.select("schedule_uuid", F.lit(None).cast("int").alias("tries"),
                   F.coalesce(F.col("status") == F.lit("finished"), F.lit(False)).alias("finished"))
    return tries.unionByName(fin)


def _state_name(max_tries, finished: bool, limit: int) -> str:
    if finished:
        return "done"
    if max_tries is not None and max_tries >= limit:
        return "dead"
    return "retry"


def retry_state_fn(limit: int = DEFAULT_MAX_TRIES):
    """Stateful function for ``applyInPandasWithState``: the run's highest retry count and
    whether it finished, emitted on every change; the state of a done or dead run is
    dropped, since nothing can move it back."""

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        (run,) = key
        max_tries, finished = state.get if state.exists else (None, False)
        for b in batches:
            t = b["tries"].dropna()
            if len(t):
                m = int(t.max())
                max_tries = m if max_tries is None else max(max_tries, m)
            finished = bool(finished or b["finished"].any())
        name = _state_name(max_tries, finished, limit)
        if name == "retry":
            state.update((max_tries, finished))
        else:
            state.remove()
        yield pd.DataFrame({"schedule_uuid": [run], "max_tries": pd.array([max_tries], dtype="Int32"),
                            "finished": [finished], "state": [name]})

    return step


def retry_states(signals: DataFrame, limit: int = DEFAULT_MAX_TRIES) -> DataFrame:
    return signals.groupBy("schedule_uuid").applyInPandasWithState(
        retry_state_fn(limit), RETRY_STATE, _RETRY_MEMORY, "update", GroupStateTimeout.NoTimeout)


def retry_state_table(spark: SparkSession, sink: str, limit: int = DEFAULT_MAX_TRIES) -> DataFrame:
    """Current state per run from every state change emitted so far.

    A run's facts only grow (a higher count, a finish), so the emitted versions
    combine with max and or, which also covers runs whose state was dropped
    and later seen again.
    """
    v = sinks.read_batches(spark, sink, RETRY_STATE)
    per = v.groupBy("schedule_uuid").agg(F.max("max_tries").alias("max_tries"),
                                         F.bool_or("finished").alias("finished"))
    state = (F.when(F.col("finished"), F.lit("done"))
             .when(F.col("max_tries") >= F.lit(limit), F.lit("dead")).otherwise(F.lit("retry")))
    return per.select("schedule_uuid", F.col("max_tries").cast("int"), state.alias("state"))
