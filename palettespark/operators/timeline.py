"""Questions about the order of things in time: queue lengths, silent workers, steps out of order.

Running totals and "the last one before" are windows over time. One key can hold
a third of all rows, so a window never spans a whole key: time is cut into
buckets, each bucket is a window of its own, and :func:`before_bucket` brings in
what all earlier buckets come to, from one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palettespark.operators.runlog import log_rows
from palettespark.operators.store import DEFAULT_MAX_TRIES, all_attempts, messages

BUCKET_MS = 600_000
QUEUES = ("collector", "analyzer", "webserver")
#: The steps of a run in their right order.
STEPS = ("started", *QUEUES, "finished")


def bucketed(rows: DataFrame, ts: str, bucket_ms: int = BUCKET_MS) -> DataFrame:
    return rows.withColumn("bucket", F.floor(F.col(ts) / F.lit(bucket_ms)).cast("long"))


def before_bucket(rows: DataFrame, keys: list[str], value: Column, combine: Callable[[str], Column]) -> DataFrame:
    """Add ``before``: ``combine`` (such as ``F.sum``) of ``value`` over all earlier buckets of the same keys."""
    per = rows.groupBy(*keys, "bucket").agg(combine(value).alias("_of"))
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(per.select(*keys, "bucket", combine("_of").over(earlier).alias("before")), [*keys, "bucket"])


def previous(rows: DataFrame, keys: list[str], ts: str, order: list[str], value: Column,
             bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Add ``previous``: ``value`` of the row before this one among those with the same keys, by ``ts``, then ``order``.

    Keys, ``ts`` and ``order`` together name a row.
    """
    place = F.struct(ts, *order, value.alias("_value"))
    marked = before_bucket(bucketed(rows, ts, bucket_ms).withColumn("_place", place), keys, F.col("_place"), F.max)
    near = F.lag("_place").over(Window.partitionBy(*keys, "bucket").orderBy("_place"))
    return marked.withColumn("previous", F.coalesce(near, "before")["_value"]).drop("_place", "bucket", "before")


# ---- runs waiting in each stage ------------------------------------------------------

def stage_waits(run_messages: DataFrame, schedule_log: DataFrame, max_tries: int = DEFAULT_MAX_TRIES) -> DataFrame:
    """When each run waited in each stage: schedule_uuid, stage, enter_ms, leave_ms (null while it waits).

    A run enters a stage with its first message there. It leaves when it enters a
    later stage, finishes, or its message reaches ``max_tries``.
    """
    first = lambda when: F.min(F.when(when, F.col("delivered_ms")))
    per_run = all_attempts(run_messages).groupBy("schedule_uuid").agg(
        *[first(F.col("queue") == q).alias(f"in_{q}") for q in QUEUES],
        *[first((F.col("queue") == q) & (F.col("num_tries") >= max_tries)).alias(f"dead_{q}") for q in QUEUES])
    finished = (log_rows(schedule_log).where("status = 'finished'").groupBy("schedule_uuid").agg(F.min("ts_ms").alias("end")))
    stages = [F.struct(F.lit(q).alias("stage"), F.col(f"in_{q}").alias("enter_ms"),
                       F.least(*[F.col(f"in_{later}") for later in QUEUES[k + 1:]], F.col("end"), F.col(f"dead_{q}")).alias("leave_ms"))
              for k, q in enumerate(QUEUES)]
    waits = per_run.join(finished, "schedule_uuid", "left").select("schedule_uuid", F.inline(F.array(*stages)))
    return waits.where("enter_ms IS NOT NULL AND (leave_ms IS NULL OR leave_ms > enter_ms)")


def stage_queue_depth(run_messages: DataFrame, schedule_log: DataFrame, max_tries: int = DEFAULT_MAX_TRIES,
                      bucket_ms: int = BUCKET_MS) -> DataFrame:
    """How many runs wait in each stage, from each moment at which the number changes."""
    waits = stage_waits(run_messages, schedule_log, max_tries)
    moves = waits.select("stage", F.inline(F.array(
        F.struct(F.col("enter_ms").alias("at_ms"), F.lit(1).alias("change")),
        F.struct(F.col("leave_ms").alias("at_ms"), F.lit(-1).alias("change"))))).where("at_ms IS NOT NULL")
    moments = moves.groupBy("stage", "at_ms").agg(F.sum("change").alias("change")).where("change != 0")
    split = before_bucket(bucketed(moments, "at_ms", bucket_ms), ["stage"], F.col("change"), F.sum)
    so_far = F.sum("change").over(Window.partitionBy("stage", "bucket").orderBy("at_ms"))
    return split.select("stage", "at_ms", (F.coalesce("before", F.lit(0)) + so_far).cast("long").alias("n_waiting"))


# ---- work logged by workers that no longer report ---------------------------------------

def events_of_silent_workers(stage_events: DataFrame, worker_heartbeats: DataFrame, ttl_s: int = 180,
                             bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Events logged when their worker's last heartbeat was more than ``ttl_s`` seconds old, or had never come.

    A worker is a node and service, spelt exactly alike in both tables. Events and
    beats are merged by time, where a beat comes before an event of the same
    millisecond; the last beat so far is then a running maximum.
    """
    shown = ["message", "schedule_id"]
    events = stage_events.distinct().select("node", "source", (F.col("bucket") * 10).alias("ts_ms"), *shown, F.lit(None).cast("long").alias("seen_ms"))
    beats = worker_heartbeats.select("node", F.col("service").alias("source"), F.col("seen_ms").alias("ts_ms"),
                                     *[F.lit(None).cast("string").alias(c) for c in shown], "seen_ms").distinct()
    merged = before_bucket(bucketed(events.union(beats), "ts_ms", bucket_ms), ["node", "source"], F.col("seen_ms"), F.max)
    # With a range frame, all rows of one millisecond see each other.
    so_far = F.max("seen_ms").over(Window.partitionBy("node", "source", "bucket").orderBy("ts_ms"))
    last = merged.withColumn("last_seen_ms", F.greatest("before", so_far)).where("seen_ms IS NULL")
    silent = F.col("last_seen_ms").isNull() | (F.col("ts_ms") - F.col("last_seen_ms") > ttl_s * 1000)
    return last.where(silent).select("node", "source", "ts_ms", *shown, "last_seen_ms")


# ---- steps in a forbidden order ------------------------------------------------------------

def run_steps(run_messages: DataFrame, schedule_log: DataFrame) -> DataFrame:
    """Every run's steps: schedule_uuid, ts_ms, step (its place in ``STEPS``) and tries (null for log rows).

    The first started and first finished row count, and each message once, however often it was delivered.
    """
    place = lambda name: (F.array_position(F.array(*map(F.lit, STEPS)), name) - 1).cast("int")
    logged = (log_rows(schedule_log).where(F.col("status").isin("started", "finished")).groupBy("schedule_uuid", "status")
              .agg(F.min("ts_ms").alias("ts_ms")).select("schedule_uuid", "ts_ms", place(F.col("status")).alias("step"), F.lit(None).cast("int").alias("tries")))
    sent = messages(run_messages).where(F.col("queue").isin(*QUEUES))
    return logged.union(sent.select("schedule_uuid", F.col("delivered_ms").alias("ts_ms"), place(F.col("queue")).alias("step"), F.col("num_tries").alias("tries")))


def run_order_faults(run_messages: DataFrame, schedule_log: DataFrame) -> DataFrame:
    """Runs whose steps came in a forbidden order, one row per run and kind of fault.

    ``back``: a step before the furthest one so far. ``skip``: a step more than one
    beyond it, or a first step other than 'started'. ``count``: a message with fewer
    tries than an earlier one. Steps are read by time, then in their right order,
    then by tries. A run's retries end at the limit, so its steps stay few.
    """
    order = ["ts_ms", "step", F.coalesce("tries", F.lit(-1)).alias("t")]
    earlier = Window.partitionBy("schedule_uuid").orderBy("ts_ms", "step", F.coalesce("tries", F.lit(-1))).rowsBetween(Window.unboundedPreceding, -1)
    seen = run_steps(run_messages, schedule_log).withColumn("furthest", F.coalesce(F.max("step").over(earlier), F.lit(-1))) \
        .withColumn("most_tries", F.max("tries").over(earlier))
    faults = F.array_compact(F.array(
        F.when(F.col("step") < F.col("furthest"), F.lit("back")), F.when(F.col("step") > F.col("furthest") + 1, F.lit("skip")),
        F.when(F.col("tries") < F.col("most_tries"), F.lit("count"))))
    found = seen.select("schedule_uuid", F.explode(faults).alias("fault"), F.struct(*order).alias("at"))
    per = found.groupBy("schedule_uuid", "fault").agg(F.count("*").alias("n_steps"), F.min("at").alias("first"))
    return per.select("schedule_uuid", "fault", "n_steps", F.get(F.array(*map(F.lit, STEPS)), F.col("first.step")).alias("first_step"),
                      F.col("first.ts_ms").alias("first_ms"))
