"""Run-log operators: the append-only ``schedule_log`` with a started row and
finished rows per run, read together with the queue log for run status.

All queries share :func:`log_rows`: payloads decoded, undecodable rows dropped
and identical rows counted once. Per-run rules are aggregations, never
windows over a whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palettespark.functions.payloads import decode_run_log
from palettespark.operators.store import DEFAULT_MAX_TRIES, all_attempts, decoded_envelopes, first_per_key

LOG_COLUMNS = ["schedule_uuid", "coordinate_uuid", "status", "filename", "number_points",
               "height", "width", "ts_ms"]
DEFAULT_WINDOW_MS = 600_000


def decode_payloads(schedule_log: DataFrame) -> DataFrame:
    """Every log row with typed payload fields and ``is_corrupt``; duplicates kept."""
    d = decode_run_log(schedule_log)
    return d.select("schedule_uuid", "created_ms", "number_points", "status", "filename",
                    "height", "width", "is_corrupt")


def ingest_schedule_log(schedule_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined raw rows); identical source rows count once."""
    d = decode_run_log(schedule_log.distinct())
    bad = d.where(F.col("is_corrupt")).select(
        "schedule_uuid", "coordinate_uuid", "json_data", "created_ms",
        F.lit("undecodable run payload").alias("reason"))
    good = d.where(~F.col("is_corrupt"))
    return good.select(*[F.col("created_ms").alias("ts_ms") if c == "ts_ms" else c for c in LOG_COLUMNS]), bad


def log_rows(schedule_log: DataFrame) -> DataFrame:
    """Decoded log rows (undecodable dropped, identical rows once), keeping the raw text."""
    d = decode_run_log(schedule_log.distinct())
    return d.where(~F.col("is_corrupt")).select(
        "schedule_uuid", "coordinate_uuid", "status", "filename", "number_points", "height", "width",
        F.col("created_ms").alias("ts_ms"), "json_data")


def _log_out(df: DataFrame) -> DataFrame:
    return df.select(*LOG_COLUMNS)


def recent_runs(schedule_log: DataFrame, now_ms: int, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Log rows written in ``[now_ms - window_ms, now_ms]``."""
    rows = log_rows(schedule_log)
    return _log_out(rows.where(F.col("ts_ms").between(F.lit(now_ms - window_ms), F.lit(now_ms))))


def finished_runs(schedule_log: DataFrame) -> DataFrame:
    """Log rows whose status field is exactly 'finished'."""
    return _log_out(log_rows(schedule_log).where(F.col("status") == F.lit("finished")))


def list_runs(schedule_log: DataFrame, now_ms: int, window_ms: int = DEFAULT_WINDOW_MS,
              limit: int = 1000) -> DataFrame:
    """The newest ``limit`` rows of the window, ranked (a bounded top-k)."""
    rows = log_rows(schedule_log).where(
        F.col("ts_ms").between(F.lit(now_ms - window_ms), F.lit(now_ms)))
    order = [F.col("ts_ms").desc(), F.col("schedule_uuid").asc(), F.col("status").asc_nulls_last(),
             F.col("json_data").asc()]
    top = rows.orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(*LOG_COLUMNS, "rank")


def run_latency(schedule_log: DataFrame) -> DataFrame:
    """Per started run: first start, first finish and their difference."""
    rows = log_rows(schedule_log)
    per = rows.groupBy("schedule_uuid").agg(
        F.min(F.when(F.col("status") == F.lit("started"), F.col("ts_ms"))).alias("start_ms"),
        F.min(F.when(F.col("status") == F.lit("finished"), F.col("ts_ms"))).alias("end_ms"))
    return per.where(F.col("start_ms").isNotNull()).select(
        "schedule_uuid", "start_ms", "end_ms", (F.col("end_ms") - F.col("start_ms")).alias("latency_ms"))


def latest_run_latencies(schedule_log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recently started runs, ranked from 1."""
    lat = run_latency(schedule_log)
    order = [F.col("start_ms").desc(), F.col("schedule_uuid").asc()]
    top = lat.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "schedule_uuid", "start_ms", "end_ms", "latency_ms")


def first_finished(schedule_log: DataFrame) -> DataFrame:
    """Each run's first finished row (least time, ties by smallest payload text)."""
    fin = log_rows(schedule_log).where(F.col("status") == F.lit("finished"))
    return first_per_key(fin, ["schedule_uuid"], ["ts_ms", "json_data"],
                         ["coordinate_uuid", "status", "filename", "number_points", "height", "width"])


def unseen_finished_runs(schedule_log: DataFrame, seen_until_ms: int) -> DataFrame:
    """Runs whose first finish comes after what the viewer has already been shown."""
    first = first_finished(schedule_log)
    return _log_out(first.where(F.col("ts_ms") > F.lit(seen_until_ms)))


def run_status(log: DataFrame, attempts: DataFrame, max_tries: int = DEFAULT_MAX_TRIES) -> DataFrame:
    """Status per run from decoded log rows and readable message attempts."""
    from_log = log.groupBy("schedule_uuid").agg(
        F.min(F.when(F.col("status") == F.lit("started"), F.col("ts_ms"))).alias("started_ms"),
        F.min(F.when(F.col("status") == F.lit("finished"), F.col("ts_ms"))).alias("finished_ms"))
    from_queue = attempts.groupBy("schedule_uuid").agg(F.max("num_tries").alias("max_tries"))
    j = from_log.join(from_queue, "schedule_uuid", "full")
    state = (F.when(F.col("finished_ms").isNotNull(), F.lit("finished"))
             .when(F.col("max_tries") >= F.lit(max_tries), F.lit("dead"))
             .otherwise(F.lit("pending")))
    return j.select("schedule_uuid", "started_ms", "finished_ms", F.col("max_tries").cast("int"),
                    state.alias("state"), (F.col("finished_ms") - F.col("started_ms")).alias("latency_ms"))


def run_status_report(schedule_log: DataFrame, run_messages: DataFrame,
                      max_tries: int = DEFAULT_MAX_TRIES) -> DataFrame:
    """Finished, pending or dead for every run known to the log or the queues."""
    return run_status(log_rows(schedule_log), all_attempts(run_messages), max_tries)


def dead_letter_runs(schedule_log: DataFrame, run_messages: DataFrame,
                     max_tries: int = DEFAULT_MAX_TRIES) -> DataFrame:
    """Runs that gave up, with the coordinate id and queue of their highest-count message.

    The message is chosen by one ordered minimum: highest count, then smallest
    coordinate id, then latest delivery, then smallest queue name.
    """
    status = run_status_report(schedule_log, run_messages, max_tries).where(F.col("state") == F.lit("dead"))
    att = all_attempts(run_messages)
    pick = att.groupBy("schedule_uuid").agg(
        F.min(F.struct((-F.col("num_tries")).alias("t"), F.col("coordinate_uuid").alias("c"),
                       (-F.col("delivered_ms")).alias("d"), F.col("queue").alias("q"))).alias("best"),
        F.max("delivered_ms").alias("last_delivered_ms"))
    return (status.select("schedule_uuid", "max_tries").join(pick, "schedule_uuid")
            .select("schedule_uuid", F.col("best.c").alias("coordinate_uuid"),
                    F.col("best.q").alias("last_queue"), "max_tries", "last_delivered_ms"))


def finished_results(schedule_log: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Each finished run's filename and size with its stored quantized points.

    The result of a run is the earliest parsable analyzer payload of its
    coordinate id; runs without one give no rows.
    """
    first = first_finished(schedule_log).select("schedule_uuid", "coordinate_uuid", "filename", "height", "width")
    res = (decoded_envelopes(envelopes)
           .where((F.col("stage") == F.lit("analyzer")) & ~F.col("p.is_corrupt"))
           .select("coordinate_uuid", "created_ms", "json_data", F.col("p.coordinates").alias("coords")))
    best = first_per_key(res, ["coordinate_uuid"], ["created_ms", "json_data"], ["coords"])
    j = first.join(best.select("coordinate_uuid", "coords"), "coordinate_uuid")
    return j.select("schedule_uuid", "coordinate_uuid", "filename", "height", "width",
                    F.posexplode("coords").alias("idx", "c")).select(
        "schedule_uuid", "coordinate_uuid", "filename", "height", "width", F.col("idx").cast("int"),
        F.col("c.x").alias("x"), F.col("c.y").alias("y"), F.col("c.z").alias("z"))
