"""Upkeep of the run flow: where runs spend their time, runs whose records
contradict each other, and payloads that are no longer needed.

Every rule per run or coordinate id is an aggregation that Spark combines
map-side, so one busy run never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palettespark.operators.runlog import log_rows
from palettespark.operators.store import all_attempts, decoded_envelopes, first_per_key

STAGES = ["collector", "analyzer", "webserver"]
HOUR_MS = 3_600_000


def stage_times(run_messages: DataFrame, schedule_log: DataFrame) -> DataFrame:
    """When each run entered and left each stage: schedule_uuid, stage, entered_ms, left_ms (null while inside).

    A run enters a stage with its first message on that queue. It leaves by
    entering the next stage, and leaves the last one with its first finished row.
    """
    entered = all_attempts(run_messages).groupBy("schedule_uuid").agg(
        *[F.min(F.when(F.col("queue") == F.lit(s), F.col("delivered_ms"))).alias(s) for s in STAGES])
    finished = (log_rows(schedule_log).where(F.col("status") == F.lit("finished"))
                .groupBy("schedule_uuid").agg(F.min("ts_ms").alias("finished")))
    steps = [F.struct(F.lit(s).alias("stage"), F.col(s).alias("entered_ms"), F.col(after).alias("left_ms"))
             for s, after in zip(STAGES, [*STAGES[1:], "finished"])]
    return (entered.join(finished, "schedule_uuid", "left")
            .select("schedule_uuid", F.explode(F.array(*steps)).alias("s")).select("schedule_uuid", "s.*")
            .where(F.col("entered_ms").isNotNull()))


def stage_time_report(run_messages: DataFrame, schedule_log: DataFrame) -> DataFrame:
    """Per stage and UTC hour of entry: runs that entered and left, and the time they took.

    Percentiles are values that occur: the smallest with at least that share of
    the runs at or below it. They are null where no run left.
    """
    times = stage_times(run_messages, schedule_log).select(
        F.timestamp_millis(F.col("entered_ms") - F.pmod("entered_ms", F.lit(HOUR_MS))).alias("hour"), "stage",
        (F.col("left_ms") - F.col("entered_ms")).alias("ms"))
    share = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY ms)").cast("long")
    return times.groupBy("hour", "stage").agg(
        F.count("*").alias("n_entered"), F.count("ms").alias("n_left"),
        share(0.5).alias("p50_ms"), share(0.95).alias("p95_ms"), F.max("ms").alias("max_ms"))


def readable_results(envelopes: DataFrame) -> DataFrame:
    """Analyzer payloads that can be decoded: coordinate_uuid, created_ms, json_data, n_points (of the stored list)."""
    return (decoded_envelopes(envelopes).where((F.col("stage") == F.lit("analyzer")) & ~F.col("p.is_corrupt"))
            .select("coordinate_uuid", "created_ms", "json_data", F.coalesce(F.size("p.coordinates"), F.lit(0)).alias("n_points")))


def reconcile_runs(schedule_log: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Runs whose log and stored result contradict each other, one row per run and fault.

    Faults: 'no start', 'early finish', 'no result', 'wrong count' (the log and
    the result disagree on the number of points) and 'not finished' (a result is
    stored, yet the log has no finish). Sound runs give no row.
    """
    first = lambda status: F.min(F.when(F.col("status") == F.lit(status), F.struct(
        "ts_ms", "coordinate_uuid", "json_data", "number_points")))
    runs = log_rows(schedule_log).groupBy("schedule_uuid").agg(first("started").alias("start"), first("finished").alias("finish"))
    runs = runs.withColumn("coordinate_uuid", F.when(F.col("finish").isNotNull(), F.col("finish.coordinate_uuid"))
                           .otherwise(F.col("start.coordinate_uuid")))
    results = first_per_key(readable_results(envelopes), ["coordinate_uuid"], ["created_ms", "json_data"], ["n_points"])
    start, finish, result = F.col("start").isNotNull(), F.col("finish").isNotNull(), F.col("n_points").isNotNull()
    faults = {"no start": finish & ~start,
              "early finish": F.col("finish.ts_ms") < F.col("start.ts_ms"),
              "no result": finish & ~result,
              "wrong count": F.col("finish.number_points") != F.col("n_points"),
              "not finished": start & result & ~finish}
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in faults.items()]))
    return (runs.join(results.select("coordinate_uuid", "n_points"), "coordinate_uuid", "left")
            .select("schedule_uuid", F.explode(found).alias("fault"), "coordinate_uuid"))


def purge_finished_payloads(envelopes: DataFrame, schedule_log: DataFrame) -> DataFrame:
    """The coordinate store without the request and original points of completed runs.

    An id is complete when a readable result with points is stored for it and
    every run that the log names with it has finished. Results always stay.
    """
    stored = readable_results(envelopes).where(F.col("n_points") > 0).select("coordinate_uuid").distinct()
    finished = (log_rows(schedule_log).where(F.col("status") == F.lit("finished"))
                .select("schedule_uuid", F.lit(True).alias("finished")).distinct())
    complete = (schedule_log.select("coordinate_uuid", "schedule_uuid").distinct().join(finished, "schedule_uuid", "left")
                .groupBy("coordinate_uuid").agg(F.min(F.coalesce("finished", F.lit(False))).alias("finished"))
                .where("finished").join(stored, "coordinate_uuid").select(F.col("coordinate_uuid").alias("complete_id")))
    done = (F.col("coordinate_uuid") == F.col("complete_id")) & F.col("stage").isin("webserver", "collector")
    return envelopes.join(complete, done, "left_anti")
