"""Runs that gave up, reported while messages and log rows stream in.

Three sinks are kept. ``limits`` holds each batch's first message at the retry
limit per run, which few runs ever reach. ``finished`` holds the ids of finished
runs. ``reports`` is what a listener follows: a run is ``dead`` once, and
``withdrawn`` if its finished row arrives after that. The current answer is read
from the first two, so it does not depend on the order in which rows arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palettespark.operators.store import DEFAULT_MAX_TRIES, all_attempts
from palettespark.sources.stage_store import table_in
from palettespark.streaming import sinks
from palettespark.streaming.flows import decoded_log

RUN = T.StructField("schedule_uuid", T.StringType())
MESSAGE = T.StructType([
    T.StructField("dead_ms", T.LongType()), T.StructField("delivery_id", T.LongType()),
    T.StructField("coordinate_uuid", T.StringType()), T.StructField("queue", T.StringType()),
    T.StructField("num_tries", T.IntegerType()),
])
SINKS = {"limits": T.StructType([RUN, *MESSAGE]), "finished": T.StructType([RUN]),
         "reports": T.StructType([RUN, *MESSAGE, T.StructField("action", T.StringType())])}


def run_endings(messages_stream: DataFrame, log_stream: DataFrame, max_tries: int = DEFAULT_MAX_TRIES) -> DataFrame:
    """(schedule_uuid, message): messages at the retry limit, and finished log rows with a null message (stateless)."""
    message = F.struct(F.col("delivered_ms").alias("dead_ms"), "delivery_id", "coordinate_uuid", "queue", "num_tries")
    at_limit = all_attempts(messages_stream).where(F.col("num_tries") >= max_tries).select("schedule_uuid", message.alias("message"))
    finished = decoded_log(log_stream).where("status = 'finished'")
    return at_limit.union(finished.select("schedule_uuid", F.lit(None).cast(MESSAGE)))


def init(spark: SparkSession, root: str) -> None:
    for name, schema in SINKS.items():
        sinks.init_sink(spark, table_in(root, name), schema)


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return sinks.read_batches(spark, table_in(root, name), SINKS[name])


def _first(messages: DataFrame, columns: list[str]) -> DataFrame:
    """The message with which each run first reached the limit."""
    return messages.groupBy("schedule_uuid").agg(F.min(F.struct(*columns)).alias("m")).select("schedule_uuid", "m.*")


def writer(root: str):
    """``foreachBatch`` function storing a batch's endings and the reports that follow from them.

    A report depends on this and earlier batches only, so a replayed batch writes the same ones.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now, earlier = F.col(sinks.BATCH_COL) == batch_id, F.col(sinks.BATCH_COL) < batch_id
        messages = batch.where("message IS NOT NULL").select("schedule_uuid", "message.*")
        sinks.write_batch(_first(messages, MESSAGE.names), table_in(root, "limits"), batch_id)
        sinks.write_batch(batch.where("message IS NULL").select("schedule_uuid").distinct(), table_in(root, "finished"), batch_id)

        reported = _read(spark, root, "reports").where(earlier)
        dead = _read(spark, root, "limits").where(now).join(reported, "schedule_uuid", "left_anti")
        if not dead.isEmpty():  # only then is the history of finished runs searched, for the few runs at the limit
            over = _read(spark, root, "finished").join(dead, "schedule_uuid", "left_semi")
            dead = dead.join(over, "schedule_uuid", "left_anti")
        back = (reported.join(reported.where("action = 'withdrawn'"), "schedule_uuid", "left_anti")
                .join(_read(spark, root, "finished").where(now), "schedule_uuid", "left_semi"))
        news = dead.withColumn("action", F.lit("dead")).select(*SINKS["reports"].names).union(
            back.withColumn("action", F.lit("withdrawn")).select(*SINKS["reports"].names))
        sinks.write_batch(news, table_in(root, "reports"), batch_id)

    return write


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Runs that reached the limit and never finished, as far as rows have arrived."""
    first = _first(_read(spark, root, "limits"), MESSAGE.names)
    open_runs = first.join(_read(spark, root, "finished"), "schedule_uuid", "left_anti")
    return open_runs.select("schedule_uuid", "coordinate_uuid", "queue", "num_tries", "dead_ms")


def reports(spark: SparkSession, root: str) -> DataFrame:
    """Every report made so far, with its batch."""
    return _read(spark, root, "reports")
