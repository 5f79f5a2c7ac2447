"""Alerts for workers whose heartbeats stop, raised while they are still silent.

A stream of heartbeats is also a clock: the newest beat of any worker tells how
late it is. Each batch stores the first and last beat per worker and stretch of
time, in which no gap can be long enough for an alert. After each batch the
silences are worked out anew from these summaries and compared with the alerts
sent so far, so an alert needs no later row of its worker, and a late beat
withdraws an alert that it disproves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palettespark.sources.stage_store import table_in
from palettespark.streaming import sinks
from palettespark.streaming.flows import DEFAULT_TTL_S, WORKER_BUCKETS, merge_summaries, worker_buckets

WORKER = ["node", "service"]
ALERT = ["silent_from_ms", "alert_ms", "back_ms"]
ALERTS = T.StructType([*[T.StructField(c, T.StringType()) for c in WORKER], *[T.StructField(c, T.LongType()) for c in ALERT],
                       T.StructField("action", T.StringType())])
SINKS = {"beats": WORKER_BUCKETS, "alerts": ALERTS}


def silences(buckets: DataFrame, workers: DataFrame, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """Silences of more than ``ttl_s`` seconds of the expected ``workers`` (node, service).

    ``buckets`` summarise all beats, also those of other workers, which only move
    the clock. A silence begins at the clock's start or at a beat; ``back_ms`` is the
    beat that ends it, null if there is none.
    """
    clock = buckets.agg(F.min("first_ms").alias("begin"), F.max("last_ms").alias("now"))
    expected = workers.select(*WORKER).distinct()
    start = expected.crossJoin(F.broadcast(clock)).where("begin IS NOT NULL").select(
        *WORKER, F.lit(None).cast("long").alias("bucket_ms"), F.col("begin").alias("first_ms"), F.col("begin").alias("last_ms"))
    marks = start.unionByName(merge_summaries(buckets, WORKER).join(expected, WORKER, "left_semi"))
    following = F.lead("first_ms").over(Window.partitionBy(*WORKER).orderBy(F.col("bucket_ms").asc_nulls_first()))
    gaps = marks.withColumn("back_ms", following).crossJoin(F.broadcast(clock.select("now")))
    long = F.coalesce("back_ms", "now") - F.col("last_ms") > ttl_s * 1000
    return gaps.where(long).select(*WORKER, F.col("last_ms").alias("silent_from_ms"), (F.col("last_ms") + ttl_s * 1000).alias("alert_ms"), "back_ms")


def changes(current: DataFrame, sent: DataFrame) -> DataFrame:
    """What to tell a listener who knows the alerts ``sent`` (with their batch): alerts raised, closed or withdrawn.

    An alert that a later beat has already ended when it is found is only closed.
    """
    key = [*WORKER, "silent_from_ms"]
    known = (sent.groupBy(*key).agg(F.max_by(F.struct("alert_ms", "back_ms", "action"), sinks.BATCH_COL).alias("k"))
             .where("k.action != 'withdrawn'"))
    both = current.withColumn("is_current", F.lit(True)).join(known, key, "full")
    action = (F.when(F.col("is_current").isNull(), F.lit("withdrawn"))
              .when(F.col("k").isNull() | ~F.col("back_ms").eqNullSafe(F.col("k.back_ms")),
                    F.when(F.col("back_ms").isNull(), F.lit("raised")).otherwise(F.lit("closed"))))
    return both.withColumn("action", action).where("action IS NOT NULL").select(
        *key, F.coalesce("alert_ms", "k.alert_ms").alias("alert_ms"), "back_ms", "action").select(*ALERTS.names)


def init(spark: SparkSession, root: str) -> None:
    for name, schema in SINKS.items():
        sinks.init_sink(spark, table_in(root, name), schema)


def writer(root: str, workers: DataFrame, ttl_s: int = DEFAULT_TTL_S):
    """``foreachBatch`` function storing a batch's beats and the alerts that change with them."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sinks.write_batch(worker_buckets(batch, ttl_s), table_in(root, "beats"), batch_id)
        sent = sinks.read_batches(spark, table_in(root, "alerts"), ALERTS, before_batch=batch_id)
        sinks.write_batch(changes(silence_alerts(spark, root, workers, ttl_s), sent), table_in(root, "alerts"), batch_id)

    return write


def silence_alerts(spark: SparkSession, root: str, workers: DataFrame, ttl_s: int = DEFAULT_TTL_S) -> DataFrame:
    """All alerts that the beats stored so far give."""
    return silences(sinks.read_batches(spark, table_in(root, "beats"), WORKER_BUCKETS), workers, ttl_s)


def alert_log(spark: SparkSession, root: str) -> DataFrame:
    """Every alert as it was raised, closed or withdrawn, with its batch."""
    return sinks.read_batches(spark, table_in(root, "alerts"), ALERTS)
