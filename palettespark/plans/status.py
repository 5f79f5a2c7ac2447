"""A run status table kept current by merging batches of log rows and messages.

The table stores, per run, the partial facts that decide its status: the first
started time, the first finished time and the highest retry count. Merging a
batch combines those facts with ``min``/``max``, which is commutative,
associative and idempotent: batch order does not matter and merging a batch
twice changes nothing. A merge appends the rows of the runs that it changes, and
reading combines the rows of a run, so a merge never rewrites the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palettespark.operators import runlog, store
from palettespark.plans.common import table
from palettespark.sources.stage_store import batch_id_for, store_root, table_in

STATE_SCHEMA = "schedule_uuid string, started_ms bigint, finished_ms bigint, max_tries int"


def batch_facts(log_batch: DataFrame, message_batch: DataFrame) -> DataFrame:
    """Per-run facts of one batch of raw log rows and raw messages."""
    log = runlog.log_rows(log_batch)
    from_log = log.groupBy("schedule_uuid").agg(
        F.min(F.when(F.col("status") == F.lit("started"), F.col("ts_ms"))).alias("started_ms"),
        F.min(F.when(F.col("status") == F.lit("finished"), F.col("ts_ms"))).alias("finished_ms"),
        F.lit(None).cast("int").alias("max_tries"))
    from_msgs = store.all_attempts(message_batch).groupBy("schedule_uuid").agg(
        F.lit(None).cast("long").alias("started_ms"), F.lit(None).cast("long").alias("finished_ms"),
        F.max("num_tries").cast("int").alias("max_tries"))
    return from_log.unionByName(from_msgs)


def merge(facts: DataFrame) -> DataFrame:
    """One row per run from any number of partial ones."""
    return (facts.groupBy("schedule_uuid")
            .agg(F.min("started_ms").alias("started_ms"), F.min("finished_ms").alias("finished_ms"),
                 F.max("max_tries").alias("max_tries")))


def status_view(state: DataFrame, max_tries: int = store.DEFAULT_MAX_TRIES) -> DataFrame:
    st = (F.when(F.col("finished_ms").isNotNull(), F.lit("finished"))
          .when(F.col("max_tries") >= F.lit(max_tries), F.lit("dead")).otherwise(F.lit("pending")))
    return state.select("schedule_uuid", "started_ms", "finished_ms", F.col("max_tries").cast("int"),
                        st.alias("state"), (F.col("finished_ms") - F.col("started_ms")).alias("latency_ms"))


def upsert(spark: SparkSession, path: str, facts: DataFrame) -> DataFrame:
    """Merge ``facts`` into the status table at ``path``, created when absent; returns the whole table."""
    spark.createDataFrame([], STATE_SCHEMA).write.mode("append").parquet(path)
    known = merge(spark.read.schema(STATE_SCHEMA).parquet(path))
    merge(known.unionByName(facts)).exceptAll(known).write.mode("append").parquet(path)
    return merge(spark.read.schema(STATE_SCHEMA).parquet(path))


def upsert_run_status_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the run log and the queues as they stand into the stored status table.

    Without ``store_dir`` each folder of tables has its own status table in the session's store.
    """
    path = (table_in(store_dir, "run_status") if store_dir
            else table_in(store_root(spark), "run_status_" + batch_id_for("status", tables_dir)))
    facts = batch_facts(table(spark, tables_dir, "schedule_log"), table(spark, tables_dir, "run_messages"))
    return status_view(upsert(spark, path, facts))
