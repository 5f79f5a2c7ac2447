"""Stage-event and worker-liveness operators.

``stage_events`` rows are (node, 10 ms bucket, source, message, schedule id) as
dumped from the nodes' key stores; ``worker_heartbeats`` are (node, service,
seen time); ``worker_roster`` lists the workers expected to report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NODES = ("node-a", "node-b", "node-c", "node-d", "node-e")
EVENT_TTL_S = 900
HEARTBEAT_TTL_S = 180
EVENT_COLUMNS = ["node", "bucket", "source", "message", "schedule_id"]


# Reference SQL for bucket_events over the stored table.
BUCKET_EVENTS_SQL = """
SELECT node, bucket, bucket * 10 AS ts_ms, make_timestamp(bucket * 10000) AS ts,
       date_trunc('minute', make_timestamp(bucket * 10000)) AS minute, source, message
FROM stage_events
"""


def bucket_events(events: DataFrame) -> DataFrame:
    """Epoch milliseconds, UTC timestamp and UTC minute of every event (duplicates kept)."""
    ts_ms = F.col("bucket") * F.lit(10)
    ts = F.timestamp_millis(ts_ms)
    return events.select("node", "bucket", ts_ms.alias("ts_ms"), ts.alias("ts"),
                         F.date_trunc("minute", ts).alias("minute"), "source", "message")


def live_events(events: DataFrame, now_ms: int, ttl_s: int = EVENT_TTL_S) -> DataFrame:
    """Distinct events from the last ``ttl_s`` seconds up to ``now_ms`` (both ends included)."""
    ts_ms = F.col("bucket") * F.lit(10)
    lo = now_ms - ttl_s * 1000
    live = events.where((F.col("bucket") >= F.lit(-(-lo // 10))) & (F.col("bucket") <= F.lit(now_ms // 10)))
    return (live.select("node", ts_ms.alias("ts_ms"), "source", "message", "schedule_id").distinct()
            .where(F.col("ts_ms").between(F.lit(lo), F.lit(now_ms))))


def latest_event_per_bucket(events: DataFrame) -> DataFrame:
    """One event per node and bucket, as a key store that overwrites a key keeps one.

    The dump carries no write order inside a bucket, but a stage writes its
    outcome after ``started``, so an outcome wins over it; among the rest the
    greatest by (message, source, schedule id) stays, whatever the partitioning.
    """
    best = F.max(F.struct((F.col("message") != "started").alias("is_outcome"), "message", "source", "schedule_id")).alias("e")
    return (events.groupBy("node", "bucket").agg(best)
            .select("node", "bucket", (F.col("bucket") * F.lit(10)).alias("ts_ms"),
                    F.col("e.source").alias("source"), F.col("e.message").alias("message"),
                    F.col("e.schedule_id").alias("schedule_id")))


# Reference SQL for union_node_logs with the default node list.
UNION_NODE_LOGS_SQL = """
SELECT node, bucket, source, message, schedule_id
FROM stage_events
WHERE node IN ('node-a', 'node-b', 'node-c', 'node-d', 'node-e')
"""


def union_node_logs(logs: dict[str, DataFrame] | DataFrame, nodes=DEFAULT_NODES) -> DataFrame:
    """Merge per-node stage logs into one log tagged by node.

    ``logs`` is either a mapping from node name to that node's log (nodes
    without a log are skipped) or one combined table filtered to ``nodes``.
    """
    if isinstance(logs, DataFrame):
        return logs.where(F.col("node").isin(list(nodes))).select(*EVENT_COLUMNS)
    parts = [df.withColumn("node", F.lit(n)).select(*EVENT_COLUMNS)
             for n, df in logs.items() if n in nodes and df is not None]
    if not parts:
        raise ValueError("no node logs to merge")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stale_workers(roster: DataFrame, heartbeats: DataFrame, now_ms: int,
                  ttl_s: int = HEARTBEAT_TTL_S) -> DataFrame:
    """Expected workers silent for more than ``ttl_s`` seconds, or never seen."""
    workers = roster.select("node", "service").distinct()
    last = (heartbeats.where(F.col("seen_ms") <= F.lit(now_ms))
            .groupBy("node", "service").agg(F.max("seen_ms").alias("last_seen_ms")))
    j = workers.join(last, ["node", "service"], "left")
    stale = F.col("last_seen_ms").isNull() | (F.lit(now_ms) - F.col("last_seen_ms") > F.lit(ttl_s * 1000))
    return j.where(stale).select("node", "service", "last_seen_ms")


def event_dump(events: DataFrame, now_ms: int, ttl_s: int = EVENT_TTL_S) -> DataFrame:
    """Per node, a map from live bucket to the event text the key store would hold.

    The map of one node is bounded by the live window (``ttl_s`` seconds of
    10 ms buckets), not by the size of the log.
    """
    lo_bucket = -(-(now_ms - ttl_s * 1000) // 10)
    live = events.where(F.col("bucket").between(F.lit(lo_bucket), F.lit(now_ms // 10)))
    latest = latest_event_per_bucket(live)
    text = F.to_json(F.struct(F.col("source"), F.col("message"), F.col("schedule_id").alias("scheduleid")))
    return (latest.groupBy("node")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("bucket", text.alias("event")))))
                 .alias("events"),
                 F.count(F.lit(1)).alias("n_events")))
