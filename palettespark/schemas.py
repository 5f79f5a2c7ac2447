"""Explicit schemas of every stored table and payload.

Readers always pass these to Spark, so a table with a missing or retyped column
fails at scan time instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

COORD = T.DecimalType(9, 3)

IMAGE_FILES = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("n_channels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

START_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_ms", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

PAYLOAD_ENVELOPES = T.StructType([
    T.StructField("coordinate_uuid", T.StringType()),
    T.StructField("schedule_uuid", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("json_data", T.StringType()),
    T.StructField("created_ms", T.LongType()),
])

PIXEL_POINTS = T.StructType([
    T.StructField("coordinate_uuid", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("idx", T.LongType()),
    T.StructField("x", COORD),
    T.StructField("y", COORD),
    T.StructField("z", COORD),
])

RUN_MESSAGES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("queue", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("delivered_ms", T.LongType()),
])

SCHEDULE_LOG = T.StructType([
    T.StructField("schedule_uuid", T.StringType()),
    T.StructField("coordinate_uuid", T.StringType()),
    T.StructField("json_data", T.StringType()),
    T.StructField("created_ms", T.LongType()),
])

STAGE_EVENTS = T.StructType([
    T.StructField("node", T.StringType()),
    T.StructField("bucket", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("schedule_id", T.StringType()),
])

WORKER_HEARTBEATS = T.StructType([
    T.StructField("node", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("seen_ms", T.LongType()),
])

WORKER_ROSTER = T.StructType([
    T.StructField("node", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("rack", T.StringType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

TABLES = {
    "image_files": IMAGE_FILES,
    "start_requests": START_REQUESTS,
    "payload_envelopes": PAYLOAD_ENVELOPES,
    "pixel_points": PIXEL_POINTS,
    "run_messages": RUN_MESSAGES,
    "schedule_log": SCHEDULE_LOG,
    "stage_events": STAGE_EVENTS,
    "worker_heartbeats": WORKER_HEARTBEATS,
    "worker_roster": WORKER_ROSTER,
    "embeddings": EMBEDDINGS,
}

# Payload JSON as stored. Numbers are read as text first so that a number given
# in quotes reads as its value and a missing one can default to 0.
IMAGE_PAYLOAD_JSON = T.StructType([
    T.StructField("numPoints", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("height", T.StringType()),
    T.StructField("width", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.StructType([
        T.StructField("x", T.StringType()),
        T.StructField("y", T.StringType()),
        T.StructField("z", T.StringType()),
    ]))),
    T.StructField("_corrupt", T.StringType()),
])

RUN_PAYLOAD_JSON = T.StructType([
    T.StructField("numberPoints", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("height", T.StringType()),
    T.StructField("width", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

RUN_MESSAGE_JSON = T.StructType([
    T.StructField("solrEntityScheduledRun_UUID", T.StringType()),
    T.StructField("solrEntityCoordinatesList_UUID", T.StringType()),
    T.StructField("numTriesFindingSolrRecord", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])
