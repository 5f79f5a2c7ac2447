"""Coordinate-store and queue operators.

The coordinate store (``payload_envelopes``) holds one payload per stage and
coordinate id, possibly rewritten after retries. The queue log
(``run_messages``) holds every delivery between stages, redeliveries included.
"Keep one row per key" rules are written as ``min(struct(order..., row))``
aggregations, which Spark combines map-side, so a key holding a large share of
the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palettespark.functions.payloads import decode_image_payload, decode_run_message

# Which stored stage a message on each queue needs before it can be handled.
NEEDED_STAGE = {"collector": "webserver", "analyzer": "collector", "webserver": "analyzer"}
DEFAULT_MAX_TRIES = 100


def needed_stage(queue: Column) -> Column:
    out = None
    for q, st in NEEDED_STAGE.items():
        out = F.when(queue == F.lit(q), F.lit(st)) if out is None else out.when(queue == F.lit(q), F.lit(st))
    return out


# Reference SQL for read_stage over the stored table.
READ_STAGE_SQL = """
SELECT coordinate_uuid, coalesce(schedule_uuid, '') AS schedule_uuid, stage, json_data,
       coalesce(created_ms, -1) AS created_ms
FROM payload_envelopes
"""


def read_stage(envelopes: DataFrame) -> DataFrame:
    """Stored envelopes with a null schedule id read as '' and a null time as -1."""
    return envelopes.select(
        "coordinate_uuid", F.coalesce(F.col("schedule_uuid"), F.lit("")).alias("schedule_uuid"),
        "stage", "json_data", F.coalesce(F.col("created_ms"), F.lit(-1).cast("long")).alias("created_ms"))


def lookup_stage(envelopes: DataFrame, column: str, id: str | None) -> DataFrame:
    """Stored rows whose ``column`` equals ``id`` byte for byte (null matches nothing)."""
    if column not in ("coordinate_uuid", "schedule_uuid"):
        raise ValueError("column must be coordinate_uuid or schedule_uuid")
    if id is None:
        return envelopes.where(F.lit(False))
    return envelopes.where(F.col(column) == F.lit(id))


def first_per_key(df: DataFrame, keys: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per ``keys``: the least by ``order`` (then by the kept columns)."""
    rest = [c for c in keep if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best." + c).alias(c) for c in order + rest])


def first_payload(envelopes: DataFrame) -> DataFrame:
    """The earliest stored payload per (coordinate id, stage); ties by smallest text."""
    norm = read_stage(envelopes)
    out = first_per_key(norm, ["coordinate_uuid", "stage"], ["created_ms", "json_data", "schedule_uuid"], [])
    return out.select("coordinate_uuid", "stage", "schedule_uuid", "json_data", "created_ms")


def decoded_envelopes(envelopes: DataFrame) -> DataFrame:
    """Normalized envelopes with the decoded image payload in ``p``."""
    return read_stage(envelopes).withColumn("p", decode_image_payload(F.col("json_data")))


def ingest_payload_envelopes(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept records, quarantined raw rows).

    Good rows keep, per (coordinate id, stage), the least created time, ties by
    smallest text; corrupt rows go to quarantine with their raw text.
    """
    dec = decoded_envelopes(envelopes)
    bad = dec.where(F.col("p.is_corrupt")).select(
        "coordinate_uuid", "schedule_uuid", "stage", "json_data", "created_ms",
        F.lit("undecodable image payload").alias("reason"))
    good = dec.where(~F.col("p.is_corrupt")).select(
        "coordinate_uuid", "stage", "schedule_uuid", "created_ms", "json_data",
        F.col("p.num_points").alias("num_points"), F.col("p.filename").alias("filename"),
        F.col("p.height").alias("height"), F.col("p.width").alias("width"),
        F.size("p.coordinates").alias("n_coords"))
    kept = first_per_key(good, ["coordinate_uuid", "stage"], ["created_ms", "json_data"],
                         ["schedule_uuid", "num_points", "filename", "height", "width", "n_coords"])
    return kept.select("coordinate_uuid", "stage", "schedule_uuid", "created_ms", "num_points",
                       "filename", "height", "width", F.col("n_coords").cast("int")), bad


def decoded_messages(run_messages: DataFrame) -> DataFrame:
    """Every delivery with its decoded body (``m``) — unreadable bodies flagged."""
    return run_messages.withColumn("m", decode_run_message(F.col("body")))


def ingest_run_messages(run_messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept deliveries, quarantined raw rows).

    Redeliveries — the same queue and the same decoded body — collapse to the
    earliest delivery, ties by smallest delivery id.
    """
    dec = decoded_messages(run_messages)
    bad = dec.where(F.col("m.is_corrupt")).select(
        "delivery_id", "queue", "body", "delivered_ms", F.lit("unreadable message body").alias("reason"))
    good = dec.where(~F.col("m.is_corrupt")).select(
        "delivery_id", "queue", F.col("m.schedule_uuid").alias("schedule_uuid"),
        F.col("m.coordinate_uuid").alias("coordinate_uuid"), F.col("m.num_tries").alias("num_tries"),
        "delivered_ms")
    kept = first_per_key(good, ["queue", "schedule_uuid", "coordinate_uuid", "num_tries"],
                         ["delivered_ms", "delivery_id"], [])
    return kept.select("delivery_id", "queue", "schedule_uuid", "coordinate_uuid",
                       F.col("num_tries").cast("int"), "delivered_ms"), bad


def messages(run_messages: DataFrame) -> DataFrame:
    """Readable messages with redeliveries collapsed (see :func:`ingest_run_messages`)."""
    return ingest_run_messages(run_messages)[0]


def all_attempts(run_messages: DataFrame) -> DataFrame:
    """Every readable delivery, redeliveries included."""
    dec = decoded_messages(run_messages)
    return dec.where(~F.col("m.is_corrupt")).select(
        "delivery_id", "queue", F.col("m.schedule_uuid").alias("schedule_uuid"),
        F.col("m.coordinate_uuid").alias("coordinate_uuid"),
        F.col("m.num_tries").cast("int").alias("num_tries"), "delivered_ms")


def attach_payload(run_messages: DataFrame, envelopes: DataFrame, queue: str = "analyzer") -> DataFrame:
    """Each message of ``queue`` paired with the first payload of the stage it needs."""
    stage = NEEDED_STAGE[queue]
    msgs = messages(run_messages).where(F.col("queue") == F.lit(queue))
    first = (first_payload(envelopes).where(F.col("stage") == F.lit(stage))
             .select("coordinate_uuid", "json_data", "created_ms"))
    return msgs.join(first, "coordinate_uuid").select(
        "delivery_id", "schedule_uuid", "coordinate_uuid", "num_tries", "json_data", "created_ms")


def _stored_keys(envelopes: DataFrame) -> DataFrame:
    return envelopes.select("coordinate_uuid", F.col("stage").alias("needed")).distinct()


def missing_payloads(run_messages: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Messages whose previous stage's payload is not stored (anti join on id and stage)."""
    msgs = messages(run_messages).withColumn("needed", needed_stage(F.col("queue")))
    return (msgs.join(_stored_keys(envelopes), ["coordinate_uuid", "needed"], "left_anti")
            .select("delivery_id", "queue", "schedule_uuid", "coordinate_uuid", "num_tries"))


def route_retries(missing: DataFrame, max_tries: int = DEFAULT_MAX_TRIES) -> DataFrame:
    """Requeue with one more try below the limit, else give up (one counter for all stages)."""
    retry = F.col("num_tries") < F.lit(max_tries)
    return missing.select(
        "delivery_id", "schedule_uuid", "coordinate_uuid", "num_tries",
        F.when(retry, F.lit("retry")).otherwise(F.lit("dead")).alias("action"),
        F.when(retry, F.col("num_tries") + F.lit(1)).cast("int").alias("next_tries"))


def stored_points(envelopes: DataFrame, stage: str = "collector") -> DataFrame:
    """The points of every image's first parsable payload of ``stage``, one row per position."""
    dec = decoded_envelopes(envelopes).where((F.col("stage") == F.lit(stage)) & ~F.col("p.is_corrupt"))
    first = first_per_key(dec, ["coordinate_uuid"], ["created_ms", "json_data"], ["p"])
    return first.select("coordinate_uuid", "p.width", "p.height", F.posexplode("p.coordinates").alias("idx", "c")).select(
        "coordinate_uuid", "width", "height", F.col("idx").cast("long"),
        *[F.col(f"c.{v}").cast("decimal(9,3)").alias(v) for v in ("x", "y", "z")])


def emit_stage_events(run_messages: DataFrame, envelopes: DataFrame) -> DataFrame:
    """A started event and an outcome event for every delivery attempt."""
    att = all_attempts(run_messages).withColumn("needed", needed_stage(F.col("queue")))
    found = _stored_keys(envelopes).withColumn("found", F.lit(True))
    j = att.join(found, ["coordinate_uuid", "needed"], "left")
    outcome = F.when(F.col("found"), F.lit("finished")).otherwise(F.lit("not found"))
    events = F.array(
        F.struct(F.lit(0).alias("seq"), F.lit("started").alias("message")),
        F.struct(F.lit(1).alias("seq"), outcome.alias("message")))
    return j.select("delivery_id", F.col("queue").alias("source"), F.col("schedule_uuid").alias("schedule_id"),
                    F.col("delivered_ms").alias("ts_ms"), F.inline(events)).select(
        "delivery_id", F.col("seq").cast("int"), "source", "message", "schedule_id", "ts_ms")


def result_coordinates(envelopes: DataFrame, coordinate_id: str) -> DataFrame:
    """Ordered quantized points of one run's first parsable analyzer payload."""
    dec = (decoded_envelopes(lookup_stage(envelopes, "coordinate_uuid", coordinate_id))
           .where((F.col("stage") == F.lit("analyzer")) & ~F.col("p.is_corrupt")))
    first = first_per_key(dec.select("coordinate_uuid", "created_ms", "json_data",
                                     F.col("p.coordinates").alias("coords")),
                          ["coordinate_uuid"], ["created_ms", "json_data"], ["coords"])
    return first.select(F.posexplode("coords").alias("idx", "c")).select(
        F.col("idx").cast("int"), F.col("c.x").alias("x"), F.col("c.y").alias("y"), F.col("c.z").alias("z"))
