"""The run flow as batch jobs: submit, collect, analyze and finish, and all four at once.

Each stage reads what the previous stage stored, returns its result rows and
appends its outputs to the stage store: ``coordinates`` (payloads), ``run_log``,
``messages``, ``dead_letters`` and ``stage_events``. Rows are stored once per key,
so running a stage again, also on grown input, adds only what is new. The store
lies in ``store_dir``, or in the session's default store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palettespark import schemas
from palettespark.functions.payloads import (
    decode_image_header, encode_image_payload, encode_run_message, encode_run_payload, image_payload_text)
from palettespark.operators import pixels, quantize, runlog, store
from palettespark.plans.common import latest, table
from palettespark.session import settled
from palettespark.sources.stage_store import append, append_new, batch_id_for, is_stored, not_stored, store_root, table_in, write_stage

FALLBACK_PIXELS = pixels.FALLBACK_SIZE * pixels.FALLBACK_SIZE
FALLBACK_IMAGE = "\u0000fallback"  # key of the points that all unreadable files share


def _uuid_from(seed: str, key: F.Column) -> F.Column:
    """A stable UUID-shaped id from an md5 of ``seed`` and a key."""
    h = F.md5(F.concat(F.lit(seed + ":"), key.cast("string")))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12))


# ---- stored outputs ---------------------------------------------------------------

def _store_payloads(root: str, stage: str, points: DataFrame, runs: DataFrame, now_ms: int) -> None:
    """The points of each run's image as its payload; ``runs`` names the image in ``image``.

    Runs that have a payload already are left out first. An image's points become
    text once, however many runs share it. An image without points has an empty list.
    """
    path = table_in(root, "coordinates")
    keys = ["coordinate_uuid", "stage"]
    new = not_stored(runs.select("image", "coordinate_uuid", "schedule_uuid", "filename", F.lit(stage).alias("stage")), path, keys)
    packed = pixels.pack_points(points).withColumnRenamed("coordinate_uuid", "image")
    none = F.lit(0)
    json = image_payload_text(F.coalesce("num_points", none), F.coalesce("filename", F.lit("")), F.coalesce("height", none),
                              F.coalesce("width", none), F.coalesce("list", F.lit("[]")))
    append(new.join(packed, "image", "left").select("coordinate_uuid", "schedule_uuid", "stage", json.alias("json_data"),
                                                    F.lit(now_ms).cast("long").alias("created_ms")), path)


def _message(run: DataFrame, queue: F.Column, tries: F.Column, now_ms: int) -> DataFrame:
    rows = run.select(queue.alias("queue"), encode_run_message(F.col("schedule_uuid"), F.col("coordinate_uuid"), tries)
                      .alias("body"), F.lit(now_ms).cast("long").alias("delivered_ms"))
    return rows.select(F.xxhash64("queue", "body").alias("delivery_id"), "queue", "body", "delivered_ms")


def _store_messages(root: str, runs: DataFrame, queues: list[str], now_ms: int) -> None:
    """First messages of the runs to each of ``queues``."""
    rows = reduce(DataFrame.union, [_message(runs, F.lit(queue), F.lit(0), now_ms) for queue in queues])
    append_new(rows, table_in(root, "messages"), ["queue", "body"], "delivered_ms")


def _store_log(root: str, runs: DataFrame) -> None:
    append_new(runs.select("schedule_uuid", "coordinate_uuid",
                           encode_run_payload(F.col("number_points"), F.col("status"), F.col("filename"),
                                              F.col("height"), F.col("width")).alias("json_data"),
                           F.col("ts_ms").alias("created_ms")),
               table_in(root, "run_log"), ["schedule_uuid", "json_data"])


def _store_events(root: str, events: DataFrame) -> None:
    """``events`` name in ``cause`` what they report on, a delivery or a run."""
    append_new(events.select(F.concat_ws(":", "source", "cause", "message").alias("event_id"), "source", "message",
                             "schedule_id", F.col("ts_ms").alias("created_ms")),
               table_in(root, "stage_events"), ["event_id"])


def store_retries(root: str, missing: DataFrame, now_ms: int, max_tries: int = store.DEFAULT_MAX_TRIES) -> None:
    """Requeue messages without a payload with one more try; past the limit they become dead letters."""
    retry = F.col("num_tries") < F.lit(max_tries)
    for name, rows, tries in (("messages", missing.where(retry), F.col("num_tries") + 1), ("dead_letters", missing.where(~retry), F.col("num_tries"))):
        append_new(_message(rows, F.col("queue"), tries, now_ms), table_in(root, name), ["queue", "body"], "delivered_ms")


def _handled(root: str, run_messages: DataFrame, envelopes: DataFrame, queue: str, now_ms: int) -> None:
    """Stage events of the queue's messages, and new tries for those without a payload."""
    msgs = run_messages.where(F.col("queue") == F.lit(queue))
    _store_events(root, store.emit_stage_events(msgs, envelopes).withColumn("cause", F.col("delivery_id").cast("string")))
    store_retries(root, store.missing_payloads(msgs, envelopes), now_ms)


# ---- submit ---------------------------------------------------------------------

def submit_runs(requests: DataFrame, now_ms: int) -> DataFrame:
    """One new run per distinct request id, with ids derived from the request id."""
    distinct = requests.dropDuplicates(["request_id"])
    return distinct.select(
        "request_id",
        _uuid_from("schedule", F.col("request_id")).alias("schedule_uuid"),
        _uuid_from("coordinates", F.col("request_id")).alias("coordinate_uuid"),
        F.col("file_name").alias("filename"), F.lit("started").alias("status"),
        F.lit(0).alias("number_points"), F.lit(0).alias("height"), F.lit(0).alias("width"),
        F.lit(0).alias("num_tries"), F.lit(now_ms).cast("long").alias("ts_ms"))


def store_submitted(runs: DataFrame, root: str, now_ms: int) -> None:
    """Request payloads, started log rows and first collector messages of new runs."""
    empty = F.array().cast("array<struct<x:decimal(9,3),y:decimal(9,3),z:decimal(9,3)>>")
    append_new(runs.select("coordinate_uuid", "schedule_uuid", F.lit("webserver").alias("stage"),
                           encode_image_payload(F.lit(0), F.col("filename"), F.lit(0), F.lit(0), empty)
                           .alias("json_data"), F.col("ts_ms").alias("created_ms")),
               table_in(root, "coordinates"), ["coordinate_uuid", "stage"])
    _store_log(root, runs)
    _store_messages(root, runs, ["collector"], now_ms)


def submit_runs_job(spark: SparkSession, tables_dir: str, now_ms: int | None = None,
                    store_dir: str | None = None) -> DataFrame:
    req = table(spark, tables_dir, "start_requests")
    now_ms = (latest(req, "requested_ms") if now_ms is None else now_ms) or 0
    runs = submit_runs(req, now_ms)
    store_submitted(runs, store_dir or store_root(spark), now_ms)
    return runs


# ---- collect --------------------------------------------------------------------

def _first_message_per_run(msgs: DataFrame) -> DataFrame:
    return store.first_per_key(msgs, ["coordinate_uuid"], ["delivered_ms", "delivery_id"],
                               ["schedule_uuid", "num_tries", "queue"])


def requested_images(run_messages: DataFrame, envelopes: DataFrame) -> DataFrame:
    """The file that each collector message's run asks for: coordinate_uuid, schedule_uuid, filename.

    A message needs its run's request payload.
    """
    msgs = _first_message_per_run(store.messages(run_messages).where(F.col("queue") == F.lit("collector")))
    req = (store.first_payload(envelopes).where(F.col("stage") == F.lit("webserver"))
           .select("coordinate_uuid", decode_image_header(F.col("json_data"))["filename"].alias("filename")))
    return msgs.join(req, "coordinate_uuid").select("coordinate_uuid", "schedule_uuid", "filename")


def collect_images(run_messages: DataFrame, envelopes: DataFrame, image_files: DataFrame) -> DataFrame:
    """Collector stage: the requested image of every collector message as normalized points.

    The filename must equal an ``origin`` exactly. Missing or unreadable files give
    nine black points on a 3x3 image with ``is_fallback``. The requested ``filename`` stays with the points.
    """
    return load_images(requested_images(run_messages, envelopes), image_files)


def decoded_files(runs: DataFrame, image_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The files that ``runs`` ask for, each decoded once however many runs share it.

    Returns every distinct filename with its sizes and whether it is readable (``ok``), and the points by
    filename. Unreadable files share nine black points.
    """
    files = image_files.select(F.col("origin").alias("filename"), "width", "height", "n_channels", "data")
    matched = runs.select("filename").distinct().join(files, "filename", "left").withColumn(
        "ok", F.coalesce(pixels.readable(F.col("width"), F.col("height"), F.col("n_channels"), F.col("data")),
                         F.lit(False)))
    sizes = ("width", "height")
    px = pixels.normalize_pixels(pixels.pixel_bytes(matched.where(F.col("ok")), key="filename", carry=sizes), "filename", sizes)
    black = (runs.sparkSession.range(FALLBACK_PIXELS).select(
        F.lit(FALLBACK_IMAGE).alias("filename"), F.col("id").alias("idx"), *[F.lit(pixels.FALLBACK_SIZE).alias(c) for c in sizes],
        *[F.lit(0).cast("decimal(9,3)").alias(c) for c in ("x", "y", "z")]))
    return matched.select("filename", "ok", *sizes), px.unionByName(black).withColumnRenamed("filename", "coordinate_uuid")


def with_image(runs: DataFrame, files: DataFrame) -> DataFrame:
    """``runs`` with what ``decoded_files`` found out about their file, and the key of its points (``image``)."""
    return (runs.join(files, "filename", "left")
            .withColumn("image", F.when(F.col("ok"), F.col("filename")).otherwise(F.lit(FALLBACK_IMAGE))))


def load_images(runs: DataFrame, image_files: DataFrame) -> DataFrame:
    """The normalized points of the file that each run (coordinate_uuid, schedule_uuid, filename) asks for."""
    files = image_files.select(F.col("origin").alias("filename"), "width", "height", "n_channels", "data")
    matched = runs.join(files, "filename", "left").withColumn(
        "ok", F.coalesce(pixels.readable(F.col("width"), F.col("height"), F.col("n_channels"), F.col("data")),
                         F.lit(False)))
    good = matched.where(F.col("ok"))
    carry = ("schedule_uuid", "filename", "width", "height")
    real = pixels.normalize_pixels(pixels.pixel_bytes(good, key="coordinate_uuid", carry=carry), "coordinate_uuid", carry)
    real = real.withColumn("is_fallback", F.lit(False))
    fallback = matched.where(~F.col("ok")).select(
        "coordinate_uuid", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(FALLBACK_PIXELS - 1).cast("long")))
        .alias("idx"), "schedule_uuid", "filename",
        F.lit(pixels.FALLBACK_SIZE).alias("width"), F.lit(pixels.FALLBACK_SIZE).alias("height"),
        *[F.lit(0).cast("decimal(9,3)").alias(c) for c in ("x", "y", "z")], F.lit(True).alias("is_fallback"))
    return real.unionByName(fallback)


def store_collected(runs: DataFrame, image_files: DataFrame, root: str, now_ms: int) -> None:
    """Collector payloads and analyzer messages of the runs (coordinate_uuid, schedule_uuid, filename)."""
    files, points = decoded_files(runs, image_files)
    _store_payloads(root, "collector", points, with_image(runs, files), now_ms)
    _store_messages(root, runs, ["analyzer"], now_ms)


def collect_images_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    msgs, env, files = (table(spark, tables_dir, name) for name in ("run_messages", "payload_envelopes", "image_files"))
    root, now_ms = store_dir or store_root(spark), latest(msgs, "delivered_ms") or 0
    runs = settled(requested_images(msgs, env), "requested")
    store_collected(runs, files, root, now_ms)
    _handled(root, msgs, env, "collector", now_ms)
    return load_images(runs, files).select("coordinate_uuid", "idx", "schedule_uuid", "width", "height", "x", "y", "z", "is_fallback")


# ---- analyze --------------------------------------------------------------------

def analyze_images(pixel_points: DataFrame, **kw) -> DataFrame:
    """Analyzer stage: every stored image quantized to its own palette."""
    q = quantize.quantize_images(pixel_points, carry=("width", "height"), **kw)
    return q.select("coordinate_uuid", "idx", "width", "height", "cluster_id", "x", "y", "z")


def runs_of_images(envelopes: DataFrame, run_messages: DataFrame, schedule_log: DataFrame) -> DataFrame:
    """The runs that each image belongs to and its file name: coordinate_uuid, schedule_uuid, filename.

    A run can be known from its messages, its log rows or its collector payload; each source may lack it.
    """
    from_queue = store.all_attempts(run_messages).select("coordinate_uuid", "schedule_uuid", F.lit(None).cast("string").alias("filename"))
    from_log = runlog.log_rows(schedule_log).select("coordinate_uuid", "schedule_uuid", "filename")
    collected = store.read_stage(envelopes).where("stage = 'collector' AND schedule_uuid != ''").select(
        "coordinate_uuid", "schedule_uuid", decode_image_header(F.col("json_data"))["filename"].alias("filename"))
    known = from_queue.union(from_log).union(collected)
    return known.groupBy("coordinate_uuid", "schedule_uuid").agg(F.min("filename").alias("filename"))


def store_analyzed(points: DataFrame, known_runs: DataFrame, root: str, now_ms: int) -> None:
    """Analyzer payloads under the ids and file names of the images' runs, and a webserver message per run."""
    images = points.select("coordinate_uuid").distinct()
    runs = images.join(known_runs, "coordinate_uuid", "left").select(F.col("coordinate_uuid").alias("image"), "*")
    first = store.first_per_key(runs, ["image", "coordinate_uuid"], ["schedule_uuid"], ["filename"])
    _store_payloads(root, "analyzer", points, first.withColumn("schedule_uuid", F.coalesce("schedule_uuid", F.lit(""))), now_ms)
    _store_messages(root, runs.where("schedule_uuid IS NOT NULL"), ["webserver"], now_ms)


def analyze_images_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    env = table(spark, tables_dir, "payload_envelopes")
    out = settled(analyze_images(table(spark, tables_dir, "pixel_points")), "analyzed")
    known = runs_of_images(env, table(spark, tables_dir, "run_messages"), table(spark, tables_dir, "schedule_log"))
    store_analyzed(out, known, store_dir or store_root(spark), latest(env, "created_ms") or 0)
    return out


# ---- finish ---------------------------------------------------------------------

def finish_runs(run_messages: DataFrame, envelopes: DataFrame, now_ms: int) -> DataFrame:
    """Webserver stage: a finished log row for every run whose result is stored.

    The retry count does not matter: a message past the retry limit still
    finishes when its payload exists.
    """
    msgs = store.messages(run_messages).where(F.col("queue") == F.lit("webserver"))
    dec = (store.read_stage(envelopes).where(F.col("stage") == F.lit("analyzer"))
           .withColumn("h", decode_image_header(F.col("json_data"))).where(~F.col("h.is_corrupt")))
    first = store.first_per_key(dec.select("coordinate_uuid", "created_ms", "json_data", "h"),
                                ["coordinate_uuid"], ["created_ms", "json_data"], ["h"])
    # A run may have messages for several images; the first one with a payload counts.
    j = store.first_per_key(msgs.join(first.select("coordinate_uuid", "h"), "coordinate_uuid"), ["schedule_uuid"],
                            ["delivered_ms", "delivery_id"], ["coordinate_uuid", "h"])
    return j.select("schedule_uuid", "coordinate_uuid", F.lit("finished").alias("status"),
                    F.col("h.filename").alias("filename"), F.col("h.num_points").alias("number_points"),
                    F.col("h.height").alias("height"), F.col("h.width").alias("width"),
                    F.lit(now_ms).cast("long").alias("ts_ms"))


def finish_runs_job(spark: SparkSession, tables_dir: str, now_ms: int | None = None,
                    store_dir: str | None = None) -> DataFrame:
    msgs, env = table(spark, tables_dir, "run_messages"), table(spark, tables_dir, "payload_envelopes")
    root, now_ms = store_dir or store_root(spark), (latest(msgs, "delivered_ms") if now_ms is None else now_ms) or 0
    out = finish_runs(msgs, env, now_ms)
    _store_log(root, out)
    _handled(root, msgs, env, "webserver", now_ms)
    return out


# ---- all stages -----------------------------------------------------------------

def run_all_stages(requests: DataFrame, image_files: DataFrame, now_ms: int, **kw) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Submit, collect, analyze and finish a batch of requests.

    Returns the finished row of each request (with ``image``, the key of its points),
    and the collected and the quantized points of each distinct file.
    A file requested many times is decoded and quantized once: an image's
    result does not depend on anything else, so runs share it by filename.
    """
    runs = submit_runs(requests, now_ms)
    files, points = decoded_files(runs, image_files)
    points, sizes = settled(points, "decoded"), ("width", "height")
    q = settled(quantize.quantize_images(points, carry=sizes, **kw), "quantized")
    per_file = q.groupBy("coordinate_uuid").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("x", "y", "z").alias("n_colors"))
    out = (with_image(runs.select("request_id", "filename"), files)
           .join(per_file.withColumnRenamed("coordinate_uuid", "image"), "image", "left"))
    ok = F.coalesce(F.col("ok"), F.lit(False))
    result = out.select(
        "request_id", "filename", F.lit("finished").alias("status"),
        F.col("n_points").cast("int").alias("number_points"),
        F.when(ok, F.col("width")).otherwise(F.lit(pixels.FALLBACK_SIZE)).cast("int").alias("width"),
        F.when(ok, F.col("height")).otherwise(F.lit(pixels.FALLBACK_SIZE)).cast("int").alias("height"),
        (~ok).alias("is_fallback"), F.col("n_colors").cast("int").alias("n_colors"),
        F.lit(now_ms).cast("long").alias("ts_ms"), "image")
    return result, points, q


def run_all_stages_job(spark: SparkSession, tables_dir: str, now_ms: int | None = None,
                       store_dir: str | None = None) -> DataFrame:
    req = table(spark, tables_dir, "start_requests")
    now_ms = (latest(req, "requested_ms") if now_ms is None else now_ms) or 0
    result, points, quantized = run_all_stages(req, table(spark, tables_dir, "image_files"), now_ms)
    store_run_batch(submit_runs(req, now_ms), result, points, quantized, store_dir or store_root(spark), now_ms)
    return result.drop("image")


def store_run_batch(runs: DataFrame, result: DataFrame, points: DataFrame, quantized: DataFrame, root: str,
                    now_ms: int) -> None:
    """Store what every stage of a batch of runs produced."""
    done = settled(result.join(runs.select("request_id", "schedule_uuid", "coordinate_uuid"), "request_id"), "done")
    for stage, found in (("webserver", points.limit(0)), ("collector", points), ("analyzer", quantized)):
        _store_payloads(root, stage, found, done, now_ms)
    _store_log(root, runs.select(*runlog.LOG_COLUMNS).unionByName(done.select(*runlog.LOG_COLUMNS)))
    _store_messages(root, done, ["collector", "analyzer", "webserver"], now_ms)
    stages = F.array(*[F.struct(F.lit(stage).alias("source"), F.lit(message).alias("message"))
                       for stage in store.NEEDED_STAGE for message in ("started", "finished")])
    _store_events(root, done.select(F.col("schedule_uuid").alias("cause"), F.col("schedule_uuid").alias("schedule_id"),
                                    "ts_ms", F.inline(stages)))


def store_resumed(runs: DataFrame, points: DataFrame, quantized: DataFrame, root: str, now_ms: int) -> None:
    """Store what runs that went on from ``resumed_from`` made up for: payloads of later stages and a finished log row.

    A run that already has a finished row in the store gets no other.
    """
    made = runs.where("resumed_from != 'analyzer'").withColumn("image", F.col("coordinate_uuid"))
    _store_payloads(root, "collector", points, made.where("resumed_from = 'webserver'"), now_ms)
    _store_payloads(root, "analyzer", quantized, made, now_ms)
    log = table_in(root, "run_log")
    done = runs
    if is_stored(runs.sparkSession, log):
        finished = runlog.log_rows(runs.sparkSession.read.schema(schemas.SCHEDULE_LOG).parquet(log)).where("status = 'finished'")
        done = runs.join(finished, "schedule_uuid", "left_anti")
    _store_log(root, done.withColumn("ts_ms", F.lit(now_ms).cast("long")))


# ---- stage tables -----------------------------------------------------------------

def write_stage_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                    batch_id: str | None = None) -> DataFrame:
    """Store the coordinate envelopes as one batch of a date-partitioned stage table."""
    env = table(spark, tables_dir, "payload_envelopes")
    root = store_dir or store_root(spark)
    batch = batch_id or batch_id_for("write_stage", tables_dir)
    return write_stage(env, table_in(root, "envelopes"), batch)

