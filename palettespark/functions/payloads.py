"""JSON codecs for the three stored record kinds: image payloads, run payloads and
run messages.

Decoding is one ``from_json`` per row with an explicit schema. Numbers are read
as text and converted with ``try_cast``, so a number given in quotes reads as
its value and a missing one defaults to 0; unknown fields are ignored. Text
that is not a JSON object is flagged ``is_corrupt`` instead of failing the job.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palettespark import schemas

_JSON_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}


def _parsed(col: Column, schema) -> Column:
    return F.from_json(col, schema, _JSON_OPTS)


def corrupt_flag(p: Column) -> Column:
    return p.isNull() | p["_corrupt"].isNotNull()


def decode_run_payload(col: Column) -> Column:
    """Run payload text -> struct(number_points, status, filename, height, width, is_corrupt)."""
    p = _parsed(col, schemas.RUN_PAYLOAD_JSON)
    bad = corrupt_flag(p)
    ok = ~bad

    def keep(v: Column) -> Column:
        return F.when(ok, v)

    return F.struct(
        keep(F.coalesce(p["numberPoints"].try_cast("int"), F.lit(0))).alias("number_points"),
        keep(p["status"]).alias("status"),
        keep(p["filename"]).alias("filename"),
        keep(F.coalesce(p["height"].try_cast("int"), F.lit(0))).alias("height"),
        keep(F.coalesce(p["width"].try_cast("int"), F.lit(0))).alias("width"),
        bad.alias("is_corrupt"),
    )


def decode_run_message(col: Column) -> Column:
    """Message body -> struct(schedule_uuid, coordinate_uuid, num_tries, is_corrupt).

    A body is unreadable when it does not parse or lacks either id; a missing
    retry count reads 0.
    """
    p = _parsed(col, schemas.RUN_MESSAGE_JSON)
    sid = p["solrEntityScheduledRun_UUID"]
    cid = p["solrEntityCoordinatesList_UUID"]
    bad = corrupt_flag(p) | sid.isNull() | cid.isNull()
    ok = ~bad
    return F.struct(
        F.when(ok, sid).alias("schedule_uuid"),
        F.when(ok, cid).alias("coordinate_uuid"),
        F.when(ok, F.coalesce(p["numTriesFindingSolrRecord"].try_cast("int"), F.lit(0))).alias("num_tries"),
        bad.alias("is_corrupt"),
    )


def decode_image_payload(col: Column) -> Column:
    """Image payload -> struct(num_points, filename, height, width, coordinates, is_corrupt).

    ``coordinates`` is an array of ``decimal(9,3)`` structs; a missing list reads
    empty. A payload whose list holds anything but objects with numeric x, y and
    z is corrupt.
    """
    p = _parsed(col, schemas.IMAGE_PAYLOAD_JSON)
    raw = F.coalesce(p["coordinates"], F.array().cast(
        "array<struct<x:string,y:string,z:string>>"))
    coords = F.transform(raw, lambda c: F.struct(
        c["x"].try_cast("decimal(9,3)").alias("x"),
        c["y"].try_cast("decimal(9,3)").alias("y"),
        c["z"].try_cast("decimal(9,3)").alias("z")))
    well_formed = F.forall(coords, lambda c: c["x"].isNotNull() & c["y"].isNotNull() & c["z"].isNotNull())
    bad = corrupt_flag(p) | ~F.coalesce(well_formed, F.lit(False))
    ok = ~bad
    return F.struct(
        F.when(ok, F.coalesce(p["numPoints"].try_cast("int"), F.lit(0))).alias("num_points"),
        F.when(ok, p["filename"]).alias("filename"),
        F.when(ok, F.coalesce(p["height"].try_cast("int"), F.lit(0))).alias("height"),
        F.when(ok, F.coalesce(p["width"].try_cast("int"), F.lit(0))).alias("width"),
        F.when(ok, coords).alias("coordinates"),
        bad.alias("is_corrupt"),
    )


def decode_image_header(col: Column) -> Column:
    """Image payload fields without the coordinate list (cheaper when only sizes are needed).

    The whole text must still parse; the list itself is not validated.
    """
    schema = schemas.IMAGE_PAYLOAD_JSON
    p = _parsed(col, schema)
    bad = corrupt_flag(p)
    ok = ~bad
    return F.struct(
        F.when(ok, F.coalesce(p["numPoints"].try_cast("int"), F.lit(0))).alias("num_points"),
        F.when(ok, p["filename"]).alias("filename"),
        F.when(ok, F.coalesce(p["height"].try_cast("int"), F.lit(0))).alias("height"),
        F.when(ok, F.coalesce(p["width"].try_cast("int"), F.lit(0))).alias("width"),
        bad.alias("is_corrupt"),
    )


def _fmt3(d: Column) -> Column:
    """A ``decimal(9,3)`` as JSON number text with exactly three decimals, or null."""
    return F.when(d.isNull(), F.lit("null")).otherwise(d.cast("decimal(9,3)").cast("string"))


def _json_str(s: Column) -> Column:
    """A string as a JSON string literal (quoted and escaped), or null."""
    j = F.to_json(F.array(s))
    return F.when(s.isNull(), F.lit("null")).otherwise(j.substr(F.lit(2), F.length(j) - F.lit(2)))


def _json_int(i: Column) -> Column:
    return F.when(i.isNull(), F.lit("null")).otherwise(i.cast("string"))


def encode_coordinates(coords: Column) -> Column:
    """``array<struct<x,y,z>>`` -> ``[{"x":0.030,"y":1.000,"z":0.500},...]``."""
    items = F.transform(coords, lambda c: F.concat(
        F.lit('{"x":'), _fmt3(c["x"]), F.lit(',"y":'), _fmt3(c["y"]),
        F.lit(',"z":'), _fmt3(c["z"]), F.lit("}")))
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))


def coordinate_texts(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
    """Like the items of :func:`encode_coordinates`, for Arrow arrays of ``decimal(9,3)``."""
    x, y, z = (channel.cast(pa.string()) for channel in (x, y, z))
    return pc.binary_join_element_wise('{"x":', x, ',"y":', y, ',"z":', z, "}", "", null_handling="replace", null_replacement="null")


def encode_image_payload(num_points: Column, filename: Column, height: Column, width: Column,
                         coords: Column) -> Column:
    """Image payload text with fields in stored order, no spaces, nulls written out."""
    return image_payload_text(num_points, filename, height, width, encode_coordinates(coords))


def image_payload_text(num_points: Column, filename: Column, height: Column, width: Column, coords_text: Column) -> Column:
    """Like :func:`encode_image_payload`, from a coordinate list that is encoded already."""
    return F.concat(
        F.lit('{"numPoints":'), _json_int(num_points),
        F.lit(',"filename":'), _json_str(filename),
        F.lit(',"height":'), _json_int(height),
        F.lit(',"width":'), _json_int(width),
        F.lit(',"coordinates":'), F.coalesce(coords_text, F.lit("null")),
        F.lit("}"))


def encode_run_payload(number_points: Column, status: Column, filename: Column, height: Column,
                       width: Column) -> Column:
    return F.concat(
        F.lit('{"numberPoints":'), _json_int(number_points),
        F.lit(',"status":'), _json_str(status),
        F.lit(',"filename":'), _json_str(filename),
        F.lit(',"height":'), _json_int(height),
        F.lit(',"width":'), _json_int(width),
        F.lit("}"))


def encode_run_message(schedule_uuid: Column, coordinate_uuid: Column, num_tries: Column) -> Column:
    return F.concat(
        F.lit('{"solrEntityScheduledRun_UUID":'), _json_str(schedule_uuid),
        F.lit(',"solrEntityCoordinatesList_UUID":'), _json_str(coordinate_uuid),
        F.lit(',"numTriesFindingSolrRecord":'), _json_int(num_tries),
        F.lit("}"))


def decode_run_log(schedule_log: DataFrame) -> DataFrame:
    """schedule_log -> typed rows plus ``is_corrupt`` (one row per input row)."""
    d = decode_run_payload(F.col("json_data"))
    return schedule_log.select("schedule_uuid", "coordinate_uuid", "json_data", "created_ms",
                               d.alias("p")).select(
        "schedule_uuid", "coordinate_uuid", "json_data", "created_ms",
        "p.number_points", "p.status", "p.filename", "p.height", "p.width", "p.is_corrupt")
