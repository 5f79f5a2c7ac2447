"""Unfinished runs, made up for the test, that stopped at every stage."""

import json

from palettespark import schemas
from palettespark.plans import resume


def log(run, image, status, at):
    return run, image, json.dumps({"numberPoints": 0, "status": status, "filename": "a.png", "height": 0, "width": 0}), at


def payload(image, stage, filename, points, at=5, **more):
    coordinates = [{"x": p, "y": p, "z": p} for p in points]
    return image, "s", stage, json.dumps({"numPoints": len(points), "filename": filename, "height": 1, "width": len(points), "coordinates": coordinates} | more), at


LOG = [log("asked", "c1", "started", 1), log("gone", "c2", "started", 1), log("collected", "c3", "started", 1), log("analyzed", "c4", "started", 1),
       log("empty", "c5", "started", 1), log("nothing", "c6", "started", 1), log("done", "c7", "started", 1), log("done", "c7", "finished", 2),
       log("twice", "c9", "started", 2), log("twice", "c3", "started", 1), log("lost start", "c3", "paused", 1)]
STORE = [payload("c1", "webserver", "a.png", []), payload("c2", "webserver", "gone.png", []), payload("c3", "webserver", "a.png", []),
         payload("c3", "collector", "c.png", [0.1, 0.1, 0.9]), payload("c3", "collector", "later.png", [0.1], 6),
         payload("c4", "collector", "d.png", [0.1]), payload("c4", "analyzer", "d.png", [0.1, 0.2], numPoints=7), ("c4", "s", "analyzer", "{", 1),
         payload("c5", "collector", "e.png", []), payload("c7", "collector", "a.png", [0.1])]
IMAGE = [("a.png", 1, 2, 3, 16, bytearray([0, 0, 255, 255, 0, 0]))]
EXPECTED = [("analyzed", "c4", "analyzer", "finished", "d.png", 7, 1, 2, 2), ("asked", "c1", "webserver", "finished", "a.png", 2, 1, 2, 2),
            ("collected", "c3", "collector", "finished", "c.png", 3, 1, 3, 2), ("empty", "c5", "collector", "finished", "e.png", 0, 1, 0, 0),
            ("gone", "c2", "webserver", "finished", "gone.png", 9, 3, 3, 1), ("twice", "c3", "collector", "finished", "c.png", 3, 1, 3, 2)]


def test_runs_go_on_from_what_is_stored(spark, tmp_path):
    tables, root = str(tmp_path / "tables"), str(tmp_path / "store")
    for name, rows in (("schedule_log", LOG), ("payload_envelopes", STORE), ("image_files", IMAGE)):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{tables}/{name}.parquet")
    run = lambda: sorted(map(tuple, resume.resume_unfinished_runs_job(spark, tables, store_dir=root).collect()))
    stored = lambda name: sorted(map(tuple, spark.read.parquet(f"{root}/{name}").drop("day").collect()))
    assert run() == EXPECTED
    first = stored("coordinates"), stored("run_log")
    named = {(image, stage): (json.loads(text)["filename"], len(json.loads(text)["coordinates"])) for image, _, stage, text, _ in first[0]}
    assert named == {("c1", "collector"): ("a.png", 2), ("c1", "analyzer"): ("a.png", 2), ("c2", "collector"): ("gone.png", 9), ("c2", "analyzer"): ("gone.png", 9),
                     ("c3", "analyzer"): ("c.png", 3), ("c5", "analyzer"): ("e.png", 0)}
    assert sorted(row[0] for row in first[1]) == [row[0] for row in EXPECTED]
    assert run() == EXPECTED and (stored("coordinates"), stored("run_log")) == first

    # With the new rows in the log, nothing is left to resume.
    spark.createDataFrame(first[1], schemas.SCHEDULE_LOG).write.mode("append").parquet(f"{tables}/schedule_log.parquet")
    assert run() == [] and (stored("coordinates"), stored("run_log")) == first
