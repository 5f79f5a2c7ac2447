"""Upkeep queries over small tables made up for the test, with written-out answers."""

import json

import pytest

from palettespark import schemas
from palettespark.operators import upkeep

HOUR = 3_600_000


def log(run, image, status, at, points=0):
    return run, image, json.dumps({"numberPoints": points, "status": status, "filename": "a.png", "height": 1, "width": points}), at


def message(k, queue, run, at):
    body = {"solrEntityScheduledRun_UUID": run, "solrEntityCoordinatesList_UUID": "c" + run, "numTriesFindingSolrRecord": 0}
    return k, queue, json.dumps(body), at


def payload(image, stage, points, at=0):
    return image, None, stage, json.dumps({"numPoints": points, "filename": "a.png", "height": 1, "width": points,
                                           "coordinates": [{"x": 0.1, "y": 0.2, "z": 0.3}] * points}), at


@pytest.fixture(scope="module")
def envelopes(spark):
    rows = [payload("c1", "webserver", 0), payload("c1", "collector", 2), payload("c1", "collector", 2), payload("c1", "analyzer", 2),
            payload("c2", "collector", 2), payload("c2", "analyzer", 2), payload("c3", "collector", 2), payload("c3", "analyzer", 0),
            payload("c4", "webserver", 0), payload("c5", "analyzer", 3, 5), payload("c5", "analyzer", 9, 6), ("c6", None, "analyzer", '{"numPoints":', 0)]
    return spark.createDataFrame(rows, schemas.PAYLOAD_ENVELOPES)


@pytest.fixture(scope="module")
def schedule_log(spark):
    rows = [log("1", "c1", "started", 10), log("1", "c1", "finished", 20, 2), log("1", "c1", "finished", 20, 2),
            log("2", "c2", "started", 10), log("2b", "c2", "finished", 30, 2),
            log("3", "c3", "started", 50), log("3", "c3", "finished", 40, 2),
            log("4", "c4", "started", 10),
            log("5", "c5", "started", 10), log("5", "c5", "finished", 20, 3),
            log("6", "c6", "started", 10), log("6", "c6", "finished", 20, 1)]
    return spark.createDataFrame(rows, schemas.SCHEDULE_LOG)


def test_reconcile_runs(schedule_log, envelopes):
    got = sorted(tuple(r) for r in upkeep.reconcile_runs(schedule_log, envelopes).collect())
    assert got == [("2", "not finished", "c2"), ("2b", "no start", "c2"), ("3", "early finish", "c3"), ("3", "wrong count", "c3"),
                   ("6", "no result", "c6")]


def test_purge_keeps_results_and_open_runs(schedule_log, envelopes):
    kept = upkeep.purge_finished_payloads(envelopes, schedule_log)
    assert sorted((r["coordinate_uuid"], r["stage"]) for r in kept.collect()) == [
        ("c1", "analyzer"), ("c2", "analyzer"), ("c2", "collector"), ("c3", "analyzer"), ("c3", "collector"),
        ("c4", "webserver"), ("c5", "analyzer"), ("c5", "analyzer"), ("c6", "analyzer")]
    assert upkeep.purge_finished_payloads(kept, schedule_log).count() == kept.count() and kept.columns == envelopes.columns


def test_stage_time_report(spark):
    messages = spark.createDataFrame([
        message(1, "collector", "1", 100), message(2, "collector", "1", 900), message(3, "analyzer", "1", 400), message(4, "webserver", "1", HOUR + 5),
        message(5, "collector", "2", 200), message(6, "analyzer", "2", 1200), message(7, "collector", "3", 300)], schemas.RUN_MESSAGES)
    runs = spark.createDataFrame([log("1", "c1", "finished", HOUR, 2), log("1", "c1", "finished", HOUR + 900, 2)], schemas.SCHEDULE_LOG)
    rows = upkeep.stage_time_report(messages, runs).selectExpr("unix_millis(hour) AS ms", "stage", "n_entered", "n_left", "p50_ms", "p95_ms", "max_ms").collect()
    assert sorted(tuple(r) for r in rows) == [
        (0, "analyzer", 2, 1, HOUR - 395, HOUR - 395, HOUR - 395), (0, "collector", 3, 2, 300, 1000, 1000),
        (HOUR, "webserver", 1, 1, -5, -5, -5)]
