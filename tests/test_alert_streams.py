"""Streams that withdraw or close what they have reported, over rows made up for the test."""

import itertools
import json
import os
import tempfile

import pytest

from palettespark import schemas
from palettespark.plans import streams
from palettespark.sources.stage_store import table_in
from palettespark.streaming import dead_letters, silence


def write(spark, tables, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("append").parquet(os.path.join(tables, f"{name}.parquet"))


def message(delivery, run, tries, at, queue="analyzer"):
    return delivery, queue, json.dumps({"solrEntityScheduledRun_UUID": run, "solrEntityCoordinatesList_UUID": "c" + run,
                                        "numTriesFindingSolrRecord": tries}), at


def log(run, status):
    return run, "c" + run, json.dumps({"numberPoints": 1, "status": status, "filename": "finished", "height": 1, "width": 1}), 1


MESSAGES = [[message(1, "a", 99, 10), message(2, "a", 100, 30), message(3, "b", 100, 5)],
            [message(4, "a", 100, 20, "collector"), message(5, "a", 101, 20), message(6, "c", "100", 7), (7, "analyzer", "{", 1)],
            [message(8, "d", 99, 1), message(9, "b", 103, 6), message(3, "b", 100, 5)]]
DEAD = [("a", "ca", "collector", 100, 20), ("c", "cc", "analyzer", 100, 7)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_dead_letters_in_any_order(spark, order):
    tables, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    run = lambda: sorted(map(tuple, streams.stream_dead_letters_job(spark, tables, work_dir=work, files_per_trigger=1).collect()))
    write(spark, tables, "schedule_log", [log("a", "started"), log("d", "finished")])
    for k in order:
        write(spark, tables, "run_messages", MESSAGES[k])
    assert run() == sorted([*DEAD, ("b", "cb", "analyzer", 100, 5)])
    write(spark, tables, "schedule_log", [log("b", "finished")])
    assert run() == DEAD and run() == DEAD
    write(spark, tables, "run_messages", [message(20, "b", 105, 90)])
    assert run() == DEAD
    told = dead_letters.reports(spark, table_in(work, "out")).orderBy("schedule_uuid", "batch_id").collect()
    assert [(r["schedule_uuid"], r["action"]) for r in told] == [("a", "dead"), ("b", "dead"), ("b", "withdrawn"), ("c", "dead")]


ROSTER = [("n1", "collector", "r"), ("n2", "collector", "r"), ("n3", "collector", "r")]
BEATS = [[("n1", "collector", 0), ("n2", "collector", 50_000)], [("n1", "collector", 150_000), ("other", "x", 400_000)],
         [("n2", "collector", 390_000), ("n1", "collector", 300_000)], [("n1", "collector", 600_000)], [("N1", "collector", 700_000)]]


def expected_silences(beats, ttl=180_000):
    times = [t for _, _, t in beats]
    found = []
    for node, service, _ in ROSTER:
        mine = sorted({t for n, s, t in beats if (n, s) == (node, service)})
        for begin, back in itertools.pairwise([min(times), *mine, None]):
            if (max(times) if back is None else back) - begin > ttl:
                found.append((node, service, begin, begin + ttl, back))
    return sorted(found, key=repr)


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (4, 2, 0, 3, 1)])
def test_silence_alerts_follow_the_clock(spark, order):
    tables, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    write(spark, tables, "worker_roster", ROSTER)
    seen = []
    for k in order:
        write(spark, tables, "worker_heartbeats", BEATS[k])
        seen += BEATS[k]
        got = streams.stream_silence_alerts_job(spark, tables, work_dir=work, files_per_trigger=1)
        assert sorted(map(tuple, got.collect()), key=repr) == expected_silences(seen)
    told = silence.alert_log(spark, table_in(work, "out")).orderBy("batch_id").collect()
    now = {}
    for r in told:
        alert = r["node"], r["silent_from_ms"]
        assert (r["action"] == "withdrawn") == (alert in now and r["back_ms"] is None)
        if r["action"] == "withdrawn":
            now.pop(alert)
        else:
            now[alert] = r["back_ms"]
    assert now == {(n, begin): back for n, _, begin, _, back in expected_silences(seen)}
    if order[0] == 0:  # the second batch only moves the clock on for n2, and a later beat closes the alert
        assert [r["action"] for r in told if r["node"] == "n2"][:2] == ["raised", "closed"]
