"""Queues, faults, silent workers and palette drift against brute-force answers on rows made up for the test."""

import json
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from palettespark import schemas
from palettespark.operators import drift, quantize, timeline

QUEUES = ("collector", "analyzer", "webserver")
STEPS = ("started", *QUEUES, "finished")


def message(delivery, queue, run, tries, at):
    return delivery, queue, json.dumps({"solrEntityScheduledRun_UUID": run, "solrEntityCoordinatesList_UUID": "c" + run,
                                        "numTriesFindingSolrRecord": tries}), at


def log(run, status, at, filename="a.png"):
    return run, "c" + run, json.dumps({"numberPoints": 1, "status": status, "filename": filename, "height": 1, "width": 1}), at


@pytest.fixture(scope="module")
def flow():
    """(queue, run, tries, at) of messages and (run, status, at) of log rows, with ties, redeliveries and retries."""
    draw = random.Random(3)
    runs = [f"r{k}" for k in range(60)]
    sent = [(draw.choice(QUEUES), draw.choice(runs), draw.choice([0, 0, 0, 1, 2, 99, 100, 101]), draw.randint(0, 40) * 50) for _ in range(300)]
    logged = [(draw.choice(runs), draw.choice(["started", "finished", "paused"]), draw.randint(0, 40) * 50) for _ in range(90)]
    return sent + sent[:20], logged + logged[:5]


@pytest.fixture(scope="module")
def tables(spark, flow):
    sent, logged = flow
    rows = [message(k, *row) for k, row in enumerate(sent)] + [(9000, "collector", '{"broken', 5), (9001, "collector", '{"other": 1}', 5)]
    return (spark.createDataFrame(rows, schemas.RUN_MESSAGES),
            spark.createDataFrame([log(*row) for row in logged] + [("r1", "cr1", '{"status":', 1)], schemas.SCHEDULE_LOG))


@pytest.mark.parametrize("bucket_ms", [100, 600_000])
def test_stage_queue_depth(flow, tables, bucket_ms):
    sent, logged = flow
    finished = {run: min(t for r, s, t in logged if r == run and s == "finished") for run, s, _ in logged if s == "finished"}
    least = lambda rows: min(rows, default=math.inf)
    expected = []
    for k, stage in enumerate(QUEUES):
        moves = defaultdict(int)
        for run in {run for _, run, _, _ in sent}:
            mine = [(q, n, t) for q, r, n, t in sent if r == run]
            enter = least(t for q, _, t in mine if q == stage)
            leave = min(least(t for q, _, t in mine if q in QUEUES[k + 1:]), finished.get(run, math.inf),
                        least(t for q, n, t in mine if q == stage and n >= 100))
            if enter < leave:
                moves[enter] += 1
                moves[leave] -= 1
        waiting = 0
        for at in sorted(moves):
            if moves[at] and at < math.inf:
                waiting += moves[at]
                expected.append((stage, at, waiting))
    assert sorted(map(tuple, timeline.stage_queue_depth(*tables, bucket_ms=bucket_ms).collect())) == sorted(expected)


def test_run_order_faults(flow, tables):
    sent, logged = flow
    steps = defaultdict(set)
    for status in ("started", "finished"):
        for run in {r for r, s, _ in logged if s == status}:
            steps[run].add((min(t for r, s, t in logged if (r, s) == (run, status)), STEPS.index(status), -1))
    for queue, run, tries in {row[:3] for row in sent}:
        steps[run].add((min(row[3] for row in sent if row[:3] == (queue, run, tries)), STEPS.index(queue), tries))
    expected = []
    for run, taken in steps.items():
        found, furthest, most = defaultdict(list), -1, -1
        for at, step, tries in sorted(taken):
            for fault, holds in (("back", step < furthest), ("skip", step > furthest + 1), ("count", 0 <= tries < most)):
                if holds:
                    found[fault].append((STEPS[step], at))
            furthest, most = max(furthest, step), max(most, tries)
        expected += [(run, fault, len(rows), *rows[0]) for fault, rows in found.items()]
    assert {row[1] for row in expected} == {"back", "skip", "count"}
    assert sorted(map(tuple, timeline.run_order_faults(*tables).collect())) == sorted(expected)


def test_redeliveries_are_no_fault(spark):
    """A right run whose first message is delivered again at the end."""
    sent = [message(k, q, "r", 0, t) for k, (q, t) in enumerate([("collector", 2), ("analyzer", 3), ("webserver", 4), ("collector", 9)])]
    rows = timeline.run_order_faults(spark.createDataFrame(sent, schemas.RUN_MESSAGES),
                                     spark.createDataFrame([log("r", "started", 1), log("r", "finished", 5)], schemas.SCHEDULE_LOG))
    assert rows.count() == 0


@pytest.mark.parametrize("bucket_ms", [60_000, 10 ** 9])
def test_events_of_silent_workers(spark, bucket_ms):
    draw = random.Random(5)
    workers = [("node-a", "collector"), ("node-a", "analyzer"), ("node-b", "collector"), ("node-c", "collector")]
    beats = [(*draw.choice(workers[:3]), draw.randint(0, 300) * 10_000) for _ in range(60)] + [("Node-c", "collector", 0), ("node-c ", "collector", 0)]
    events = [(node, draw.randint(0, 300) * 1000, source, "started", draw.choice(["s", None])) for node, source in draw.choices(workers, k=200)]
    expected = []
    for node, bucket, source, text, run in set(events):
        last = max((t for n, s, t in beats if (n, s) == (node, source) and t <= bucket * 10), default=None)
        if last is None or bucket * 10 - last > 180_000:
            expected.append((node, source, bucket * 10, text, run, last))
    got = timeline.events_of_silent_workers(spark.createDataFrame(events + events[:9], schemas.STAGE_EVENTS),
                                            spark.createDataFrame(beats + beats[:9], schemas.WORKER_HEARTBEATS), bucket_ms=bucket_ms)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr) and expected


def test_events_of_a_busy_node_are_spread(spark):
    """Each window holds one stretch of time, so no task gets all events of a node."""
    rows = timeline.bucketed(spark.range(0, 10_000_000, 1000).withColumnRenamed("id", "ts_ms"), "ts_ms")
    assert rows.groupBy("bucket").count().agg({"count": "max"}).first()[0] == 600


def test_image_palette_drift(spark):
    """Three runs of one file, of which the second changes one of two colours, and a file with a single run."""
    colours = {"c1": [100, 900], "c2": [100, 700], "c3": [100, 700], "c4": [100], "c5": [500]}
    value = lambda v: Decimal(v).scaleb(-3)
    points = [(image, 2, 2, k, *[value(part[k % len(part)])] * 3) for image, part in colours.items() for k in range(4)]
    rows = [log("1", "finished", 10), log("2", "finished", 30), log("2", "finished", 20), log("3", "finished", 20), log("4", "finished", 5, "b.png"),
            log("5", "started", 5), log("6", "finished", 7)]
    runs = (spark.createDataFrame(points + points[:3], schemas.PIXEL_POINTS), spark.createDataFrame(rows, schemas.SCHEDULE_LOG))
    palettes = defaultdict(list)
    for r in quantize.image_palettes(runs[0]).collect():
        palettes[r["coordinate_uuid"]].append((float(r["x"]), r["share"]))
    way = lambda a, b: sum(share * min(abs(x - y) * math.sqrt(3) for y, _ in b) for x, share in a)
    first = (way(palettes["c1"], palettes["c2"]) + way(palettes["c2"], palettes["c1"])) / 2
    [row] = drift.image_palette_drift(*runs).collect()
    assert tuple(row)[:3] == ("a.png", 3, 1) and first > 0
    assert row["mean_drift"] == pytest.approx(first / 2) and row["max_drift"] == pytest.approx(first)


def test_drift_is_the_same_both_ways(spark):
    palette = "array<struct<x: double, y: double, z: double, share: double>>"
    a, b = [(0.1, 0.2, 0.3, 0.25), (0.5, 0.5, 0.5, 0.75)], [(0.1, 0.2, 0.4, 1.0)]
    rows = spark.createDataFrame([(a, b), (b, a), (a, a[::-1])], f"a {palette}, b {palette}")
    there, back, same = drift.palette_drift(rows, "a", "b").select("drift", "changed").collect()
    assert there == back and there["drift"] > 0 and tuple(same) == (0.0, False)
