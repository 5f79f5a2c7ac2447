"""Streams count rows however late they arrive, and an outcome replaces its start in an event bucket."""

import random

import pytest

from palettespark.operators.monitoring import latest_event_per_bucket
from palettespark.plans import streams

DAY = 86_400_000


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("table, job", [("schedule_log", streams.stream_recent_runs_job), ("schedule_log", streams.stream_run_latency_job),
                                        ("worker_heartbeats", streams.stream_worker_liveness_job)])
def test_a_week_out_of_order_gives_what_one_batch_gives(spark, tmp_path, table, job):
    draw = random.Random(4)
    times = [k * DAY + draw.randrange(DAY) for k in range(7) for _ in range(4)]
    draw.shuffle(times)
    if table == "schedule_log":  # made-up runs
        status = ["started", "finished"]
        rows = [(f"run-{k % 5}", f"c-{k % 5}", f'{{"numberPoints":1,"status":"{status[k % 2]}","filename":"a.png","height":1,"width":1}}', t)
                for k, t in enumerate(times)]
        schema = "schedule_uuid string, coordinate_uuid string, json_data string, created_ms long"
    else:
        rows, schema = [(f"node-{k % 2}", "collector", t) for k, t in enumerate(times)], "node string, service string, seen_ms long"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "whole" / f"{table}.parquet"))
    spark.createDataFrame(rows, schema).repartition(5).write.parquet(str(tmp_path / "parts" / f"{table}.parquet"))
    whole = rows_of(job(spark, str(tmp_path / "whole"), str(tmp_path / "w1")))
    parts = rows_of(job(spark, str(tmp_path / "parts"), str(tmp_path / "w2"), files_per_trigger=1))
    assert whole and whole == parts


def test_outcome_replaces_start(spark):
    events = spark.createDataFrame([("n", 1, "collector", m, "r") for m in ("started", "finished", "not found")] + [("n", 2, "collector", "started", None)],
                                   "node string, bucket long, source string, message string, schedule_id string")
    assert {(r["bucket"], r["message"]) for r in latest_event_per_bucket(events).collect()} == {(1, "not found"), (2, "started")}
