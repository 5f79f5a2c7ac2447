"""Streaming jobs against brute-force answers, across restarts and replayed batches.

Every input here is made up for the test. Tables are written as several files
so that each file becomes its own micro-batch.
"""

import glob
import os
import tempfile

import pandas as pd

from palettespark import schemas
from palettespark.plans import stages, streams


def _write(spark, tables_dir, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("append").parquet(
        os.path.join(tables_dir, f"{name}.parquet"))


def _drop_last_commit(work_dir, checkpoint="checkpoint"):
    """Forget that the last batch committed, so the next run replays it."""
    commits = os.path.join(work_dir, checkpoint, "commits")
    last = max(int(os.path.basename(p)) for p in glob.glob(os.path.join(commits, "[0-9]*")))
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run(job, spark, tables_dir, work_dir, **kw):
    return job(spark, tables_dir, work_dir=work_dir, files_per_trigger=1, **kw).toPandas()


def _sessions(times, gap):
    """Brute force: split sorted times wherever the gap to the previous time exceeds ``gap``."""
    out, cur = [], []
    for t in sorted(times):
        if cur and t - cur[-1] > gap:
            out.append(cur)
            cur = []
        cur.append(t)
    if cur:
        out.append(cur)
    return out


def _log_row(run, status, t, filename="a.png"):
    payload = '{"numberPoints":4,"status":"%s","filename":"%s","height":2,"width":2}' % (status, filename)
    return (run, "c-" + run, payload, t)


def test_stage_events_survive_restart_and_replay(spark):
    tables, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    first = [("node-a", 100, "collector", "started", "s1"), ("node-a", 100, "collector", "started", "s1"),
             ("node-b", 101, "analyzer", "finished", None)]
    second = [("node-a", 100, "collector", "started", "s1"), ("node-b", 101, "analyzer", "finished", None),
              ("node-c", 5, "webserver", "not found", "s2")]
    _write(spark, tables, "stage_events", first)
    _run(streams.stream_stage_events_job, spark, tables, work)
    _write(spark, tables, "stage_events", second)
    _run(streams.stream_stage_events_job, spark, tables, work)
    _drop_last_commit(work)
    got = _run(streams.stream_stage_events_job, spark, tables, work)
    want = pd.DataFrame(first + second, columns=["node", "bucket", "source", "message", "schedule_id"])
    want = want.fillna("<null>").groupby(list(want.columns)).size().to_dict()
    got_map = {tuple(r[:5]): r.n for r in got.fillna("<null>").itertuples(index=False)}
    assert got_map == want
    assert (got["ts_ms"] == got["bucket"] * 10).all()


def test_new_finished_emits_each_run_once(spark):
    tables, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write(spark, tables, "schedule_log", [
        _log_row("r1", "started", 1_000), _log_row("r1", "finished", 5_000), _log_row("r1", "finished", 5_000),
        ("r3", "c-r3", '{"numberPoints":4,"status":"finished"', 7_000)])
    _run(streams.stream_new_finished_job, spark, tables, work)
    # A second finished row of r1 arrives late, even with an earlier time: nothing new for r1.
    _write(spark, tables, "schedule_log", [_log_row("r1", "finished", 6_000), _log_row("r2", "finished", 9_000),
                                          _log_row("r4", "started", 9_500, "finished.png")])
    got = _run(streams.stream_new_finished_job, spark, tables, work)
    assert sorted(zip(got.schedule_uuid, got.ts_ms)) == [("r1", 5_000), ("r2", 9_000)]
    assert set(got.number_points) == {4}


def test_run_latency_sessions_match_brute_force(spark):
    tables, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    wait = 600_000
    rows_a = [_log_row("r1", "started", 0), _log_row("r1", "finished", wait),          # gap equal: same session
              _log_row("r1", "started", 2 * wait + 1), _log_row("r2", "finished", 50)]  # gap above: new session
    rows_b = [_log_row("r1", "finished", 2 * wait + 10), _log_row("r1", "finished", 2 * wait + 10),
              _log_row("r3", "started", 3 * wait + 7)]
    _write(spark, tables, "schedule_log", rows_a)
    _run(streams.stream_run_latency_job, spark, tables, work)
    _write(spark, tables, "schedule_log", rows_b)
    got = _run(streams.stream_run_latency_job, spark, tables, work)
    want = set()
    df = pd.DataFrame([(r[0], r[2].split('"status":"')[1].split('"')[0], r[3]) for r in rows_a + rows_b],
                      columns=["run", "status", "t"])
    for run, g in df.groupby("run"):
        for sess in _sessions(g.t.tolist(), wait):
            rows = g[g.t.isin(sess)]
            s = rows[rows.status == "started"].t.min()
            e = rows[rows.status == "finished"].t.min()
            want.add((run, min(sess), None if pd.isna(s) else int(s), None if pd.isna(e) else int(e)))
    got_set = {(r.schedule_uuid, r.session_start_ms, None if pd.isna(r.start_ms) else int(r.start_ms),
                None if pd.isna(r.end_ms) else int(r.end_ms)) for r in got.itertuples()}
    assert got_set == want
    assert ("r1", 0, 0, wait) in got_set


def test_worker_liveness_periods_match_brute_force(spark):
    tables, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    ttl = 180_000
    beats_a = [("node-a", "collector", 1_000), ("node-a", "collector", 1_000 + ttl),
               ("node-a", "collector", 2_000 + 2 * ttl), ("node-a ", "collector", 5)]
    beats_b = [("node-a", "collector", 500), ("node-b", "analyzer", 10 ** 9), ("node-a", "collector", 1_000)]
    _write(spark, tables, "worker_heartbeats", beats_a)
    _run(streams.stream_worker_liveness_job, spark, tables, work)
    _write(spark, tables, "worker_heartbeats", beats_b)
    got = _run(streams.stream_worker_liveness_job, spark, tables, work)
    df = pd.DataFrame(beats_a + beats_b, columns=["node", "service", "t"])
    want = {(n, s, min(p), max(p), max(p) + ttl)
            for (n, s), g in df.groupby(["node", "service"]) for p in _sessions(g.t.tolist(), ttl)}
    assert set(map(tuple, got[["node", "service", "first_ms", "last_ms", "silent_from_ms"]].values.tolist())) == want


def test_recent_runs_sliding_counts_match_brute_force(spark):
    tables, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    minute = 60_000
    rows_a = [_log_row("r1", "started", 0), _log_row("r1", "started", 0), _log_row("r2", "started", 59_999),
              ("r9", "c", '{"numberPoints":1,"filename":"x"}', 61_000)]
    rows_b = [_log_row("r1", "finished", 10 * minute), _log_row("r2", "started", 3 * minute + 1)]
    _write(spark, tables, "schedule_log", rows_a)
    _run(streams.stream_recent_runs_job, spark, tables, work)
    _write(spark, tables, "schedule_log", rows_b)
    got = _run(streams.stream_recent_runs_job, spark, tables, work)
    distinct = sorted(set(rows_a + rows_b))
    counts = {}
    for run, _, payload, t in distinct:
        status = payload.split('"status":"')[1].split('"')[0] if '"status"' in payload else None
        m = t // minute
        for start in range(m - 9, m + 1):
            c = counts.setdefault((start * minute, status), [0, set()])
            c[0] += 1
            c[1].add(run)
    want = {(k[0], k[1], v[0], len(v[1])) for k, v in counts.items()}
    got_set = {(int(r.window_start.value // 10 ** 6), r.status, r.n_rows, r.n_runs) for r in got.itertuples()}
    assert got_set == want
    assert all((got.window_end - got.window_start) == pd.Timedelta(minutes=10))


def _body(run, tries):
    return ('{"solrEntityScheduledRun_UUID":"%s","solrEntityCoordinatesList_UUID":"c-%s",'
            '"numTriesFindingSolrRecord":%s}' % (run, run, tries))


def test_retry_state_across_batches(spark):
    tables, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write(spark, tables, "run_messages", [(1, "collector", _body("r1", 3), 10), (2, "collector", _body("r2", 100), 11),
                                           (3, "analyzer", _body("r3", 100), 12), (4, "analyzer", '{"x":', 13)])
    _write(spark, tables, "schedule_log", [_log_row("r4", "started", 5)])
    _run(streams.stream_retry_state_job, spark, tables, work)
    _write(spark, tables, "run_messages", [(5, "analyzer", _body("r1", '"7"'), 20), (6, "analyzer", _body("r2", 1), 21)])
    _write(spark, tables, "schedule_log", [_log_row("r3", "finished", 30)])
    got = _run(streams.stream_retry_state_job, spark, tables, work)
    got_map = {r.schedule_uuid: (None if pd.isna(r.max_tries) else int(r.max_tries), r.state) for r in got.itertuples()}
    assert got_map == {"r1": (7, "retry"), "r2": (100, "dead"), "r3": (100, "done"), "r4": (None, "retry")}


def test_await_payload_matches_brute_force(spark):
    tables, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    wait = 600_000
    msgs = [(1, "analyzer", _body("r1", 0), 1_000_000), (2, "analyzer", _body("r1", 0), 1_000_500),  # redelivery
            (3, "analyzer", _body("r2", 0), 2_000_000), (4, "collector", _body("r3", 0), 5),
            (5, "analyzer", _body("r3", 0), 3_000_000)]
    env = [("c-r1", "r1", "collector", "{}", 1_000_000 + wait), ("c-r1", "r1", "collector", "{}", 400_000),
           ("c-r2", "r2", "collector", "{}", 2_000_000 + wait + 1), ("c-r2", "r2", "analyzer", "{}", 2_000_000),
           ("c-r3", "r3", "collector", "{}", None)]
    _write(spark, tables, "run_messages", msgs[:2])
    _write(spark, tables, "payload_envelopes", env[:1])
    _run(streams.stream_await_payload_job, spark, tables, work, max_wait_ms=wait)
    _write(spark, tables, "run_messages", msgs[2:])
    _write(spark, tables, "payload_envelopes", env[1:])
    got = _run(streams.stream_await_payload_job, spark, tables, work, max_wait_ms=wait)
    got_map = {r.delivery_id: (r.matched, None if pd.isna(r.payload_ms) else int(r.payload_ms))
               for r in got.itertuples()}
    assert got_map == {1: (True, 400_000), 3: (False, None), 5: (False, None)}


def test_stream_runs_equals_batch_run(spark):
    tables, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    # Made-up images: a readable 2x1 BGR file and an unreadable one.
    _write(spark, tables, "image_files", [("a.png", 1, 2, 3, 16, bytes([0, 0, 255, 255, 0, 0])),
                                          ("bad.png", -1, -1, -1, -1, b"")])
    _write(spark, tables, "start_requests", [(1, 10, "a.png", None), (1, 10, "a.png", None), (2, 11, "bad.png", None)])
    _run(streams.stream_runs_job, spark, tables, work)
    _write(spark, tables, "start_requests", [(2, 11, "bad.png", None), (3, 12, " a.png", "agent")])
    _drop_last_commit(work)
    got = _run(streams.stream_runs_job, spark, tables, work)
    want = stages.run_all_stages_job(spark, tables).toPandas()
    cols = ["request_id", "filename", "status", "number_points", "width", "height", "is_fallback", "n_colors"]
    assert len(got) == 3
    assert sorted(map(tuple, got[cols].values.tolist())) == sorted(map(tuple, want[cols].values.tolist()))
    assert glob.glob(os.path.join(work, "store", "run_log", "*"))
