from pyspark.sql import functions as F

from palettespark import schemas
from palettespark.functions.payloads import decode_image_payload, decode_run_message
from palettespark.operators import monitoring, runlog, store
from palettespark.plans import clustering, records, stages


def test_decoders(spark):
    # Made up for the test: payloads with quoted numbers, truncation and junk.
    df = spark.createDataFrame([('{"numPoints":"2","coordinates":[{"x":1,"y":2,"z":3}],"extra":1}',),
                                ('{"numPoints":2,"coordinates":[1,2]}',), ('{"numPoints":1',), ("[]",)], "j string")
    got = [(r.p.num_points, r.p.is_corrupt) for r in df.select(decode_image_payload(F.col("j")).alias("p")).collect()]
    assert got == [(2, False), (None, True), (None, True), (None, True)]
    m = spark.createDataFrame([('{"solrEntityScheduledRun_UUID":"111","solrEntityCoordinatesList_UUID":"222",'
                                '"numTriesFindingSolrRecord":"333"}',),
                               ('{"solrEntityScheduledRun_UUID":"1"}',)], "b string")
    got = [(r.m.schedule_uuid, r.m.num_tries, r.m.is_corrupt)
           for r in m.select(decode_run_message(F.col("b")).alias("m")).collect()]
    assert got == [("111", 333, False), (None, None, True)]


def _log(spark, rows):
    return spark.createDataFrame(rows, schemas.SCHEDULE_LOG)


def _payload(status, filename="a.png"):
    return '{"numberPoints":1,"status":"%s","filename":"%s","height":3,"width":1}' % (status, filename)


def test_recent_and_finished_runs(spark):
    now = 1_000_000
    log = _log(spark, [("s1", "c1", _payload("started"), now + 1), ("s2", "c2", _payload("started"), now),
                       ("s3", "c3", _payload("started"), now - 600_000),
                       ("s4", "c4", _payload("started"), now - 600_001),
                       ("s5", "c5", _payload("started", "finished.png"), now),
                       ("s5", "c5", _payload("finished"), now), ("s5", "c5", _payload("finished"), now),
                       ("s6", "c6", '{"numberPoints":1', now)])
    recent = {r.schedule_uuid for r in runlog.recent_runs(log, now).collect()}
    assert recent == {"s2", "s3", "s5"}
    fin = runlog.finished_runs(log).collect()
    assert [r.schedule_uuid for r in fin] == ["s5"]
    lat = {r.schedule_uuid: r.latency_ms for r in runlog.run_latency(log).collect()}
    assert lat["s5"] == 0 and lat["s1"] is None


def test_route_retries(spark):
    env = spark.createDataFrame([], schemas.PAYLOAD_ENVELOPES)
    body = '{"solrEntityScheduledRun_UUID":"s%d","solrEntityCoordinatesList_UUID":"c%d","numTriesFindingSolrRecord":%d}'
    msgs = spark.createDataFrame([(1, "analyzer", body % (1, 1, 99), 5), (2, "analyzer", body % (2, 2, 100), 6)],
                                 schemas.RUN_MESSAGES)
    got = {r.delivery_id: (r.action, r.next_tries)
           for r in store.route_retries(store.missing_payloads(msgs, env)).collect()}
    assert got == {1: ("retry", 100), 2: ("dead", None)}


def test_stale_workers(spark):
    now = 10_000_000
    roster = spark.createDataFrame([("a", "w", "r"), ("b", "w", "r"), ("c", "w", "r")], schemas.WORKER_ROSTER)
    beats = spark.createDataFrame([("a", "w", now - 179_000), ("b", "w", now - 181_000), ("c ", "w", now)],
                                  schemas.WORKER_HEARTBEATS)
    got = {r.node: r.last_seen_ms for r in monitoring.stale_workers(roster, beats, now).collect()}
    assert got == {"b": now - 181_000, "c": None}


def test_jobs_run_on_small_tables(spark, sf0001):
    assert clustering.quantize_images_job(spark, sf0001).count() > 0
    assert records.run_status_report_job(spark, sf0001).count() > 0
    assert records.finished_results_job(spark, sf0001).count() >= 0
    res = stages.run_all_stages_job(spark, sf0001)
    rows = res.collect()
    assert len({r.request_id for r in rows}) == len(rows)
    assert all(r.n_colors >= 1 for r in rows)
    assert all((r.number_points == 9) == r.is_fallback for r in rows if r.is_fallback)
