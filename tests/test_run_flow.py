"""The run flow, stage by stage, from nothing but what the stages store."""

from pathlib import Path

from palettespark import schemas
from palettespark.operators import store
from palettespark.plans import records, stages, status
from palettespark.session import scratch_path

FILES = {"run_messages": ("messages", schemas.RUN_MESSAGES), "payload_envelopes": ("coordinates", schemas.PAYLOAD_ENVELOPES),
         "schedule_log": ("run_log", schemas.SCHEDULE_LOG)}


def hand_over(spark, root, tables):
    """Make the stored outputs the next stage's input tables."""
    for name, (stored, schema) in FILES.items():
        rows = spark.read.parquet(f"{root}/{stored}").select(*schema.names)
        rows.write.mode("overwrite").parquet(f"{tables}/{name}.parquet")


def sizes(spark, root):
    return {n: spark.read.parquet(f"{root}/{n}").count() for n in ("messages", "coordinates", "run_log", "stage_events")}


def test_stages_hand_over_through_the_store(spark, tmp_path):
    # Made up for the test: one readable file of two pixels, blue first, and one that does not exist.
    root, tables = str(tmp_path / "store"), str(tmp_path / "tables")
    requests = [(1, 1000, "a.png", None), (1, 1000, "a.png", None), (2, 2000, "gone.png", None)]
    image = [("a.png", 1, 2, 3, 16, bytearray([0, 0, 255, 255, 0, 0]))]
    spark.createDataFrame(image, schemas.IMAGE_FILES).write.parquet(f"{tables}/image_files.parquet")

    def run_flow():
        spark.createDataFrame(requests, schemas.START_REQUESTS).write.mode("overwrite").parquet(f"{tables}/start_requests.parquet")
        stages.submit_runs_job(spark, tables, store_dir=root)
        hand_over(spark, root, tables)
        stages.collect_images_job(spark, tables, store_dir=root)
        hand_over(spark, root, tables)
        env = spark.read.parquet(f"{tables}/payload_envelopes.parquet")
        store.stored_points(env).write.mode("overwrite").parquet(f"{tables}/pixel_points.parquet")
        stages.analyze_images_job(spark, tables, store_dir=root)
        hand_over(spark, root, tables)
        return {(r.filename, r.number_points, r.width, r.height) for r in stages.finish_runs_job(spark, tables, store_dir=root).collect()}

    assert run_flow() == {("a.png", 2, 2, 1), ("gone.png", 9, 3, 3)}
    before = sizes(spark, root)
    assert before == {"messages": 6, "coordinates": 6, "run_log": 4, "stage_events": 8}
    run_flow()
    assert sizes(spark, root) == before
    requests.append((3, 3000, "a.png", None))
    run_flow()
    assert sizes(spark, root) == {n: k * 3 // 2 for n, k in before.items()}


def test_each_quantized_run_gets_a_webserver_message(spark, sf0001, tmp_path):
    """The stored points' collector payloads are missing, so runs and file names come from the queues and the run log."""
    images = {r["coordinate_uuid"] for r in stages.analyze_images_job(spark, sf0001, store_dir=str(tmp_path)).select("coordinate_uuid").distinct().collect()}
    sent = store.messages(spark.read.parquet(f"{tmp_path}/messages"))
    assert sorted(r["coordinate_uuid"] for r in sent.where("queue = 'webserver'").collect()) == sorted(images)
    stored = store.ingest_payload_envelopes(spark.read.parquet(f"{tmp_path}/coordinates"))[0].collect()
    named = {r["coordinate_uuid"]: r["filename"] for r in records.ingest_schedule_log_job(spark, sf0001).where("filename IS NOT NULL").collect()}
    assert len(stored) == len(images) and all(r["num_points"] == r["n_coords"] and r["filename"] == named.get(r["coordinate_uuid"], "") for r in stored)


def test_batch_run_stores_every_stage_once(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    n = stages.run_all_stages_job(spark, sf0001, store_dir=root).count()
    assert sizes(spark, root) == {"messages": 3 * n, "coordinates": 3 * n, "run_log": 2 * n, "stage_events": 6 * n}
    stages.run_all_stages_job(spark, sf0001, now_ms=5, store_dir=root)
    assert sizes(spark, root) == {"messages": 3 * n, "coordinates": 3 * n, "run_log": 2 * n, "stage_events": 6 * n}


def test_retries_are_requeued_and_dead_letters_kept(spark, tmp_path):
    # Made up for the test: messages whose payload was never stored, at 99 and 100 tries.
    body = '{"solrEntityScheduledRun_UUID":"s%d","solrEntityCoordinatesList_UUID":"c%d","numTriesFindingSolrRecord":%d}'
    msgs = spark.createDataFrame([(1, "analyzer", body % (1, 1, 99), 5), (2, "analyzer", body % (2, 2, 100), 6)], schemas.RUN_MESSAGES)
    missing = store.missing_payloads(msgs, spark.createDataFrame([], schemas.PAYLOAD_ENVELOPES))
    stages.store_retries(str(tmp_path), missing, 7)
    again, dead = [store.messages(spark.read.parquet(f"{tmp_path}/{n}")).collect() for n in ("messages", "dead_letters")]
    assert [(r.queue, r.schedule_uuid, r.num_tries, r.delivered_ms) for r in again] == [("analyzer", "s1", 100, 7)]
    assert [(r.queue, r.schedule_uuid, r.num_tries) for r in dead] == [("analyzer", "s2", 100)]


def test_batches_share_one_stage_table(spark, sf0001, tmp_path):
    n = stages.write_stage_job(spark, sf0001, str(tmp_path), "one").count()
    for batch in ("two", "two"):
        assert stages.write_stage_job(spark, sf0001, str(tmp_path), batch).count() == n
    assert spark.read.parquet(f"{tmp_path}/envelopes").count() == 2 * n


def test_status_table_takes_late_and_repeated_batches(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/schedule_log.parquet")
    msgs = spark.read.parquet(f"{sf0001}/run_messages.parquet")
    late = "pmod(hash({}), 3) = 0"
    for keep in ("NOT " + late, late, late):
        table = status.upsert(spark, str(tmp_path / "status"), status.batch_facts(
            log.where(keep.format("json_data, created_ms")), msgs.where(keep.format("delivery_id"))))
    got = status.status_view(table)
    want = records.run_status_report_job(spark, sf0001).select(*got.columns)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_collecting_keeps_one_copy_of_a_shared_file(spark, tmp_path):
    # Made up for the test: 40 runs that ask for one grey file, which only the payloads and the result repeat.
    root, tables = str(tmp_path / "store"), str(tmp_path / "tables")
    spark.createDataFrame([("a.png", 50, 40, 1, 0, bytearray(range(200)) * 10)], schemas.IMAGE_FILES).write.parquet(f"{tables}/image_files.parquet")
    spark.createDataFrame([(k, 1000, "a.png", None) for k in range(40)], schemas.START_REQUESTS).write.parquet(f"{tables}/start_requests.parquet")
    stages.submit_runs_job(spark, tables, store_dir=root)
    hand_over(spark, root, tables)
    kept = lambda: {str(f) for f in Path(scratch_path(spark, "probe")).parent.glob("*/*.parquet")}
    before = kept()
    assert stages.collect_images_job(spark, tables, store_dir=root).count() == 40 * 2000
    assert sum(spark.read.parquet(f).count() for f in kept() - before) <= 2000
    stored = store.ingest_payload_envelopes(spark.read.parquet(f"{root}/coordinates").where("stage = 'collector'"))[0]
    assert [tuple(r) for r in stored.select("num_points", "n_coords").collect()] == [(2000, 2000)] * 40
