"""Queries that standard SQL can state, compared with that SQL run on DuckDB over the same tables."""

import os
import tempfile

import duckdb
import pandas as pd

from palettespark.operators import monitoring, store
from palettespark.plans import records, streams
from palettespark.streaming import flows


def _duck(sf_dir, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _rows(df):
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].dt.tz_localize(None) if df[c].dt.tz is not None else df[c]
            df[c] = df[c].astype("datetime64[us]").astype("int64")
        elif df[c].dtype == bool or df[c].dtype == object:
            df[c] = df[c].astype(object)
    return sorted(tuple(None if pd.isna(v) else v for v in r) for r in df.itertuples(index=False))


def test_bucket_events_sql(spark, sf0001):
    got = records.bucket_events_job(spark, sf0001).toPandas()
    want = _duck(sf0001, monitoring.BUCKET_EVENTS_SQL, ["stage_events"])
    assert _rows(got[list(want.columns)]) == _rows(want)


def test_stream_stage_events_sql(spark, sf0001):
    got = streams.stream_stage_events_job(spark, sf0001, work_dir=tempfile.mkdtemp()).toPandas()
    want = _duck(sf0001, flows.EVENT_TABLE_SQL, ["stage_events"])
    assert _rows(got[list(want.columns)]) == _rows(want)


def test_read_stage_sql(spark, sf0001):
    got = records.read_stage_job(spark, sf0001).toPandas()
    want = _duck(sf0001, store.READ_STAGE_SQL, ["payload_envelopes"])
    assert _rows(got[list(want.columns)]) == _rows(want)


def test_union_node_logs_sql(spark, sf0001):
    got = records.union_node_logs_job(spark, sf0001).toPandas()
    want = _duck(sf0001, monitoring.UNION_NODE_LOGS_SQL, ["stage_events"])
    assert _rows(got[list(want.columns)]) == _rows(want)
