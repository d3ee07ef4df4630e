"""Queries compared with reference SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from metricfold.plans import request_jobs, topic_jobs

CASES = [
    ("topic_offsets", topic_jobs.topic_offsets, topic_jobs.TOPIC_OFFSETS_SQL),
    ("topic_resume", topic_jobs.topic_resume, topic_jobs.TOPIC_RESUME_SQL),
    ("ingest_rollup", request_jobs.ingest_rollup, request_jobs.INGEST_ROLLUP_SQL),
    ("failed_request_breakdown", request_jobs.failed_request_breakdown, request_jobs.FAILED_REQUEST_BREAKDOWN_SQL),
    ("user_request_rollup", request_jobs.user_request_rollup, request_jobs.USER_REQUEST_ROLLUP_SQL),
    ("statement_classify", request_jobs.statement_classify, request_jobs.STATEMENT_CLASSIFY_SQL),
    ("query_audit", request_jobs.query_audit, request_jobs.QUERY_AUDIT_SQL),
    ("slow_query_top", request_jobs.slow_query_top, request_jobs.SLOW_QUERY_TOP_SQL),
    ("request_rollup", request_jobs.request_rollup, request_jobs.REQUEST_ROLLUP_SQL),
    ("prepared_audit", request_jobs.prepared_audit, request_jobs.PREPARED_AUDIT_SQL),
    ("topic_query", topic_jobs.topic_query, topic_jobs.TOPIC_QUERY_SQL),
    ("topic_seek", topic_jobs.topic_seek, topic_jobs.TOPIC_SEEK_SQL),
    ("topic_meta_events", topic_jobs.topic_meta_events, topic_jobs.TOPIC_META_EVENTS_SQL),
    ("topic_subscribe", topic_jobs.topic_subscribe, topic_jobs.TOPIC_SUBSCRIBE_SQL),
    ("topic_snapshot", topic_jobs.topic_snapshot, topic_jobs.TOPIC_SNAPSHOT_SQL),
]


def norm(v):
    if isinstance(v, dt.datetime):
        return v if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    return v


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small, name, fn, sql):
    cols, expected = duck(small, sql)
    got = fn(spark, small).select(*cols).collect()
    e = sorted((tuple(norm(v) for v in r) for r in expected), key=repr)
    g = sorted((tuple(norm(v) for v in r) for r in got), key=repr)
    assert g == e
