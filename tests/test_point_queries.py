"""Queries over points, series, records and requests on a few made-up rows, with results worked out by hand."""

import datetime as dt
import hashlib
import json
import os

import pytest

from metricfold.operators import requests as rq
from metricfold.plans import  points_jobs, request_jobs
from metricfold.sources.schemaless import point_series_id
from pyspark.sql import functions as F

T0 = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
DAY = 86_400
MS = int(T0.timestamp() * 1000)
PAYLOADS = [
    # payload, day of arrival, database, days to live, body
    (1, 0, "fleet", 2, "cpu,host=a load=1i 1000000\ncpu,host=b load=2i,note=\"xé\" 1000000"),
    (2, 1, "fleet", 9, "cpu,host=a load=5i 1000000\ncpu,host=a load=7i 2000000"),
    (3, 11, "fleet", None, "cpu,host=b load=3.5,big=7u 3000000"),
    (4, 0, "Fleet", 1, "cpu,host=a load=9i 1000000\nmeters,location=x,groupid=3 current=11 5\nmeters,location=y,groupid=3 current=10 4\nmeters,location=x,groupid=3 current=12 3"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))

    def land(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))

    rows = [(i, T0 + dt.timedelta(days=d), db, "s", 1, "ns", ttl, body) for i, d, db, ttl, body in PAYLOADS]
    land("payloads", rows, "payload_id bigint, received_at timestamp, db string, source string, protocol int, precision string, ttl_days int, body string")
    labels = [
        [("job", "api"), ("zone", "b"), ("instance", "10.1.2.3")], [("zone", "a"), ("job", "api"), ("instance", "10x1")], [("job", "api")], [("zone", ""), ("job", "db"), ("instance", "host-10.1")],
    ]
    samples = [[(2.0, MS + 5), (1.0, MS), (float("nan"), MS + 7)], [(float("inf"), MS)], [(3.0, MS + DAY * 1000)], [(4.0, MS - 1), (5.0, MS + 1)]]
    land("remote_writes", [(1, n, T0, "d", x, s) for n, (x, s) in enumerate(zip(labels, samples))] + [(2, 0, T0, "d", labels[0], [(9.0, MS)])],
         "payload_id bigint, series_pos int, received_at timestamp, db string, labels array<struct<name:string,value:string>>, samples array<struct<value:double,timestamp:bigint>>")
    land("collectd_lists", [(7, [1.5, float("-inf")])], "payload_id bigint, values array<double>")
    record = {"db": "d", "stable": "m", "device": "t1", "ts": "2026-03-05 00:00:00.000", "current": 1.5, "voltage": 220, "phase": 0.1, "location": "x", "groupid": 1}
    other = {k: v for k, v in record.items() if k != "phase"} | {"device": "t2"}
    bodies = [json.dumps([record, record | {"ts": "2026-03-05 00:00:01.000"}, other]), json.dumps([record]), "[{"]
    land("json_docs", [(i, T0, "meters_flat", b) for i, b in enumerate(bodies)], "payload_id bigint, received_at timestamp, rule string, body string")
    land("csv_lines", [(5, 0, T0, "d.t", "1700000000000,1,2.5,aé")], "upload_id bigint, line_no int, received_at timestamp, target string, text string")
    statements = ["select 1", " DROP table t", "insert into t values ('drop')", "show databases", "select server_version()", "/* x */ delete from t", "Delete from t"]
    log = [(n, n, "query", T0, T0, sql) for n, sql in enumerate(statements)]
    land("request_log", log, "log_id bigint, qid bigint, phase string, started_at timestamp, ended_at timestamp, sql string")
    return folder


@pytest.fixture(scope="module")
def names(spark):
    """Series names of the made-up points by measurement and tags."""
    tags = {"a": {"host": "a"}, "b": {"host": "b"}, "x": {"location": "x", "groupid": "3"}, "y": {"location": "y", "groupid": "3"}}
    rows = spark.createDataFrame([(k, "cpu" if k in "ab" else "meters", t) for k, t in tags.items()], "k string, m string, t map<string,string>")
    return {r["k"]: r["id"] for r in rows.select("k", point_series_id(F.col("m"), F.col("t")).alias("id")).collect()}


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_schema_and_catalog(spark, root):
    columns = rows_of(points_jobs.schema_infer(spark, root).where("db = 'fleet'"), "column", "is_tag", "kind", "length", "first_payload_id")
    assert columns == [("big", False, "unsigned", None, 3), ("host", True, "string", 1, 1), ("load", False, "long", None, 1), ("note", False, "string", 3, 1)]
    catalog = rows_of(points_jobs.table_catalog(spark, root), "db", "measurement", "child_tables", "ttl_days", "field_columns", "tag_columns")
    assert catalog == [("Fleet", "cpu", 1, [1], 1, 1), ("Fleet", "meters", 2, [1], 1, 2), ("fleet", "cpu", 2, [2], 3, 1)]


def test_wide_rows_and_latest_values(spark, root, names):
    wide = rows_of(points_jobs.measurement_table(spark, root).where("db = 'fleet'"), "series_id", "ts_ns", "load", "note", "big", "host")
    assert wide == sorted([(names["a"], 1_000_000, 5, None, None, "a"), (names["a"], 2_000_000, 7, None, None, "a"), (names["b"], 1_000_000, 2, "xé", None, "b"), (names["b"], 3_000_000, None, None, 7, "b")], key=str)
    last = rows_of(points_jobs.last_value(spark, root).where("db = 'fleet'"), "series_id", "field", "ts_ns", "value_l", "value_d")
    assert last == sorted([(names["a"], "load", 2_000_000, 7, None), (names["b"], "load", 3_000_000, None, 3.5), (names["b"], "note", 1_000_000, None, None), (names["b"], "big", 3_000_000, None, None)], key=str)
    assert rows_of(points_jobs.row_count(spark, root), "db", "measurement", "rows", "series") == [("Fleet", "cpu", 1, 1), ("Fleet", "meters", 3, 2), ("fleet", "cpu", 4, 2)]


def test_series_lookups(spark, root, names):
    assert rows_of(points_jobs.supertable_scan(spark, root, "meters"), "tbname", "ts_ns", "value_d") == sorted([(names["x"], 5, 11.0), (names["y"], 4, 10.0), (names["x"], 3, 12.0)], key=str)
    assert rows_of(points_jobs.distinct_values(spark, root), "value", "series") == [("x", 1), ("y", 1)]
    assert [tuple(r) for r in points_jobs.series_filter(spark, root).select("ts_ns", "location", "current").collect()] == [(3, "x", 12.0), (5, "x", 11.0)]
    assert {(r["series_id"], r["shard"]) for r in points_jobs.series_shard(spark, root, 1000).collect()} == {(s, int(hashlib.md5(s.encode()).hexdigest()[:8], 16) % 1000) for s in names.values()}


def test_expiry_and_time_range(spark, root, names):
    # On March 16 the series a of fleet (2 days, last heard on the 6th) and all of Fleet are gone; b was heard that day.
    alive = rows_of(points_jobs.ttl_expire(spark, root), "db", "series_id", "ts_ns", "field")
    assert {r[:2] for r in alive} == {("fleet", names["b"])} and len(alive) == 4
    assert len(points_jobs.ttl_expire(spark, root, "2026-03-06T00:00:00+00:00").collect()) == 10
    assert rows_of(points_jobs.time_range(spark, root, 2, 3), "ts_ns", "field") == [(2_000_000, "load"), (3_000_000, "big"), (3_000_000, "load")]


def test_statement_policy(spark, root):
    found = {r["qid"]: (r["class"], r["rejected"], r["limited"]) for r in request_jobs.statement_policy_audit(spark, root).collect()}
    assert found == {
        0: ("select", False, True), 1: ("other", True, False), 2: ("insert", False, False), 3: ("other", False, False), 4: ("select", False, False), 5: ("other", False, False), 6: ("other", True, False),
    } and rq.DEFAULT_REJECT
