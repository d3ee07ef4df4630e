import datetime as dt
import os

import pyarrow.parquet as pq

from metricfold.operators import feed as fd
from metricfold.operators import requests as rq
from metricfold.plans import request_jobs, topic_jobs


def test_statement_class(spark):
    df = spark.createDataFrame([("  \n\tInSeRt into t values (1)",), ("SELECT 1",), ("/* c */ select 1",), ("Show  Dbs",)], "sql string")
    out = df.select(rq.statement_class("sql").alias("c"), rq.normalized_sql("sql").alias("n")).collect()
    assert [r.c for r in out] == ["insert", "select", "other", "other"]
    assert out[3].n == "showdbs" and out[0].n == "insertintotvalues(1)"


def test_ingest_rollup_example(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, 1, "write", t0, t0, 1, 9, 0),
        (2, 2, "write", t0, t0, 0, 9, 9),
        (3, 3, "write", t0, t0, 0, 1, 1),
        (4, 4, "write", t0, None, 0, 0, 0),
    ]
    df = spark.createDataFrame(
        [(l, q, p, s, e, "http", "/w", "u", "1.1.1.1", 1, None, None, None, None, rc, r, a) for l, q, p, s, e, rc, r, a in rows],
        "log_id bigint, qid bigint, phase string, started_at timestamp, ended_at timestamp, transport string, endpoint string, "
        "user string, ip string, source_port int, app string, sql string, stmt string, bind_data string, result_code int, "
        "rows bigint, affected_rows bigint",
    )
    path = str(tmp_path / "request_log.parquet")
    df.write.parquet(path)
    r = request_jobs.ingest_rollup(spark, str(tmp_path)).collect()[0]
    assert (r.total, r.success, r.fail, r.in_flight, r.rows, r.affected) == (4, 2, 1, 1, 19, 10)


def brute_rollup(root):
    log = pq.read_table(os.path.join(root, "request_log.parquet")).to_pylist()
    req = {}
    for r in log:
        if r["phase"] not in rq.SQL_PHASES:
            continue
        q = req.setdefault(r["qid"], {"start": r["started_at"], "ends": [], "failed": False, "t": r["transport"], "sql": None})
        q["start"] = min(q["start"], r["started_at"])
        q["ends"].append(r["ended_at"])
        q["failed"] |= r["result_code"] != 0
        q["sql"] = q["sql"] or r["sql"]
    step = 15_000_000

    def us(t):
        return int(t.timestamp()) * 1_000_000 + t.microsecond

    def cls(s):
        if s is None:
            return None
        h = s.lstrip(" \t\r\n")[:6].lower()
        return h if h in ("insert", "select") else "other"

    reqs = []
    for q in req.values():
        end = None if any(e is None for e in q["ends"]) else max(q["ends"])
        w = us(q["start"]) // step * step + step
        reqs.append((w, q["t"], cls(q["sql"]), None if end is None else us(end), q["failed"]))
    out = {}
    for w, t, c, end, failed in reqs:
        k = (w, t, c)
        o = out.setdefault(k, [0, 0, 0])
        o[0] += 1
        o[1] += int(end is not None and not failed)
        o[2] += int(failed)
    res = {}
    for (w, t, c), (n, s, f) in out.items():
        infl = sum(1 for w2, t2, c2, end, _ in reqs if t2 == t and c2 == c and w2 <= w and (end is None or end > w))
        res[(w, t, c)] = (n, s, f, infl)
    return res


def test_request_rollup_matches_brute_force(spark, small):
    got = {}
    for r in request_jobs.request_rollup(spark, small).collect():
        w = int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) if r.window_end.tzinfo is None else int(r.window_end.timestamp() * 1_000_000)
        got[(w, r.transport, r["class"])] = (r.total, r.success, r.fail, r.in_flight)
    assert got == brute_rollup(small)


def test_replicate_is_idempotent(spark, small):
    feed = spark.read.parquet(os.path.join(small, "change_feed.parquet")).where("topic = 'plant_all' and origin != 'replica'")
    once = fd.apply_changes(fd.distinct_messages(feed))
    twice = fd.apply_changes(fd.distinct_messages(feed.unionByName(feed)))
    assert sorted(once.collect()) == sorted(twice.collect())
    streamed = topic_jobs.topic_replicate(spark, small)
    assert sorted(streamed.collect()) == sorted(once.select(*fd.REPLICA_COLUMNS).collect())


def test_drop_removes_earlier_rows(spark):
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [
        ("p", 0, 1, "data", "a", t, (1, 1.0, 1, 0.1), ("x", 1), None),
        ("p", 0, 2, "meta", "a", t + dt.timedelta(seconds=1), None, None, ("drop", "child", None, None)),
        ("p", 0, 3, "data", "a", t + dt.timedelta(seconds=2), (2, 2.0, 2, 0.2), ("x", 1), None),
        ("p", 0, 4, "data", "b", t, (1, 5.0, 5, 0.5), ("y", 2), None),
        ("p", 0, 5, "data", "b", t + dt.timedelta(seconds=3), (1, 6.0, 6, 0.6), ("y", 2), None),
    ]
    df = spark.createDataFrame(
        rows,
        "topic string, vgroup int, offset bigint, kind string, table_name string, written_at timestamp, "
        "point struct<ts_ns:bigint,current:double,voltage:int,phase:double>, tags struct<location:string,groupid:int>, "
        "meta struct<action:string,table_type:string,column_name:string,column_type:string>",
    )
    out = sorted((r.table_name, r.ts_ns, r.current) for r in fd.apply_changes(df).collect())
    assert out == [("a", 2, 2.0), ("b", 1, 6.0)]
