"""Consumers of the change feed that fail, are stopped, or get a growing feed. All messages are made up for the tests."""

import datetime as dt
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from metricfold.operators import feed as fd
from metricfold.streaming import feed_stream
from metricfold.tables import job_dir

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
FEED = (
    "topic string, vgroup int, offset bigint, db string, kind string, origin string, table_name string, stable string, written_at timestamp, "
    "point struct<ts_ns:bigint,current:double,voltage:int,phase:double>, tags struct<location:string,groupid:int>, "
    "meta struct<action:string,table_type:string,column_name:string,column_type:string>"
)
DAY_NS = 86_400 * 10**9


def message(vgroup, offset, table, day=0, drop=False):
    at = T0 + dt.timedelta(seconds=offset)
    head = ("plant_all", vgroup, offset, "db", "meta" if drop else "data", "local", table, "meters", at)
    return (*head, None, None, ("drop", "child", None, None)) if drop else (*head, (day * DAY_NS + offset % 7, float(offset), 1, 0.5), ("x", 1), None)


def land(spark, root, rows):
    spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(os.path.join(root, "change_feed.parquet"))


def test_failed_sink_gets_its_messages_again(spark, tmp_path):
    root = str(tmp_path)
    for first in (0, 10, 20):
        land(spark, root, [message(v, o, "a") for v in (1, 2) for o in range(first, first + 10)] + [message(1, first, "a")])
    commits = [("g1", "plant_all", 1, 5, T0), ("g1", "plant_all", 1, 3, T0 - dt.timedelta(1)), ("g2", "plant_all", 1, 25, T0), ("g2", "plant_all", 2, 12, T0)]
    spark.createDataFrame(commits, "group_id string, topic string, vgroup int, committed_offset bigint, committed_at timestamp").write.parquet(os.path.join(root, "consumer_commits.parquet"))
    seen = []

    def sink(batch, number, fails=True):
        seen.append((number, sorted((r["group_id"], r["vgroup"], r["offset"]) for r in batch.collect())))
        if fails and len(seen) == 2:
            raise RuntimeError("made-up failure of the consumer")

    with pytest.raises(StreamingQueryException):
        feed_stream.resume_groups(spark, root, sink)
    assert len(spark.read.parquet(job_dir(spark, root, "topics", "resumed", "delivered")).select("batch").distinct().collect()) == 1
    done = feed_stream.resume_groups(spark, root, lambda batch, number: sink(batch, number, False))
    assert [n for n, _ in seen] == [0, 1, 1, 2] and seen[1] == seen[2] and seen[1][1]
    want = [("g1", 1, o) for o in range(5, 30)] + [("g2", 1, o) for o in range(25, 30)] + [("g2", 2, o) for o in range(12, 30)]
    assert sorted((r["group_id"], r["vgroup"], r["offset"]) for r in done.collect()) == want
    assert sorted(m for _, rows in (seen[0], seen[2], seen[3]) for m in rows) == want


def test_replica_grows_with_the_feed(spark, tmp_path):
    """Parts of a feed in any order give the target of the whole, and a part rewrites only its own days."""
    root, rng = str(tmp_path), random.Random(3)
    rows = [message(rng.randrange(3), o, rng.choice("abc"), o // 40, drop=o % 31 == 30) for o in range(120)]
    parts = [rows[40:80], rows[:40], rows[80:] + rows[75:80]]
    for n in range(len(parts)):
        land(spark, root, parts[n])
        got = feed_stream.replicate(spark, root).collect()
        whole = spark.createDataFrame(sum(parts[: n + 1], []), FEED)
        assert got and sorted(got) == sorted(fd.apply_changes(whole).select(*fd.REPLICA_COLUMNS).collect())
    written = spark.read.parquet(job_dir(spark, root, "replicate", "plant_all", "rows")).select("batch", "day").distinct().collect()
    assert sorted(map(tuple, written)) == [(0, 1), (1, 0), (2, 1), (2, 2)]
    assert sorted(feed_stream.replicate(spark, root).collect()) == sorted(got)
