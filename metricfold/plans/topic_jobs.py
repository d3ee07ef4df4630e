"""Change-feed topic jobs over ``change_feed`` and ``consumer_commits``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.operators import feed as fd
from metricfold.streaming import feed_stream
from metricfold.tables import read_table


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_feed")


def topic_subscribe(spark: SparkSession, root: str, topics=(fd.DEFAULT_TOPIC,), start: str = "earliest",
                    group: str = "subscriber") -> DataFrame:
    return feed_stream.subscribe(spark, root, group, topics, start, max_files=None)


def topic_query(spark: SparkSession, root: str) -> DataFrame:
    """The select-defined topic: table_name, ts and current of data changes with current > 10."""
    m = fd.filtered_data(_feed(spark, root), F.col("point.current") > 10)
    return m.select("topic", "vgroup", "offset", "table_name", "ts", F.col("point.current").alias("current"))


def topic_snapshot(spark: SparkSession, root: str, at: str = "2026-03-09T00:00:00+00:00",
                   topic: str = fd.DEFAULT_TOPIC) -> DataFrame:
    return fd.snapshot(_feed(spark, root), dt.datetime.fromisoformat(at), topic)


def topic_meta_events(spark: SparkSession, root: str) -> DataFrame:
    return fd.meta_events(_feed(spark, root))


def topic_resume(spark: SparkSession, root: str) -> DataFrame:
    """Every message that each consumer group gets when it goes on from its last commit."""
    return feed_stream.resume_groups(spark, root, max_files=None)


def topic_seek(spark: SparkSession, root: str, offsets: dict[int, int] | None = None,
               topic: str = fd.DEFAULT_TOPIC) -> DataFrame:
    feed = _feed(spark, root)
    if offsets is None:
        starts = fd.default_seek_starts(feed, topic)
    else:
        starts = spark.createDataFrame(list(offsets.items()), "vgroup int, start bigint")
    return fd.seek(feed, starts, topic)


def topic_offsets(spark: SparkSession, root: str) -> DataFrame:
    return fd.offsets_report(_feed(spark, root), read_table(spark, root, "consumer_commits"))


def topic_replicate(spark: SparkSession, root: str, exclude_origin: bool = True) -> DataFrame:
    return feed_stream.replicate(spark, root, fd.DEFAULT_TOPIC, exclude_origin, max_files=None)


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests.
TOPIC_OFFSETS_SQL = """
WITH c AS (
  SELECT group_id, topic, vgroup,
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed
  FROM consumer_commits GROUP BY group_id, topic, vgroup
), b AS (
  SELECT topic, vgroup, min("offset") AS "begin", max("offset") + 1 AS "end"
  FROM change_feed GROUP BY topic, vgroup
)
SELECT c.group_id, c.topic, c.vgroup, b."begin", b."end", c.committed, b."end" - c.committed AS lag
FROM c LEFT JOIN b USING (topic, vgroup)
"""

TOPIC_RESUME_SQL = """
WITH c AS (
  SELECT group_id, topic, vgroup,
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed
  FROM consumer_commits GROUP BY group_id, topic, vgroup
), m AS (SELECT DISTINCT topic, vgroup, "offset" FROM change_feed)
SELECT c.group_id, c.topic, c.vgroup, m."offset"
FROM c JOIN m USING (topic, vgroup) WHERE m."offset" >= c.committed
"""

TOPIC_QUERY_SQL = """
SELECT DISTINCT topic, vgroup, "offset", table_name, make_timestamp(point.ts_ns // 1000) AS ts,
       point.current AS current
FROM change_feed
WHERE topic = 'plant_all' AND kind = 'data' AND point.current > 10
"""

TOPIC_SEEK_SQL = """
WITH m AS (SELECT DISTINCT vgroup, "offset", table_name, kind FROM change_feed WHERE topic = 'plant_all'),
s AS (SELECT vgroup, min("offset") + 10 AS start FROM m GROUP BY vgroup)
SELECT m.vgroup, m."offset", m.table_name, m.kind FROM m JOIN s USING (vgroup) WHERE m."offset" >= s.start
"""

TOPIC_META_EVENTS_SQL = """
SELECT DISTINCT topic, vgroup, "offset", table_name, meta.action AS action, meta.table_type AS table_type,
       meta.column_name AS column_name, meta.column_type AS column_type
FROM change_feed WHERE kind = 'meta'
"""

TOPIC_SUBSCRIBE_SQL = """
SELECT DISTINCT topic, vgroup, "offset", db, kind, table_name, written_at
FROM change_feed WHERE topic = 'plant_all'
"""

TOPIC_SNAPSHOT_SQL = """
WITH d AS (
  SELECT DISTINCT vgroup, "offset", table_name, written_at, point.ts_ns AS ts_ns, point.current AS current,
         point.voltage AS voltage, point.phase AS phase
  FROM change_feed WHERE topic = 'plant_all' AND kind = 'data'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, ts_ns ORDER BY written_at DESC, vgroup DESC, "offset" DESC) AS rn
  FROM d WHERE written_at < TIMESTAMPTZ '2026-03-09 00:00:00+00'
)
SELECT 'snapshot' AS part, table_name, ts_ns, vgroup, "offset", current, voltage, phase FROM ranked WHERE rn = 1
UNION ALL
SELECT 'change' AS part, table_name, ts_ns, vgroup, "offset", current, voltage, phase
FROM d WHERE written_at >= TIMESTAMPTZ '2026-03-09 00:00:00+00'
"""
