"""Change-feed operators: de-duplication, consumer offsets, snapshots and replication.

A message is identified by (topic, vgroup, offset); redelivered copies are
equal rows. Offsets grow per (topic, vgroup), which plays the role of a
partition. Apply order across partitions is (written_at, vgroup, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.functions.timeutil import ns_to_timestamp

MESSAGE_KEY = ["topic", "vgroup", "offset"]
DEFAULT_TOPIC = "plant_all"


def distinct_messages(feed: DataFrame, topics=None) -> DataFrame:
    if topics is not None:
        feed = feed.where(F.col("topic").isin(*topics))
    return feed.dropDuplicates(MESSAGE_KEY)


def latest_commits(commits: DataFrame) -> DataFrame:
    """Committed offset per (group_id, topic, vgroup): the latest commit, ties to the greater offset."""
    g = commits.groupBy("group_id", "topic", "vgroup").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_c")
    )
    return g.select("group_id", "topic", "vgroup", F.col("_c.committed_offset").alias("committed"))


def offsets_report(feed: DataFrame, commits: DataFrame) -> DataFrame:
    bounds = feed.groupBy("topic", "vgroup").agg(
        F.min("offset").alias("begin"), (F.max("offset") + 1).alias("end")
    )
    c = latest_commits(commits)
    out = c.join(bounds, ["topic", "vgroup"], "left")
    return out.select(
        "group_id", "topic", "vgroup", "begin", "end", "committed", (F.col("end") - F.col("committed")).alias("lag")
    )


def seek(feed: DataFrame, starts: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages of ``topic`` at or after the start offset of their vgroup (``starts``: vgroup, start)."""
    m = distinct_messages(feed, [topic])
    out = m.join(starts, "vgroup", "left").where(F.col("start").isNull() | (F.col("offset") >= F.col("start")))
    return out.select("vgroup", "offset", "table_name", "kind")


def default_seek_starts(feed: DataFrame, topic: str = DEFAULT_TOPIC, skip: int = 10) -> DataFrame:
    """Every vgroup of ``topic`` from its smallest offset plus ``skip``."""
    return feed.where(F.col("topic") == topic).groupBy("vgroup").agg((F.min("offset") + skip).alias("start"))


def filtered_data(feed: DataFrame, condition: Column, topics=(DEFAULT_TOPIC,)) -> DataFrame:
    """Data messages meeting ``condition`` (over the feed's columns and ``ts``), as a select-defined topic."""
    m = distinct_messages(feed, topics).where(F.col("kind") == "data")
    m = m.select("*", ns_to_timestamp(F.col("point.ts_ns")).alias("ts"))
    return m.where(F.coalesce(condition, F.lit(False)))


def meta_events(feed: DataFrame, topics=None) -> DataFrame:
    m = distinct_messages(feed, topics).where(F.col("kind") == "meta")
    return m.select(
        "topic", "vgroup", "offset", "table_name",
        F.col("meta.action").alias("action"), F.col("meta.table_type").alias("table_type"),
        F.col("meta.column_name").alias("column_name"), F.col("meta.column_type").alias("column_type"),
    )


def _order() -> Column:
    return F.struct("written_at", "vgroup", "offset")


def snapshot(feed: DataFrame, at, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each (table_name, ts_ns)'s latest message before ``at``, then every message from ``at`` on."""
    d = distinct_messages(feed, [topic]).where(F.col("kind") == "data")
    cols = [
        "table_name", F.col("point.ts_ns").alias("ts_ns"), "vgroup", "offset",
        F.col("point.current").alias("current"), F.col("point.voltage").alias("voltage"),
        F.col("point.phase").alias("phase"),
    ]
    before = d.where(F.col("written_at") < F.lit(at))
    last = before.groupBy("table_name", F.col("point.ts_ns").alias("ts_ns")).agg(
        F.max(F.struct(_order().alias("o"), F.col("point").alias("p"))).alias("_m")
    )
    snap = last.select(
        F.lit("snapshot").alias("part"), "table_name", "ts_ns",
        F.col("_m.o.vgroup").alias("vgroup"), F.col("_m.o.offset").alias("offset"),
        F.col("_m.p.current").alias("current"), F.col("_m.p.voltage").alias("voltage"), F.col("_m.p.phase").alias("phase"),
    )
    change = d.where(F.col("written_at") >= F.lit(at)).select(F.lit("change").alias("part"), *cols)
    return snap.unionByName(change)


REPLICA_COLUMNS = ["table_name", "ts_ns", "current", "voltage", "phase", "location", "groupid"]


def latest_rows(messages: DataFrame) -> DataFrame:
    """The last data message of each (table_name, ts_ns): its order ``o``, point ``p`` and tags ``t``."""
    data = messages.where(F.col("kind") == "data")
    return newest_rows(data.select("table_name", F.col("point.ts_ns").alias("ts_ns"), _order().alias("o"), F.col("point").alias("p"), F.col("tags").alias("t")))


def newest_rows(rows: DataFrame) -> DataFrame:
    """Of the rows of :func:`latest_rows`, possibly of several parts of a feed, the newest of each key."""
    last = rows.groupBy("table_name", "ts_ns").agg(F.max(F.struct("o", "p", "t")).alias("_m"))
    return last.select("table_name", "ts_ns", "_m.*")


def latest_drops(messages: DataFrame) -> DataFrame:
    """When each dropped table was last dropped."""
    drops = messages.where((F.col("kind") == "meta") & (F.col("meta.action") == "drop"))
    return drops.groupBy("table_name").agg(F.max(_order()).alias("dropped"))


def without_dropped(rows: DataFrame, drops: DataFrame) -> DataFrame:
    """The target's rows: those applied after the last drop of their table."""
    kept = rows.join(drops, "table_name", "left").where(F.col("dropped").isNull() | (F.col("o") > F.col("dropped")))
    return kept.select(
        "table_name", "ts_ns", "p.current", "p.voltage", "p.phase", "t.location", "t.groupid",
    )


def apply_changes(messages: DataFrame) -> DataFrame:
    """The target table after applying data and drop events in (written_at, vgroup, offset) order.

    Data upserts per (table_name, ts_ns) with the last applied message
    winning; a drop removes the table's rows applied before it. Both are
    aggregates keyed by table and time, so the whole feed is never sorted in
    one place, and applying the same messages twice gives the same target.
    """
    return without_dropped(latest_rows(messages), latest_drops(messages))
