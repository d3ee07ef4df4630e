"""Change-feed consumers as Structured Streaming queries.

The landed ``change_feed`` table is read as a file stream. Each consumer
group keeps its progress in its own checkpoint folder under the shared work
folder, so a stopped consumer resumes where its last committed micro-batch
ended, and a batch that was not committed is processed again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.functions.timeutil import floor_div
from metricfold.operators import feed as fd
from metricfold.sinks.tables import rebalanced
from metricfold.tables import existing_table, job_dir, read_table, stream_table


def feed_stream(spark: SparkSession, root: str, max_files: int | None = 1) -> DataFrame:
    return stream_table(spark, root, "change_feed", max_files)


def subscribe(spark: SparkSession, root: str, group: str, topics=(fd.DEFAULT_TOPIC,), start: str = "earliest", max_files: int | None = 1) -> DataFrame:
    """Run consumer ``group`` over everything available and return all it has delivered.

    ``start="latest"`` delivers only messages written after the subscription
    is first made; the start time is kept beside the group's checkpoint.

    A redelivered message is dropped by its key, so neither late nor disordered
    messages are lost. Each micro-batch replaces its own folder, so a batch that is
    processed again delivers nothing twice.
    """
    base = job_dir(spark, root, "topics", group)
    s = feed_stream(spark, root, max_files).where(F.col("topic").isin(*topics))
    if start == "latest":
        since = _subscription_time(spark, f"{base}/subscribed_at")
        s = s.where(F.col("written_at") > F.lit(since))
    elif start != "earliest":
        raise ValueError("start is 'earliest' or 'latest'")
    out = s.select("topic", "vgroup", "offset", "db", "kind", "table_name", "written_at")
    delivered, schema = f"{base}/delivered", out.schema.add("batch", "long")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        _log(_undelivered(batch, delivered, schema, batch_id, fd.MESSAGE_KEY), delivered, batch_id)

    q = (
        out.writeStream.foreachBatch(deliver)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(schema).parquet(delivered).drop("batch")


def _undelivered(batch: DataFrame, delivered: str, schema, batch_id: int, key: list[str]) -> DataFrame:
    """The messages of a micro-batch that no earlier one delivered.

    Offsets grow, so only delivered messages within the micro-batch's range of
    offsets are read: the files of others are skipped by their statistics.
    """
    new = batch.dropDuplicates(key)
    before = existing_table(batch.sparkSession, delivered, schema)
    if before is None:
        return new
    low, high = batch.agg(F.min("offset"), F.max("offset")).first()
    near = before.where((F.col("batch") < batch_id) & F.col("offset").between(low, high))
    return new.join(near.select(*key), key, "left_anti")


def _log(messages: DataFrame, delivered: str, batch_id: int) -> None:
    messages.repartitionByRange("offset").sortWithinPartitions("offset").write.mode("overwrite").parquet(f"{delivered}/batch={batch_id}")


def resume_groups(spark: SparkSession, root: str, sink: Callable[[DataFrame, int], None] | None = None, max_files: int | None = 1, name: str = "resumed") -> DataFrame:
    """Serve every consumer group from its last commit on, and return what has been delivered and committed.

    A group starts at the offset it had committed when these consumers first ran,
    and goes on from the checkpoint later. ``sink`` takes each micro-batch of
    ``group_id`` and messages with its number. Only after it returns is the
    micro-batch committed: if it fails, the next run delivers the same messages
    again, with the same number. Copies of a message are delivered once.
    """
    base = job_dir(spark, root, "topics", name)
    starts, delivered = f"{base}/starts", f"{base}/delivered"
    if existing_table(spark, f"{starts}/_SUCCESS", "value string") is None:
        fd.latest_commits(read_table(spark, root, "consumer_commits")).write.mode("overwrite").parquet(starts)
    groups = spark.read.parquet(starts)
    due = feed_stream(spark, root, max_files).join(groups, ["topic", "vgroup"]).where(F.col("offset") >= F.col("committed")).drop("committed")
    key = ["group_id", *fd.MESSAGE_KEY]
    schema = due.select(*key).schema.add("batch", "long")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        new = _undelivered(batch, delivered, schema, batch_id, key)
        if sink is not None:
            sink(new, batch_id)
        _log(new.select(*key), delivered, batch_id)

    q = due.writeStream.foreachBatch(deliver).option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.schema(schema).parquet(delivered).drop("batch")


def _subscription_time(spark: SparkSession, path: str) -> dt.datetime:
    """When the group subscribed; now, and kept for later runs, if it has not."""
    if existing_table(spark, path, "at timestamp") is None:
        now = dt.datetime.now(dt.timezone.utc)
        spark.createDataFrame([(now,)], "at timestamp").write.parquet(path)
    return spark.read.parquet(path).first()["at"]


_ORDER = "struct<written_at:timestamp,vgroup:int,offset:bigint>"
_ROWS = f"table_name string, ts_ns bigint, o {_ORDER}, p struct<ts_ns:bigint,current:double,voltage:int,phase:double>, t struct<location:string,groupid:int>, batch bigint, day bigint"
_DROPS = f"table_name string, dropped {_ORDER}, batch bigint"


def _rows_before(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame:
    """The replicated rows, each day as the last micro-batch (before ``batch_id``) left it."""
    rows = spark.read.schema(_ROWS).parquet(path)
    if batch_id is not None:
        rows = rows.where(F.col("batch") < batch_id)
    newest = rows.groupBy("day").agg(F.max("batch").alias("batch"))  # a row per day
    return rows.join(F.broadcast(newest), ["day", "batch"], "left_semi")


def replicate(spark: SparkSession, root: str, topic: str = fd.DEFAULT_TOPIC, exclude_origin: bool = True, max_files: int | None = 1) -> DataFrame:
    """Replicate a topic into a target table, merging each micro-batch into the days that it changes.

    The target is stored by day of its rows. A micro-batch reads the days it has
    data for, merges its messages in apply order and writes those days anew under
    its own number, so its cost follows what it changes and not the history, and a
    micro-batch that is processed again replaces its own attempt. Drops are kept
    apart and take effect when the target is read, so they rewrite nothing.
    """
    base = job_dir(spark, root, "replicate", topic if exclude_origin else f"{topic}_all")
    s = feed_stream(spark, root, max_files).where(F.col("topic") == topic)
    if exclude_origin:
        s = s.where(F.col("origin") != "replica")
    rows, drops = f"{base}/rows", f"{base}/drops"

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = fd.latest_rows(batch).withColumn("day", floor_div("ts_ns", 86_400 * 10**9))
        if existing_table(spark, rows, _ROWS) is not None:
            days = F.broadcast(new.select("day").distinct())
            held = _rows_before(spark, rows, batch_id).join(days, "day", "left_semi")
            new = fd.newest_rows(held.select(*new.drop("day").columns).unionByName(new.drop("day"))).withColumn("day", floor_div("ts_ns", 86_400 * 10**9))
        rebalanced(new, ["day"]).write.mode("overwrite").partitionBy("day").parquet(f"{rows}/batch={batch_id}")
        fd.latest_drops(batch).write.mode("overwrite").parquet(f"{drops}/batch={batch_id}")

    q = s.writeStream.foreachBatch(merge).option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()
    q.awaitTermination()
    dropped = spark.read.schema(_DROPS).parquet(drops).groupBy("table_name").agg(F.max("dropped").alias("dropped"))
    return fd.without_dropped(_rows_before(spark, rows), dropped).select(*fd.REPLICA_COLUMNS)
