"""Telnet lines held per source and flushed by number or age into the source's own database.

A line is stored as soon as it is read and belongs to the batch that its source
had open at its arrival. A batch is flushed when it is full, or at the next tick
after its first line. Points can be read from their database once their batch is
flushed, also if nothing more arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metricfold.functions.timeutil import window_end
from metricfold.sources import opentsdb
from metricfold.tables import job_dir, spread_rows, stream_table

#: The database of each source; OTHER takes the rest.
DATABASES = {"sdk": "collectd_tsdb", "http-write": "icinga2_tsdb", "ws-schemaless": "tcollector_tsdb"}
OTHER = "opentsdb_telnet"
_PLACE = ["source", "tick"]
_LINES = "source string, tick timestamp, received_at timestamp, payload_id bigint, pos int, measurement string, tags map<string,string>, ts_ns bigint, value double, batch bigint, db string"
_FLUSHES = "source string, tick timestamp, part int, closed_by string, flushed_at timestamp, lines bigint, points bigint, batch bigint"


def _parts(lines: DataFrame, size: int) -> DataFrame:
    """``part`` numbers the batches of a source between two ticks; lines count in order of arrival."""
    place = F.row_number().over(Window.partitionBy(*_PLACE).orderBy("received_at", "payload_id", "pos"))
    return lines.withColumn("part", F.floor((place - 1) / size).cast("int"))


def flushes(lines: DataFrame, size: int) -> DataFrame:
    """One row per batch: why and when it was closed, its lines, and the points among them."""
    found = _parts(lines, size).groupBy(*_PLACE, "part").agg(F.count("*").alias("lines"), F.count("ts_ns").alias("points"), F.max("received_at").alias("last"))
    full = F.col("lines") == size
    return found.select(
        *_PLACE, "part", F.when(full, "size").otherwise("interval").alias("closed_by"), F.when(full, F.col("last")).otherwise(F.col("tick")).alias("flushed_at"), "lines", "points"
    )


class SourceFlush:
    """The stream over one landed folder and what it has flushed."""

    def __init__(self, spark: SparkSession, root: str, size: int = 20, interval: int = 3600, dbs: dict[str, str] | None = None, max_files: int | None = 1):
        self.spark, self.root, self.size, self.interval, self.max_files = spark, root, size, interval, max_files
        self.dbs = DATABASES if dbs is None else dbs
        self.base = job_dir(spark, root, "stream", f"source_flush_{size}_{interval}")

    def run(self, every: str | None = None) -> StreamingQuery:
        """Read everything available and stop, or go on with a micro-batch ``every`` so often; returns the query."""

        def write(batch: DataFrame, batch_id: int) -> None:
            rows = opentsdb.telnet_rows(spread_rows(batch)).where(F.trim("raw") != "version")
            good = F.col("reason").isNull()
            point = [F.when(good, F.col(c)).alias(c) for c in ("measurement", "tags", "ts_ns", "value")]
            lines = rows.select("source", window_end("received_at", self.interval).alias("tick"), "received_at", "payload_id", "pos", *point, self._db())
            lines.write.mode("overwrite").partitionBy("db").parquet(f"{self.base}/lines/batch={batch_id}")
            held = self._lines().where(F.col("batch") <= batch_id)
            touched = held.where(F.col("batch") == batch_id).select(*_PLACE).distinct()
            flushes(held.join(touched, _PLACE, "left_semi"), self.size).write.mode("overwrite").parquet(f"{self.base}/flushes/batch={batch_id}")

        stream = stream_table(self.spark, self.root, "payloads", self.max_files).writeStream.foreachBatch(write).option("checkpointLocation", f"{self.base}/checkpoint")
        return (stream.trigger(availableNow=True) if every is None else stream.trigger(processingTime=every)).start()

    def _db(self) -> Column:
        db = F.lit(OTHER)
        for source, name in self.dbs.items():
            db = F.when(F.col("source") == source, name).otherwise(db)
        return db.alias("db")

    def _lines(self) -> DataFrame:
        return self.spark.read.schema(_LINES).parquet(f"{self.base}/lines")

    def flushed(self, now: dt.datetime | None = None) -> DataFrame:
        """The batches flushed by ``now``, or all; ``batch`` counts from 0 for each source."""
        found = self.spark.read.schema(_FLUSHES).parquet(f"{self.base}/flushes")
        newest = found.groupBy(*_PLACE).agg(F.max("batch").alias("batch"), F.max("part").alias("last"))
        # A row per source and tick says how many batches came before.
        before = newest.withColumn("before", F.coalesce(F.sum(F.col("last") + 1).over(Window.partitionBy("source").orderBy("tick").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        rows = found.join(before.drop("last"), [*_PLACE, "batch"]).withColumn("batch", F.col("before") + F.col("part")).withColumn("db", self._db())
        return rows if now is None else rows.where(F.col("flushed_at") <= F.lit(now))

    def points(self, db: str, now: dt.datetime | None = None) -> DataFrame:
        """What can be read from a source's database by ``now``."""
        placed = _parts(self._lines().where(F.col("db") == db), self.size).where("ts_ns is not null")
        seen = self.flushed(now).select(*_PLACE, "part")
        return placed.join(seen, [*_PLACE, "part"], "left_semi").select("source", "payload_id", "pos", "measurement", "tags", "ts_ns", "value")


def source_batch_flush(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over everything available and return every batch with its source's database."""
    job = SourceFlush(spark, root, max_files=None)
    job.run().awaitTermination()
    return job.flushed().select("source", "batch", "db", "closed_by", "flushed_at", "lines", "points")
