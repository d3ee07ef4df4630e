"""Schemaless write jobs over the landed ``payloads`` table.

Payloads carry InfluxDB line protocol (protocol 1), OpenTSDB telnet (2) or
OpenTSDB JSON (3). Parsing is per row with no shuffle; only registering
series and skipping already-ingested payloads join against the job's own
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.functions.timeutil import MICROS_PER_DAY, floor_div
from metricfold.operators.series import register_new, tags_key
from metricfold.sinks.tables import append_partitions, replace_table, staged
from metricfold.sources import line_protocol, opentsdb, schemaless
from metricfold.tables import existing_table, job_dir, read_table


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payloads", spread=True)


def line_protocol_ingest(spark: SparkSession, root: str) -> DataFrame:
    return line_protocol.line_protocol_points(payloads(spark, root))


def opentsdb_telnet_ingest(spark: SparkSession, root: str) -> DataFrame:
    return opentsdb.telnet_points(payloads(spark, root))


def opentsdb_json_ingest(spark: SparkSession, root: str) -> DataFrame:
    return opentsdb.json_points(payloads(spark, root))


def ingest_validate(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines and payloads with a reason, written as the quarantine table."""
    return replace_table(schemaless.ingest_rejects(payloads(spark, root)), job_dir(spark, root, "schemaless", "rejects"))


def series_candidates(points: DataFrame) -> DataFrame:
    """One row per series seen in ``points`` (which carry received_at and ttl_days).

    The first writer is the smallest payload_id; its ttl_days (NULL as 0)
    becomes the series TTL. Aggregation is partial before the shuffle, so a
    hot series costs one row per task.
    """
    p = points.select(
        "db", "measurement", "tags", "payload_id", "received_at",
        F.coalesce(F.col("ttl_days"), F.lit(0)).alias("ttl_days"),
        schemaless.point_series_id(F.col("measurement"), F.col("tags")).alias("series_id"),
    )
    agg = p.groupBy("db", "series_id").agg(
        F.min(F.struct("payload_id", "ttl_days", "measurement", tags_key("tags").alias("tk"))).alias("_first"),
        F.max("received_at").alias("last_received_at"),
    )
    return agg.select(
        "db", F.col("_first.measurement").alias("measurement"), "series_id",
        F.map_from_entries("_first.tk").alias("tags"),
        F.col("_first.payload_id").alias("first_payload_id"),
        F.col("_first.ttl_days").cast("int").alias("ttl_days"),
        "last_received_at",
    )


def _registered(candidates: DataFrame, path: str) -> DataFrame:
    """Append series not yet registered and return the registry of all.

    What a series was first written with never changes; the latest time it was
    received is the later one of the registry and this input.
    """
    spark = candidates.sparkSession
    register_new(candidates, existing_table(spark, path, candidates.schema), ["db", "series_id"]).write.mode("append").parquet(path)
    registry = spark.read.schema(candidates.schema).parquet(path)
    seen = candidates.select("db", "series_id", F.col("last_received_at").alias("_seen"))
    latest = F.greatest("last_received_at", "_seen").alias("last_received_at")
    return registry.join(seen, ["db", "series_id"], "left").select(*[latest if c == "last_received_at" else F.col(c) for c in candidates.columns])


def series_register(spark: SparkSession, root: str) -> DataFrame:
    """Registry of series with the tags and TTL they were first written with.

    Only series not yet in the registry are appended; a rerun appends nothing.
    """
    points = schemaless.mixed_points(payloads(spark, root), ("received_at", "ttl_days"))
    return _registered(series_candidates(points), job_dir(spark, root, "schemaless", "series"))


def _not_in(todo: DataFrame, table: DataFrame | None, key: str) -> DataFrame:
    return todo if table is None else todo.join(table.select(key).distinct(), key, "left_anti")


def mixed_protocol_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The schemaless write job.

    Steps: quarantine rejected lines and payloads, append points partitioned by
    db, measurement and UTC day, register new series, and write a one-row
    report of total and affected points. Payloads are parsed once, into a staged
    table that the first two steps split. A payload is noted as finished after
    all steps, and later runs leave it out. Each table also skips the payloads
    that it already holds itself, so a run that stopped between two tables is
    completed by the next one, and a rerun appends nothing. The registry and the
    report are read from the written points (a column-pruned scan), so nothing
    large is cached. Returns the points of this run's input, read back.
    """
    base = job_dir(spark, root, "schemaless")
    pts_path, rej_path, reg_path, done_path = f"{base}/points", f"{base}/ingest_rejects", f"{base}/series", f"{base}/finished"
    carried = ("received_at", "ttl_days")
    src = payloads(spark, root)
    ids = src.select("payload_id")
    finished = existing_table(spark, done_path, ids.schema)
    day = F.date_from_unix_date(floor_div(floor_div(F.col("ts_ns"), 1000), MICROS_PER_DAY).cast("int"))
    with staged(schemaless.judged_lines(_not_in(src, finished, "payload_id"), carried), base) as lines:
        held = existing_table(spark, rej_path, schemaless.rejected_lines(lines).schema)
        schemaless.rejected_lines(_not_in(lines, held, "payload_id")).write.mode("append").parquet(rej_path)
        schema = schemaless.accepted_points(lines, carried).withColumn("day", day).schema
        todo = _not_in(lines, existing_table(spark, pts_path, schema), "payload_id")
        append_partitions(schemaless.accepted_points(todo, carried).withColumn("day", day), pts_path, ["db", "measurement", "day"])
    mine = spark.read.schema(schema).parquet(pts_path).join(src.select("payload_id"), "payload_id", "left_semi")
    _registered(series_candidates(mine), reg_path)
    report = mine.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("payload_id", "pos").alias("affected_rows"),
    )
    report.write.mode("overwrite").parquet(f"{base}/ingest_report")
    _not_in(ids.distinct(), finished, "payload_id").write.mode("append").parquet(done_path)
    return mine.select(*line_protocol.POINT_COLUMNS)
