"""Queries over schemaless point tables: upserts, schemas, wide tables, TTL, catalog and lookups.

All of them start from the points of the schemaless write job over
``payloads`` and the series registry derived from the same points.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.operators import points as pt
from metricfold.plans.schemaless_jobs import series_candidates
from metricfold.sources import schemaless
from metricfold.tables import read_table


def _points(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return schemaless.mixed_points(read_table(spark, root, "payloads", spread=True), extra)


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return series_candidates(_points(spark, root, ("received_at", "ttl_days")))


def points_upsert(spark: SparkSession, root: str) -> DataFrame:
    return pt.upsert(_points(spark, root)).drop("measurement")


def schema_infer(spark: SparkSession, root: str) -> DataFrame:
    return pt.infer_schema(_points(spark, root))


def measurement_schemas(points: DataFrame) -> dict[str, tuple[list, list[str]]]:
    """For each measurement, (field, kind) pairs and tag keys, in order of first appearance.

    One job over the points. What reaches the driver has a row per column, not
    per point.
    """
    order = F.struct("payload_id", "pos")
    columns = F.concat(
        F.array(F.struct(F.lit(False).alias("is_tag"), F.col("field").alias("name"))),
        F.transform(F.map_keys("tags"), lambda k: F.struct(F.lit(True).alias("is_tag"), k.alias("name"))),
    )
    listed = points.select("measurement", "kind", "payload_id", "pos", F.explode(columns).alias("c"))
    found = listed.groupBy("measurement", "c.is_tag", "c.name").agg(F.min_by("kind", order).alias("kind"), F.min(order).alias("o"))
    schemas: dict[str, tuple[list, list[str]]] = {}
    for r in found.orderBy("measurement", "o", "name").collect():
        fields, tags = schemas.setdefault(r["measurement"], ([], []))
        if r["is_tag"]:
            tags.append(r["name"])
        else:
            fields.append((r["name"], r["kind"]))
    return schemas


def measurement_table(spark: SparkSession, root: str, measurement: str = "cpu") -> DataFrame:
    pts = _points(spark, root).where(F.col("measurement") == measurement)
    fields, tags = measurement_schemas(pts).get(measurement, ([], []))
    return pt.wide_table(pts, fields, tags)


def supertable_scan(spark: SparkSession, root: str, measurement: str = "meters") -> DataFrame:
    up = pt.upsert(_points(spark, root).where(F.col("measurement") == measurement), ("measurement", "tags"))
    return up.select(
        "db", F.col("series_id").alias("tbname"), "tags", "ts_ns", "field", *pt.VALUE_COLUMNS
    )


def ttl_expire(spark: SparkSession, root: str, as_of: str = "2026-03-16T00:00:00+00:00") -> DataFrame:
    """Upserted points of series whose TTL has not run out at ``as_of`` (0 days never expires)."""
    at = dt.datetime.fromisoformat(as_of)
    reg = _registry(spark, root)
    expired = reg.where(
        (F.col("ttl_days") > 0)
        & (F.timestamp_add("DAY", F.col("ttl_days"), F.col("last_received_at")) < F.lit(at))
    ).select("db", "series_id")
    up = pt.upsert(_points(spark, root))
    return up.join(expired, ["db", "series_id"], "left_anti").select("db", "series_id", "ts_ns", "field")


def table_catalog(spark: SparkSession, root: str) -> DataFrame:
    reg = _registry(spark, root).groupBy("db", "measurement").agg(
        F.count(F.lit(1)).alias("child_tables"),
        F.array_sort(F.collect_set("ttl_days")).alias("ttl_days"),
    )
    cols = pt.infer_schema(_points(spark, root)).groupBy("db", "measurement").agg(
        F.sum((~F.col("is_tag")).cast("long")).alias("field_columns"),
        F.sum(F.col("is_tag").cast("long")).alias("tag_columns"),
    )
    return reg.join(cols, ["db", "measurement"], "left").select(
        "db", "measurement", "child_tables", "ttl_days",
        F.coalesce("field_columns", F.lit(0)).cast("bigint").alias("field_columns"),
        F.coalesce("tag_columns", F.lit(0)).cast("bigint").alias("tag_columns"),
    )


def time_range(spark: SparkSession, root: str, start_ms: int = 1772668800000, end_ms: int = 1772755200000) -> DataFrame:
    """Upserted points with start_ms*1e6 <= ts_ns <= end_ms*1e6 + 999999."""
    lo, hi = start_ms * 1_000_000, end_ms * 1_000_000 + 999_999
    pts = _points(spark, root).where(F.col("ts_ns").between(lo, hi))
    return pt.upsert(pts).select("db", "series_id", "ts_ns", "field")


def last_value(spark: SparkSession, root: str) -> DataFrame:
    up = pt.upsert(_points(spark, root)).where(pt.has_value())
    g = up.groupBy("db", "series_id", "field").agg(
        F.max(F.struct("ts_ns", *pt.VALUE_COLUMNS)).alias("_l")
    )
    return g.select("db", "series_id", "field", F.col("_l.ts_ns").alias("ts_ns"), *[F.col(f"_l.{c}").alias(c) for c in pt.VALUE_COLUMNS])


def row_count(spark: SparkSession, root: str) -> DataFrame:
    rows = pt.upsert(_points(spark, root)).select("db", "measurement", "series_id", "ts_ns").distinct()
    return rows.groupBy("db", "measurement").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("series_id").alias("series")
    )


def distinct_values(spark: SparkSession, root: str, measurement: str = "meters", tag: str = "location") -> DataFrame:
    reg = _registry(spark, root).where(F.col("measurement") == measurement)
    v = reg.select("db", "series_id", F.try_element_at(F.col("tags"), F.lit(tag)).alias("value")).where(
        F.col("value").isNotNull()
    )
    return v.groupBy("value").agg(F.count(F.lit(1)).alias("series"))


def series_shard(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    reg = _registry(spark, root)
    h = F.conv(F.substring(F.md5(F.col("series_id")), 1, 8), 16, 10).cast("bigint")
    return reg.select("db", "series_id", F.pmod(h, F.lit(n)).cast("int").alias("shard"))


def series_filter(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the meters table with tag groupid = '3' and current > 10, ordered by time; none where it lacks one of these."""
    t = measurement_table(spark, root, "meters")
    lacking = {c: F.lit(None).cast(kind) for c, kind in (("groupid", "string"), ("current", "double"), ("location", "string")) if c not in t.columns}
    cond = (F.col("groupid") == F.lit("3")) & (F.col("current") > 10)
    return t.withColumns(lacking).where(F.coalesce(cond, F.lit(False))).select("db", "series_id", "ts_ns", "location", "current").orderBy("ts_ns")
