"""Time axis jobs: normalizing record times and rendering point times, and value rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.functions.timeutil import datetime_text_to_ns, rfc3339
from metricfold.functions.values import hex_lower
from metricfold.sources import csv_upload, json_rule, line_protocol, schemaless
from metricfold.tables import read_table


def _time_value(raw, tz: str):
    return F.when(raw.rlike(r"^\d+$"), F.try_multiply(raw.try_cast("bigint"), F.lit(1_000_000))).otherwise(datetime_text_to_ns(raw, tz))


def time_normalize(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Record times of flat JSON records (key ts) and CSV lines (first field) on one ns axis."""
    docs = read_table(spark, root, "json_docs", spread=True)
    p = json_rule.flat_payloads(docs).where(F.col("_recs").isNotNull())
    j = p.select("payload_id", F.posexplode("_recs").alias("pos", "rec")).select(
        F.lit("json_docs").alias("source"), F.col("payload_id").alias("id"), F.col("pos").cast("int").alias("pos"),
        F.regexp_replace(
            F.try_variant_get(F.try_element_at(F.col("rec"), F.lit(json_rule.TIME_KEY)), "$", "string"), "\u0000", ""
        ).alias("raw"),
    )
    c = read_table(spark, root, "csv_lines", spread=True).select(
        F.lit("csv_lines").alias("source"), F.col("upload_id").alias("id"), F.col("line_no").cast("int").alias("pos"),
        F.try_element_at(csv_upload.fields(F.col("text")), F.lit(1)).alias("raw"),
    )
    both = j.unionByName(c)
    ns = _time_value(F.col("raw"), tz)
    return both.select("source", "id", "pos", "raw", ns.isNotNull().alias("ok"), ns.alias("ts_ns"))


def time_render(spark: SparkSession, root: str, tz: str = "UTC", precision: str = "ms") -> DataFrame:
    """RFC 3339 text of each schemaless point time in ``tz`` with 3, 6 or 9 fraction digits."""
    pts = schemaless.mixed_points(read_table(spark, root, "payloads", spread=True))
    d = pts.select("payload_id", "pos", "ts_ns").distinct()
    return d.select("payload_id", "pos", "ts_ns", rfc3339(F.col("ts_ns"), tz, precision).alias("rendered"))


def typed_render(spark: SparkSession, root: str) -> DataFrame:
    """Unsigned line-protocol values as decimal text and CSV n3 bytes as lower-case hex."""
    u = line_protocol.line_protocol_points(read_table(spark, root, "payloads", spread=True)).where(F.col("kind") == "unsigned")
    u = u.select(
        F.lit("unsigned").alias("source"), F.col("payload_id").alias("id"), F.col("pos").cast("bigint").alias("pos"),
        F.col("value_s").alias("text"),
    )
    rows = csv_upload.csv_rows(read_table(spark, root, "csv_lines", spread=True))
    b = rows.where(F.col("n3").isNotNull()).select(
        F.lit("binary").alias("source"), F.col("upload_id").alias("id"), F.col("line_no").cast("bigint").alias("pos"),
        hex_lower(F.col("n3")).alias("text"),
    )
    return u.unionByName(b)
