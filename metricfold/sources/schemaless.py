"""Schemaless writes: every payload parsed by its own protocol into one long point table.

Protocol 1 is InfluxDB line protocol, 2 OpenTSDB telnet and 3 OpenTSDB JSON;
protocol 0 (or anything else) is rejected whole. Points share the long form of
line protocol: one row per (payload, line or item, field), with the value in
the column of its kind. OpenTSDB points have one double field ``_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.sources import line_protocol, opentsdb
from metricfold.sources.line_protocol import POINT_COLUMNS


def _tsdb_long(points: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return points.select(
        "payload_id", "pos", "db", "measurement", "tags", "ts_ns", *extra,
        F.lit("_value").alias("field"), F.lit("double").alias("kind"),
        F.col("value").alias("value_d"), F.lit(None).cast("bigint").alias("value_l"),
        F.lit(None).cast("string").alias("value_s"), F.lit(None).cast("boolean").alias("value_b"),
    )


def mixed_points(payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Union of the three protocol parsers in the long point form, plus ``extra`` payload columns."""
    return (
        line_protocol.line_protocol_points(payloads, extra)
        .unionByName(_tsdb_long(opentsdb.telnet_points(payloads, extra), extra))
        .unionByName(_tsdb_long(opentsdb.json_points(payloads, extra), extra))
        .select(*POINT_COLUMNS, *extra)
    )


def ingest_rejects(payloads: DataFrame) -> DataFrame:
    """Rejected lines (protocols 1 and 2) and payloads (protocols 3 and others), with a reason.

    ``pos`` is -1 for a whole payload; ``raw`` is the line or body unchanged.
    """
    other = payloads.where(~F.col("protocol").isin(1, 2, 3) | F.col("protocol").isNull()).select(
        "payload_id", F.lit(-1).alias("pos"), F.col("body").alias("raw"), F.lit("bad_protocol").alias("reason")
    )
    return (
        line_protocol.line_protocol_rejects(payloads)
        .unionByName(opentsdb.telnet_rejects(payloads))
        .unionByName(opentsdb.json_rejects(payloads))
        .unionByName(other)
    )


def judged_lines(payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every accepted or rejected line, item or payload, parsed once.

    A job that needs both sides stores this and splits it with
    :func:`accepted_points` and :func:`rejected_lines`, which give the rows of
    :func:`mixed_points` and :func:`ingest_rejects`. ``fields`` is an array of
    typed fields; ``raw`` is kept for rejected rows only.
    """
    number = F.array(F.struct(F.lit("_value").alias("field"), F.struct(
        F.lit("double").alias("kind"), F.col("value").alias("value_d"), F.lit(None).cast("bigint").alias("value_l"),
        F.lit(None).cast("string").alias("value_s"), F.lit(None).cast("boolean").alias("value_b"),
    ).alias("val")))

    def judged(rows: DataFrame, text: str, fields: Column) -> DataFrame:
        return rows.where(F.col("reason").isNull() | (F.col("reason") != "skip")).select(
            "payload_id", F.col("pos").cast("int").alias("pos"), "db", "measurement", "tags", "ts_ns", *extra,
            fields.alias("fields"), F.when(F.col("reason").isNotNull(), F.col(text)).alias("raw"), "reason",
        )

    lines = judged(line_protocol.parse_line_rows(line_protocol.body_lines(payloads.where(F.col("protocol") == 1))), "text", F.col("fields"))
    other = payloads.where(~F.col("protocol").isin(1, 2, 3) | F.col("protocol").isNull()).select(
        "payload_id", F.lit(-1).alias("pos"), "db", *extra, F.col("body").alias("raw"), F.lit("bad_protocol").alias("reason")
    )
    return (
        lines.unionByName(judged(opentsdb.telnet_rows(payloads), "text", number))
        .unionByName(judged(opentsdb.json_rows(payloads), "body", number))
        .unionByName(other, allowMissingColumns=True)
    )


def accepted_points(judged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The points among :func:`judged_lines`, one row per field."""
    rows = judged.where(F.col("reason").isNull()).select("payload_id", "pos", "db", "measurement", "tags", "ts_ns", *extra, F.inline("fields"))
    return rows.select("*", "val.*").select(*POINT_COLUMNS, *extra)


def rejected_lines(judged: DataFrame) -> DataFrame:
    """The rejects among :func:`judged_lines`."""
    return judged.where(F.col("reason").isNotNull()).select("payload_id", "pos", "raw", "reason")


def point_series_id(measurement: Column, tags: Column) -> Column:
    """``t_`` plus the MD5 of ``measurement,k=v,...`` with tags sorted by key."""
    pairs = F.transform(F.array_sort(F.map_entries(tags)), lambda e: F.concat(e["key"], F.lit("="), e["value"]))
    text = F.concat_ws(",", F.concat(F.array(measurement), pairs))
    return F.concat(F.lit("t_"), F.md5(text))
