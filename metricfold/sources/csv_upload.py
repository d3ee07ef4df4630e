"""Headerless CSV uploads: lines tokenized by standard CSV quoting, typed by position.

Each line is split JVM-side by one regular expression (quoted fields may hold
commas and doubled quotes). Whole-upload checks (every line valid and as wide
as the first) are window aggregates partitioned by upload, so an upload is
judged with one shuffle and lines never pass through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.functions.timeutil import datetime_text_to_ns, ns_to_timestamp

_FIELD = r'"(?:[^"]|"")*+"|[^,"]*+'
LINE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
TOKEN = rf",({_FIELD})"
N3_MAX_BYTES = 30
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def fields(text: Column) -> Column:
    """Array of field values: NULL for an unquoted empty field, quotes removed and ``""`` undone."""
    toks = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(TOKEN), 1)
    return F.transform(
        toks,
        lambda t: F.when(t == "", F.lit(None).cast("string"))
        .when(t.startswith('"'), F.regexp_replace(F.substring(t, 2, F.length(t) - 2), '""', '"'))
        .otherwise(t),
    )


def parse_time(t: Column) -> Column:
    """Nanoseconds of ``YYYY-MM-DD HH:MM:SS[.fff]`` text (UTC) or of ms epoch digits."""
    return F.when(t.rlike(r"^\d+$"), F.try_multiply(t.try_cast("bigint"), F.lit(1_000_000))).otherwise(datetime_text_to_ns(t, "UTC"))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Each line with its fields typed and judged one by one.

    Adds ``width``, ``ts``, ``n1``, ``n2``, ``n3`` (NULL where the value
    fails) and ``bad`` (the first failing check of the line, or NULL).
    """
    text = F.col("text")
    df = lines.select("*", text.rlike(LINE).alias("_fits"), fields(text).alias("_f"))
    f = F.col("_f")

    def at(i: int) -> Column:
        return F.try_element_at(f, F.lit(i))

    ts_ns = parse_time(at(1))
    n1 = at(2).try_cast("bigint")
    n1_ok = at(2).rlike(r"^[+-]?\d+$") & n1.between(INT_MIN, INT_MAX)
    n2_txt = F.lower(at(3))
    n2 = F.when(n2_txt.rlike(r"^[+-]?(inf|infinity)$"), F.when(n2_txt.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))).when(
        n2_txt.rlike(r"^[+-]?nan$"), F.lit(float("nan"))
    ).otherwise(at(3).try_cast("double"))
    n3 = F.encode(at(4), "UTF-8")
    n3_ok = F.length(n3) <= N3_MAX_BYTES
    width = F.when(F.col("_fits"), F.size(f)).otherwise(F.lit(0))
    bad = (
        F.when(~F.col("_fits"), F.lit("bad_quoting"))
        .when(F.size(f) < 4, F.lit("too_few_columns"))
        .when(at(1).isNotNull() & ts_ns.isNull(), F.lit("bad_ts"))
        .when(at(2).isNotNull() & ~n1_ok, F.lit("bad_n1"))
        .when(at(3).isNotNull() & n2.isNull(), F.lit("bad_n2"))
        .when(at(4).isNotNull() & ~n3_ok, F.lit("n3_too_long"))
    )
    return df.select(
        *lines.columns,
        width.alias("width"),
        ns_to_timestamp(ts_ns).alias("ts"),
        F.when(n1_ok, n1.cast("int")).alias("n1"),
        n2.alias("n2"),
        F.when(n3_ok, n3).alias("n3"),
        bad.alias("bad"),
    )


def upload_verdicts(typed: DataFrame) -> DataFrame:
    """One row per upload: why the whole upload is rejected (``reason``), or NULL.

    The first bad line's problem wins; otherwise lines of unequal width
    reject the upload (some width differs from the first line's exactly
    when the smallest and largest widths differ). All parts are aggregates
    that combine map-side, so a huge upload costs one partial row per task.
    """
    v = typed.groupBy("upload_id").agg(
        F.min_by("bad", F.when(F.col("bad").isNotNull(), F.col("line_no"))).alias("_b0"),
        F.min("width").alias("_wmin"), F.max("width").alias("_wmax"),
    )
    reason = F.when(F.col("_b0").isNotNull(), F.col("_b0")).when(F.col("_wmin") != F.col("_wmax"), F.lit("unequal_width"))
    return v.select("upload_id", reason.alias("reason"))


def judged_uploads(lines: DataFrame) -> DataFrame:
    """Typed lines with ``reason``: why their whole upload is rejected, or NULL."""
    t = typed_lines(lines)
    return t.join(upload_verdicts(t), "upload_id").select(*t.columns, "reason")


def csv_rows(lines: DataFrame) -> DataFrame:
    """One typed row per line of accepted uploads."""
    return judged_uploads(lines).where(F.col("reason").isNull()).select(
        "upload_id", "line_no", "target", "ts", "n1", "n2", "n3"
    )


def csv_rejects(lines: DataFrame) -> DataFrame:
    """One row per rejected upload with its target, line count and reason."""
    j = judged_uploads(lines).where(F.col("reason").isNotNull())
    return j.groupBy("upload_id").agg(
        F.first("target").alias("target"), F.count(F.lit(1)).alias("lines"), F.first("reason").alias("reason")
    )


def coerced(lines: DataFrame) -> DataFrame:
    """One row per line with each value checked on its own; ``ok`` when all four pass."""
    t = typed_lines(lines)
    return t.select(
        "upload_id", "line_no", F.col("bad").isNull().alias("ok"), "ts", "n1", "n2", "n3"
    )
