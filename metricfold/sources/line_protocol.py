"""InfluxDB line protocol payloads to typed point fields.

A line is ``measurement[,k=v...] f=v[,f=v...] [time]``. Separators may be
escaped with a backslash and string values may hold spaces, so the line is
validated by one regular expression and its parts are pulled out with
``regexp_extract_all``; every step is a built-in expression evaluated inside
whole-stage code generation. A payload becomes one row per line with
``posexplode`` and then one row per field, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.functions.timeutil import timestamp_to_ns
from metricfold.functions.values import NUMBER, kv, last_wins_entries, parse_number

# Building blocks of the line grammar (Java regular expressions).
_ESC = r"\\."
_NAME = rf"(?:[^ ,\\]|{_ESC})++"  # measurement: no unescaped space or comma
_KEY = rf"(?:[^ ,=\\]|{_ESC})++"  # tag key, tag value, field key
_FVAL = r'(?:"(?:[^"\\]|\\.)*+"|[^ ,"\\]++)'  # quoted string or bare token
_TAGS = rf"(?:,{_KEY}={_KEY})*+"
_FIELDS = rf"{_KEY}={_FVAL}(?:,{_KEY}={_FVAL})*+"
LINE = rf"^({_NAME})({_TAGS}) ({_FIELDS})(?: (-?\d+))?$"
TAG_PAIR = rf",({_KEY})=({_KEY})"
FIELD_PAIR = rf"({_KEY})=({_FVAL})"

# Spellings of booleans that line protocol accepts.
TRUE_WORDS = ["t", "T", "true", "TRUE"]
FALSE_WORDS = ["f", "F", "false", "FALSE"]

# Nanoseconds per unit of each accepted precision; anything else means ns.
PRECISION_NS = {"h": 3_600_000_000_000, "m": 60_000_000_000, "s": 1_000_000_000,
                "ms": 1_000_000, "u": 1_000, "μ": 1_000, "ns": 1}

POINT_COLUMNS = ["payload_id", "pos", "db", "measurement", "tags", "ts_ns", "field", "kind",
                 "value_d", "value_l", "value_s", "value_b"]


def unescape(c: Column) -> Column:
    """Remove backslash escapes of comma, space, equals and backslash."""
    return F.regexp_replace(c, r"\\([ ,=\\])", "$1")


def precision_factor(precision: Column) -> Column:
    expr = F.lit(1).cast("bigint")
    for name, factor in PRECISION_NS.items():
        expr = F.when(precision == name, F.lit(factor).cast("bigint")).otherwise(expr)
    return expr


def body_lines(payloads: DataFrame) -> DataFrame:
    """One row per body line with its 0-based ``pos``; a trailing CR is dropped."""
    return payloads.select(
        *[c for c in payloads.columns if c != "body"],
        F.posexplode(F.split(F.col("body"), "\n", -1)).alias("pos", "text"),
    ).select("*", F.regexp_replace("text", "\r$", "").alias("raw"))


def _typed_value(v: Column) -> Column:
    """Kind and typed value of one field value token; kind NULL when unparsable."""
    is_long = v.rlike(r"^[+-]?\d+i$")
    is_unsigned = v.rlike(r"^\d+u$")
    digits = F.regexp_extract(v, r"^([+-]?\d+)[iu]$", 1)
    as_long = digits.try_cast("bigint")
    as_unsigned = digits.try_cast("decimal(20,0)")
    unsigned_ok = as_unsigned.isNotNull() & (as_unsigned <= F.lit("18446744073709551615").cast("decimal(20,0)"))
    is_string = v.startswith('"')
    is_bool = v.isin(*TRUE_WORDS, *FALSE_WORDS)
    is_number = v.rlike(NUMBER)
    kind = (
        F.when(is_long & as_long.isNotNull(), F.lit("long"))
        .when(is_unsigned & unsigned_ok, F.lit("unsigned"))
        .when(is_string, F.lit("string"))
        .when(is_bool, F.lit("bool"))
        .when(is_number & ~is_long & ~is_unsigned, F.lit("double"))
    )
    inner = F.substring(v, 2, F.greatest(F.length(v) - 2, F.lit(0)))
    return F.named_struct(
        F.lit("kind"), kind,
        F.lit("value_d"), F.when(kind == "double", parse_number(v)),
        F.lit("value_l"), F.when(kind == "long", as_long),
        F.lit("value_s"), F.when(kind == "unsigned", as_unsigned.cast("string")).when(
            kind == "string", F.regexp_replace(inner, r'\\(["\\])', "$1")
        ),
        F.lit("value_b"), F.when(kind == "bool", v.isin(*TRUE_WORDS)),
    )


def parse_line_rows(lines: DataFrame) -> DataFrame:
    """Judge each line of :func:`body_lines`; adds the parsed parts and ``reason``.

    ``reason`` is NULL for a good line, ``skip`` for blank and comment lines,
    else ``bad_line`` (grammar), ``bad_value`` (a field value) or ``bad_time``.
    """
    raw = F.col("raw")
    fields_txt = F.regexp_extract(raw, LINE, 3)
    time_txt = F.regexp_extract(raw, LINE, 4)
    df = lines.select(
        "*",
        raw.rlike(LINE).alias("_fits"),
        unescape(F.regexp_extract(raw, LINE, 1)).alias("measurement"),
        F.arrays_zip(
            F.regexp_extract_all(F.regexp_extract(raw, LINE, 2), F.lit(TAG_PAIR), 1).alias("k"),
            F.regexp_extract_all(F.regexp_extract(raw, LINE, 2), F.lit(TAG_PAIR), 2).alias("v"),
        ).alias("_tags"),
        F.arrays_zip(
            F.regexp_extract_all(fields_txt, F.lit(FIELD_PAIR), 1).alias("k"),
            F.regexp_extract_all(fields_txt, F.lit(FIELD_PAIR), 2).alias("v"),
        ).alias("_fields"),
        F.when(time_txt != "", time_txt).alias("_time"),
    )
    tags = F.transform(F.col("_tags"), lambda e: kv(unescape(e["k"]), unescape(e["v"])))
    readable = F.forall("_fields", lambda e: _typed_value(e["v"])["kind"].isNotNull())
    fields = F.transform(
        last_wins_entries(F.transform(F.col("_fields"), lambda e: kv(unescape(e["k"]), e["v"]))),
        lambda e: F.named_struct(F.lit("field"), e["k"], F.lit("val"), _typed_value(e["v"])),
    )
    factor = precision_factor(F.col("precision"))
    time_ns = F.try_multiply(F.col("_time").try_cast("bigint"), factor)
    df = df.select(
        *lines.columns, "_fits", "measurement",
        F.map_from_entries(last_wins_entries(tags)).alias("tags"),
        fields.alias("fields"), readable.alias("_readable"),
        F.when(F.col("_time").isNull(), timestamp_to_ns("received_at")).otherwise(time_ns).alias("ts_ns"),
        F.col("_time").isNotNull().alias("_has_time"),
    )
    blank = F.trim(raw) == ""
    comment = F.ltrim(raw).startswith("#")
    reason = (
        F.when(blank | comment, F.lit("skip"))
        .when(~F.col("_fits"), F.lit("bad_line"))
        .when(~F.col("_readable"), F.lit("bad_value"))
        .when(F.col("ts_ns").isNull(), F.lit("bad_time"))
    )
    return df.select("*", reason.alias("reason")).drop("_fits", "_has_time", "_readable")


def line_protocol_points(payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (payload, line, field) of protocol-1 payloads, typed.

    Longs (``12i``), unsigned (``12u``, kept as decimal text in ``value_s``),
    booleans, quoted strings and doubles (nan and inf included). Times follow
    the payload's precision; a line without a time takes ``received_at``. A
    line with any unparsable part gives no rows. ``extra`` payload columns
    are carried along after the point columns.
    """
    lines = parse_line_rows(body_lines(payloads.where(F.col("protocol") == 1)))
    good = lines.where(F.col("reason").isNull())
    return good.select(
        "payload_id", F.col("pos").cast("int").alias("pos"), "db", "measurement", "tags", "ts_ns",
        *extra, F.inline("fields"),
    ).select(
        "payload_id", "pos", "db", "measurement", "tags", "ts_ns", *extra, "field",
        F.col("val.kind").alias("kind"), F.col("val.value_d").alias("value_d"),
        F.col("val.value_l").alias("value_l"), F.col("val.value_s").alias("value_s"),
        F.col("val.value_b").alias("value_b"),
    )


def line_protocol_rejects(payloads: DataFrame) -> DataFrame:
    lines = parse_line_rows(body_lines(payloads.where(F.col("protocol") == 1)))
    return lines.where(F.col("reason").isNotNull() & (F.col("reason") != "skip")).select(
        "payload_id", F.col("pos").cast("int").alias("pos"), F.col("text").alias("raw"), "reason"
    )
