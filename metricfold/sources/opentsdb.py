"""OpenTSDB telnet and JSON put payloads to points with one double ``_value``.

Telnet bodies are split into lines and words; JSON bodies are read with
``from_json`` against a fixed schema, so tag values that are JSON numbers keep
the digits exactly as written. Both stay JVM-side with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from metricfold.functions.values import NUMBER, REST, items_from, kv, last_wins_entries, parse_number
from metricfold.sources.line_protocol import body_lines

PUT_ITEM = StructType([
    StructField("metric", StringType()),
    StructField("timestamp", StringType()),
    StructField("value", StringType()),
    StructField("tags", MapType(StringType(), StringType())),
])

TSDB_COLUMNS = ["payload_id", "pos", "db", "measurement", "tags", "ts_ns", "value"]


def epoch_digits_to_ns(t: Column) -> Column:
    """10 digits are seconds and 13 are milliseconds; anything else, or a time beyond 64-bit nanoseconds, is NULL."""
    return (
        F.when(t.rlike(r"^\d{10}$"), F.try_multiply(t.try_cast("bigint"), F.lit(1_000_000_000)))
        .when(t.rlike(r"^\d{13}$"), F.try_multiply(t.try_cast("bigint"), F.lit(1_000_000)))
    )


def metric_to_measurement(m: Column) -> Column:
    return F.regexp_replace(m, r"\.", "_")


def telnet_rows(payloads: DataFrame) -> DataFrame:
    lines = body_lines(payloads.where(F.col("protocol") == 2))
    words = F.split(F.col("raw"), " ", -1)
    df = lines.select(
        "*",
        words.alias("_w"),
        ((F.trim("raw") == "") | (F.trim("raw") == "version")).alias("_skip"),
    )
    w = F.col("_w")
    ts = epoch_digits_to_ns(F.try_element_at(w, F.lit(3)))
    value_txt = F.try_element_at(w, F.lit(4))
    tags_ok = F.forall(items_from(w, 5), lambda t: t.rlike(r"^[^=]+=.+$"))
    tag_entries = F.transform(
        items_from(w, 5), lambda t: kv(F.substring_index(t, "=", 1), F.substring(t, F.instr(t, "=") + 1, REST))
    )
    reason = (
        F.when(F.col("_skip"), F.lit("skip"))
        .when((F.size(w) < 4) | (F.try_element_at(w, F.lit(1)) != "put") | (F.try_element_at(w, F.lit(2)) == ""),
              F.lit("bad_line"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(~value_txt.rlike(NUMBER), F.lit("bad_value"))
        .when(~tags_ok, F.lit("bad_line"))
    )
    return df.select(
        *lines.columns,
        metric_to_measurement(F.try_element_at(w, F.lit(2))).alias("measurement"),
        F.map_from_entries(last_wins_entries(tag_entries)).alias("tags"),
        ts.alias("ts_ns"),
        parse_number(value_txt).alias("value"),
        reason.alias("reason"),
    )


def telnet_points(payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One point per accepted ``put metric timestamp value k=v...`` line of protocol-2 payloads."""
    rows = telnet_rows(payloads).where(F.col("reason").isNull())
    return rows.select(
        "payload_id", F.col("pos").cast("int").alias("pos"), "db", "measurement", "tags", "ts_ns", "value", *extra
    )


def telnet_rejects(payloads: DataFrame) -> DataFrame:
    rows = telnet_rows(payloads).where(F.col("reason").isNotNull() & (F.col("reason") != "skip"))
    return rows.select("payload_id", F.col("pos").cast("int").alias("pos"), F.col("text").alias("raw"), "reason")


def _json_items(payloads: DataFrame) -> DataFrame:
    """Each protocol-3 payload with its parsed items and a payload-level reason."""
    p = payloads.where(F.col("protocol") == 3)
    body = F.ltrim(F.col("body"))
    items = F.when(body.startswith("["), F.from_json(F.col("body"), ArrayType(PUT_ITEM))).when(
        body.startswith("{"), F.array(F.from_json(F.col("body"), PUT_ITEM))
    )
    df = p.select("*", items.alias("_items"))
    it = F.col("_items")
    valid_json = it.isNotNull() & F.forall(it, lambda x: x.isNotNull()) & F.col("body").rlike(r"[\]}]\s*$")
    complete = F.forall(
        it, lambda x: x["metric"].isNotNull() & x["timestamp"].isNotNull() & x["value"].isNotNull()
    )
    reason = F.when(~valid_json, F.lit("bad_json")).when(~complete, F.lit("bad_json"))
    return df.select("*", reason.alias("reason"))


def json_points(payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One point per accepted item of protocol-3 payloads (an object or an array of them).

    An item whose timestamp is not 10 or 13 digits, or whose value is not a
    number, is dropped; an unreadable payload, or one with an item lacking
    metric, timestamp or value, gives no rows.
    """
    df = _json_items(payloads).where(F.col("reason").isNull())
    df = df.select("payload_id", "db", *extra, F.posexplode("_items").alias("pos", "it"))
    ts = epoch_digits_to_ns(F.col("it.timestamp"))
    value = F.when(F.col("it.value").rlike(NUMBER), parse_number(F.col("it.value")))
    return df.where(ts.isNotNull() & value.isNotNull()).select(
        "payload_id", F.col("pos").cast("int").alias("pos"), "db",
        metric_to_measurement(F.col("it.metric")).alias("measurement"),
        F.coalesce(F.col("it.tags"), F.create_map().cast("map<string,string>")).alias("tags"),
        ts.alias("ts_ns"), value.alias("value"), *extra,
    )


def json_rejects(payloads: DataFrame) -> DataFrame:
    df = _json_items(payloads).where(F.col("reason").isNotNull())
    return df.select("payload_id", F.lit(-1).alias("pos"), F.col("body").alias("raw"), "reason")


def json_rows(payloads: DataFrame) -> DataFrame:
    """Each item of protocol-3 payloads with its parsed parts and ``reason``.

    ``reason`` is NULL for a good item and ``skip`` for one without a usable
    time or number. An unreadable payload is one row with ``pos`` -1.
    """
    df = _json_items(payloads)
    df = df.select(*payloads.columns, "reason", F.posexplode_outer(F.when(F.col("reason").isNull(), F.col("_items"))).alias("pos", "it"))
    ts = epoch_digits_to_ns(F.col("it.timestamp"))
    value = F.when(F.col("it.value").rlike(NUMBER), parse_number(F.col("it.value")))
    return df.select(
        *payloads.columns, F.coalesce("pos", F.lit(-1)).alias("pos"),
        metric_to_measurement(F.col("it.metric")).alias("measurement"),
        F.coalesce(F.col("it.tags"), F.create_map().cast("map<string,string>")).alias("tags"),
        ts.alias("ts_ns"), value.alias("value"),
        F.coalesce("reason", F.when(ts.isNull() | value.isNull(), F.lit("skip"))).alias("reason"),
    )
