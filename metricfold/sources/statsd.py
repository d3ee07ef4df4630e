"""StatsD and DogStatsD line parsing.

Input is a table of landed datagram lines
(``packet_id, line_no, received_at, source, line``). A line is
``bucket[,k=v...]:value|type[|@rate][|...]`` and further ``:value|type`` groups
may follow. The whole parse is one projection of array expressions per line
followed by one ``posexplode``: no Python runs on the executors and nothing is
shuffled except the removal of retransmitted datagram copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.functions.names import template_split
from metricfold.functions.values import NUMBER, REST, entries_to_map, items_from, kv, parse_number, trunc_to_long

# StatsD type codes and the metric_type tag each one gets.
METRIC_TYPES = {
    "c": "counter",
    "g": "gauge",
    "s": "set",
    "ms": "timing",
    "h": "histogram",
    "d": "distribution",
}
# Types whose value must be a number.
NUMERIC_TYPES = ["c", "g", "ms", "h", "d"]
# Types that reject a leading sign.
UNSIGNED_TYPES = ["s", "ms", "h", "d"]

REJECT_REASONS = ("no_colon", "no_pipe", "bad_type", "bad_sign", "bad_value")

SAMPLE_COLUMNS = [
    "packet_id", "line_no", "group_pos", "received_at", "name", "metric_type",
    "tags", "value", "member", "signed", "rate",
]


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Drop retransmitted datagram copies: rows equal in (packet_id, line_no) are one line."""
    return lines.dropDuplicates(["packet_id", "line_no"])


def is_event(line: Column) -> Column:
    return line.startswith("_e{")


def _type_map() -> Column:
    return F.create_map(*[x for k, v in METRIC_TYPES.items() for x in (F.lit(k), F.lit(v))])


def _group_struct(pp: Column) -> Column:
    """Judge one ``value|type[|@rate]...`` group, given as its pipe-split parts."""
    n = F.size(pp)
    vtext = F.try_element_at(pp, F.lit(1))
    mtype = F.when(n >= 2, F.try_element_at(pp, F.lit(2)))
    third = F.when(n >= 3, F.try_element_at(pp, F.lit(3)))
    signed = vtext.startswith("+") | vtext.startswith("-")
    reason = (
        F.when(n < 2, F.lit("no_pipe"))
        .when(~mtype.isin(*METRIC_TYPES), F.lit("bad_type"))
        .when(signed & mtype.isin(*UNSIGNED_TYPES), F.lit("bad_sign"))
        .when(mtype.isin(*NUMERIC_TYPES) & ~vtext.rlike(NUMBER), F.lit("bad_value"))
    )
    rate_text = F.substring(third, 2, REST)
    rate = F.coalesce(
        F.when(third.startswith("@") & (F.length(third) > 1), parse_number(rate_text)),
        F.lit(1.0),
    )
    return F.struct(
        reason.alias("reason"),
        vtext.alias("vtext"),
        mtype.alias("mtype"),
        signed.alias("signed"),
        rate.alias("rate"),
    )


def _bucket_tags(bucket: Column) -> Column:
    """``k=v`` pairs after the bucket's first comma as (k, v) entries, in order."""
    parts = items_from(F.split(bucket, ",", -1), 2)
    return F.transform(
        F.filter(parts, lambda p: p.contains("=") & ~p.startswith("=")),
        lambda p: kv(F.substring_index(p, "=", 1), F.substring(p, F.instr(p, "=") + 1, REST)),
    )


def _datadog_tags(line: Column) -> Column:
    """``#k:v,k2`` tag parts of a line as (k, v) entries."""
    parts = F.filter(F.split(line, r"\|", -1), lambda p: p.startswith("#"))
    words = F.flatten(F.transform(parts, lambda p: F.split(F.substring(p, 2, REST), ",", -1)))
    return _dogstatsd_tag_entries(words)


def parse_lines(lines: DataFrame, datadog_tags: bool = False) -> DataFrame:
    """One row per non-event line with its judged value groups.

    Adds ``bucket``, ``groups`` (array of judged group structs), ``first_bad``
    (0-based index of the first invalid group, NULL when all are valid) and
    ``reason``. With ``datadog_tags`` on, ``#`` parts are tags and are not
    split on colons.
    """
    line = F.col("line")
    if datadog_tags:
        # Take `#...` parts out before splitting on colons, as their values hold colons.
        kept = F.array_join(F.filter(F.split(line, r"\|", -1), lambda p: ~p.startswith("#")), "|")
    else:
        kept = line
    parts = F.split(kept, ":", -1)
    df = lines.where(~is_event(line)).select("*", parts.alias("_parts"))
    df = df.select(
        *lines.columns,
        F.try_element_at(F.col("_parts"), F.lit(1)).alias("bucket"),
        F.transform(items_from(F.col("_parts"), 2), lambda g: F.split(g, r"\|", -1)).alias("_pp"),
        (F.size(F.col("_parts")) < 2).alias("_no_colon"),
    )
    df = df.select(
        *lines.columns, "bucket", "_no_colon",
        F.transform(F.col("_pp"), _group_struct).alias("groups"),
    )
    bad_at = F.array_position(F.transform(F.col("groups"), lambda g: g["reason"].isNotNull()), True)
    df = df.select(
        "*",
        F.when(F.col("_no_colon"), F.lit(0)).when(bad_at > 0, bad_at - 1).cast("int").alias("first_bad"),
    )
    return df.select(
        *[c for c in df.columns if c not in ("_no_colon",)],
        F.when(F.col("_no_colon"), F.lit("no_colon"))
        .otherwise(F.try_element_at(F.col("groups"), F.col("first_bad") + 1)["reason"])
        .alias("reason"),
    )


def statsd_samples(lines: DataFrame, datadog_tags: bool = False, templates: tuple[str, ...] | None = None) -> DataFrame:
    """Typed samples, one per valid value group, from de-duplicated lines.

    ``name`` is the bucket before its first comma with dots as underscores;
    ``tags`` are the bucket's ``k=v`` pairs (last wins), then DogStatsD tags
    when enabled, then ``metric_type``. ``value`` is NULL for sets, whose text
    is in ``member``. Counter values are truncated toward zero.

    With ``templates``, ``name`` is the measurement that they find in the bucket,
    a column ``field`` is added, and their tags override the bucket's own.
    """
    parsed = parse_lines(lines, datadog_tags)
    valid = F.slice(
        F.col("groups"), 1, F.coalesce(F.col("first_bad"), F.size(F.col("groups")))
    )
    inline = _bucket_tags(F.col("bucket"))
    extra = _datadog_tags(F.col("line")) if datadog_tags else F.array()
    bucket = F.substring_index(F.col("bucket"), ",", 1)
    found = [inline]
    name, field = F.regexp_replace(bucket, r"\.", "_"), []
    if templates is not None:
        split = template_split(bucket, templates)
        name, field = split["measurement"], [split["field"].alias("field")]
        found.append(F.transform(F.map_entries(split["tags"]), lambda e: kv(e["key"], e["value"])))
    if datadog_tags:
        found.append(extra)
    base_entries = F.filter(F.concat(*found), lambda e: e["k"] != "metric_type")
    exploded = parsed.select(
        "packet_id", "line_no", "received_at",
        name.alias("name"), *field,
        base_entries.alias("_entries"),
        F.posexplode(valid).alias("group_pos", "g"),
    ).select("*", parse_number(F.col("g.vtext")).alias("_num"))
    mtype = F.try_element_at(_type_map(), F.col("g.mtype"))
    num = F.col("_num")
    value = F.when(F.col("g.mtype") == "s", F.lit(None).cast("double")).when(
        F.col("g.mtype") == "c", trunc_to_long(num).cast("double")
    ).otherwise(num)
    return exploded.select(
        "packet_id",
        "line_no",
        F.col("group_pos").cast("int").alias("group_pos"),
        "received_at",
        "name",
        mtype.alias("metric_type"),
        F.map_concat(
            entries_to_map(F.col("_entries")), F.create_map(F.lit("metric_type"), mtype)
        ).alias("tags"),
        value.alias("value"),
        F.when(F.col("g.mtype") == "s", F.col("g.vtext")).alias("member"),
        F.col("g.signed").alias("signed"),
        F.col("g.rate").alias("rate"),
        *["field"] * bool(field),
    )


def statsd_rejects(lines: DataFrame, datadog_tags: bool = False) -> DataFrame:
    """Lines with an invalid group, or with no valid group at all, and why.

    ``first_bad_group`` is the 0-based position of the first invalid group (0
    when the line has no colon); ``raw`` is the line exactly as received. Judge
    lines with the same ``datadog_tags`` as the samples that are kept.
    """
    parsed = parse_lines(lines, datadog_tags)
    return parsed.where(F.col("first_bad").isNotNull()).select(
        "packet_id",
        "line_no",
        F.col("line").alias("raw"),
        F.col("first_bad").cast("int").alias("first_bad_group"),
        "reason",
    )


def _dogstatsd_tag_entries(words: Column) -> Column:
    """``k:v`` words split at the first colon; no colon or an empty value gives ``true``."""
    words = F.filter(words, lambda t: t != "")
    return F.transform(
        words,
        lambda t: kv(
            F.substring_index(t, ":", 1),
            F.when(F.instr(t, ":") == 0, F.lit("true"))
            .when(F.substring(t, F.instr(t, ":") + 1, REST) == "", F.lit("true"))
            .otherwise(F.substring(t, F.instr(t, ":") + 1, REST)),
        ),
    )


# Event metadata prefixes, and the accepted priorities and alert types.
EVENT_META_PREFIXES = ["d:", "p:", "h:", "t:", "k:", "s:"]
EVENT_PRIORITIES = ["low", "normal"]
EVENT_ALERT_TYPES = ["error", "warning", "success", "info"]


def dogstatsd_events(lines: DataFrame) -> DataFrame:
    """DogStatsD ``_e{T,X}:title|text|meta...`` lines as event rows.

    Title and text are cut by their byte lengths, so titles may hold pipes.
    Meta parts: ``d:`` epoch seconds, ``h:`` host (the ``source``, which a
    ``#host`` tag overrides), ``p:`` priority (low or normal), ``t:`` alert
    type (error, warning, success or info), ``#`` tags. ``ok`` is false, with
    the other columns NULL, when the lengths overrun the line, the title or
    text is empty, or a meta part is malformed.
    """
    line = F.col("line")
    head = r"^_e\{(\d+),(\d+)\}:"
    b = F.encode(line, "UTF-8")
    tlen = F.regexp_extract(line, head, 1).try_cast("int")
    xlen = F.regexp_extract(line, head, 2).try_cast("int")
    start = F.length(F.encode(F.regexp_extract(line, head, 0), "UTF-8")) + 1
    body_len = F.length(b) - start + 1
    fits = line.rlike(head) & (tlen > 0) & (xlen > 0) & (tlen + xlen + 1 <= body_len)
    title_b = F.substring(b, start, tlen)
    text_b = F.substring(b, start + tlen + 1, xlen)
    rest = F.decode(F.substring(b, start + tlen + 1 + xlen, REST), "UTF-8")
    meta = F.when(F.length(rest) >= 2, F.split(F.substring(rest, 2, REST), r"\|", -1)).otherwise(
        F.array().cast("array<string>")
    )
    events = lines.where(is_event(line)).select(
        "packet_id", "line_no",
        F.when(fits, title_b).alias("_t"), F.when(fits, text_b).alias("_x"),
        F.when(fits, meta).alias("_m"),
    )
    m = F.col("_m")
    meta_ok = F.forall(
        m,
        lambda p: (F.length(p) >= 2) & (p.substr(1, 2).isin(*EVENT_META_PREFIXES) | p.startswith("#")),
    )

    def last_value(prefix: str, allowed: list[str] | None = None) -> Column:
        hits = F.transform(F.filter(m, lambda p: p.startswith(prefix)), lambda p: F.substring(p, 3, REST))
        if allowed is not None:
            hits = F.filter(hits, lambda v: v.isin(*allowed))
        elif prefix == "d:":
            hits = F.filter(hits, lambda v: v.rlike(r"^[+-]?\d+$"))
        return F.try_element_at(hits, F.lit(-1))

    tag_words = F.flatten(
        F.transform(F.filter(m, lambda p: p.startswith("#")), lambda p: F.split(F.substring(p, 2, REST), ",", -1))
    )
    entries = _dogstatsd_tag_entries(tag_words)
    host_tag = F.try_element_at(F.filter(entries, lambda e: e["k"] == "host"), F.lit(-1))["v"]
    ok = F.col("_t").isNotNull() & meta_ok
    ok = F.coalesce(ok, F.lit(False))
    return events.select(
        "packet_id",
        "line_no",
        ok.alias("ok"),
        F.when(ok, F.decode(F.col("_t"), "UTF-8")).alias("title"),
        F.when(ok, F.decode(F.col("_x"), "UTF-8")).alias("text"),
        F.when(ok, F.coalesce(last_value("p:", EVENT_PRIORITIES), F.lit("normal"))).alias("priority"),
        F.when(ok, F.coalesce(last_value("t:", EVENT_ALERT_TYPES), F.lit("info"))).alias("alert_type"),
        F.when(ok, F.coalesce(host_tag, last_value("h:"))).alias("source"),
        F.when(ok, last_value("d:").try_cast("bigint")).alias("ts_field"),
        F.when(ok, entries_to_map(F.filter(entries, lambda e: e["k"] != "host"))).alias("tags"),
    )
