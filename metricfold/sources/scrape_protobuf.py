"""Protobuf metric scrapes to sample rows.

Two binary forms are read, chosen by content type:

* ``application/vnd.google.protobuf`` (``io.prometheus.client.MetricFamily``,
  ``encoding=delimited``): a stream of length-prefixed ``MetricFamily``
  messages;
* ``application/openmetrics-protobuf``: one OpenMetrics ``MetricSet``.

Each metric becomes the samples its text exposition would have: one for a
counter, gauge or untyped value; ``quantile``-labelled samples plus ``_sum``
and ``_count`` for a summary; cumulative ``_bucket`` samples with ``le``
(``+Inf`` included) plus ``_sum`` and ``_count`` for a histogram; OpenMetrics
counters as ``_total``, info metrics as ``_info`` and state sets as one
sample per state. Quantile and bound labels are written the way the text
exposition writes numbers (shortest form, exponent from 1e+06 up and below
1e-04). The rows have the columns of
:func:`metricfold.sources.exposition.scrape_samples`, so the same point and
fold operators apply.

Decoding is a small per-scrape helper run by ``mapInArrow``: scrapes are
decoded where they are read, with no shuffle, and a scrape that fails to
decode yields no rows.
"""

from __future__ import annotations

import math
import struct
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricfold.functions.timeutil import floor_div
from metricfold.functions.values import last_wins_entries

PROMETHEUS_PROTOBUF = "application/vnd.google.protobuf"
OPENMETRICS_PROTOBUF = "application/openmetrics-protobuf"

# Family type numbers of io.prometheus.client.MetricType.
PROMETHEUS_TYPES = {0: "counter", 1: "gauge", 2: "summary", 3: "untyped", 4: "histogram", 5: "gaugehistogram"}
# Family type numbers of the OpenMetrics MetricType.
OPENMETRICS_TYPES = {
    0: "unknown", 1: "gauge", 2: "counter", 3: "stateset", 4: "info", 5: "histogram", 6: "gaugehistogram",
    7: "summary",
}

DECODED_SCHEMA = (
    "payload_id bigint, pos int, source string, recv_ms bigint, name string, family string, "
    "type string, labels array<struct<k:string,v:string>>, value double, own_ms bigint"
)


def _varint(buf: bytes, i: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, i
        shift += 7
        if shift > 63:
            raise ValueError("varint too long")


def _signed(v: int) -> int:
    """A varint read as int64 (two's complement)."""
    return v - (1 << 64) if v >= 1 << 63 else v


def _fields(buf: bytes):
    """(field number, wire type, value) of one message: varints as int, fixed64 as double, length-delimited as bytes."""
    i, n = 0, len(buf)
    while i < n:
        key, i = _varint(buf, i)
        f, wt = key >> 3, key & 7
        if wt == 0:
            v, i = _varint(buf, i)
        elif wt == 1:
            if i + 8 > n:
                raise ValueError("truncated fixed64")
            v = struct.unpack_from("<d", buf, i)[0]
            i += 8
        elif wt == 2:
            ln, i = _varint(buf, i)
            if i + ln > n:
                raise ValueError("truncated field")
            v = bytes(buf[i:i + ln])
            i += ln
        elif wt == 5:
            v = bytes(buf[i:i + 4])
            i += 4
        else:
            raise ValueError(f"wire type {wt}")
        yield f, wt, v


def _text(v: bytes) -> str:
    return v.decode("utf-8")


def number_text(v: float) -> str:
    """A float as the text exposition writes it: shortest round-trip digits, exponent form when
    the decimal exponent is below -4 or at least 6 (``1e+06``, ``1e-05``), ``+Inf``, ``-Inf``, ``NaN``."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "+Inf" if v > 0 else "-Inf"
    if v == 0:
        return "-0" if math.copysign(1.0, v) < 0 else "0"
    sign, digits, exp = Decimal(repr(v)).normalize().as_tuple()
    ds = "".join(map(str, digits))
    point = len(ds) + exp  # position of the decimal point in the digit string
    x = point - 1
    neg = "-" if sign else ""
    if x < -4 or x >= 6:
        mant = ds[0] + ("." + ds[1:] if len(ds) > 1 else "")
        return f"{neg}{mant}e{'-' if x < 0 else '+'}{abs(x):02d}"
    if point <= 0:
        return f"{neg}0.{'0' * -point}{ds}"
    if point >= len(ds):
        return f"{neg}{ds}{'0' * (point - len(ds))}"
    return f"{neg}{ds[:point]}.{ds[point:]}"


def _label_pairs(items) -> list[tuple[str, str]]:
    out = []
    for lb in items:
        name = value = ""
        for f, _, v in _fields(lb):
            if f == 1:
                name = _text(v)
            elif f == 2:
                value = _text(v)
        out.append((name, value))
    return out


def _double(msg: bytes, field: int = 1) -> float | None:
    for f, wt, v in _fields(msg):
        if f == field and wt == 1:
            return v
    return None


def _prometheus_metric(family: str, typ: str, msg: bytes):
    """Samples (name, labels, value, own_ms) of one io.prometheus.client.Metric."""
    labels, body, own = [], None, None
    for f, _, v in _fields(msg):
        if f == 1:
            labels.append(v)
        elif f in (2, 3, 4, 5, 7):
            body = (f, v)
        elif f == 6:
            own = _signed(v)
    lbs = _label_pairs(labels)
    if body is None:
        return
    kind, m = body
    if kind in (2, 3, 5):
        value = _double(m)
        yield family, lbs, float("nan") if value is None else value, own
        return
    count, total, parts, count_float = 0, 0.0, [], None
    for f, wt, v in _fields(m):
        if f == 1 and wt == 0:
            count = v
        elif f == 2 and wt == 1:
            total = v
        elif f == 3 and wt == 2:
            parts.append(v)
        elif kind == 7 and f == 4 and wt == 1:
            count_float = v
    if kind == 4:
        for q in parts:
            qv = {f: v for f, _, v in _fields(q)}
            yield family, lbs + [("quantile", number_text(qv.get(1, 0.0)))], qv.get(2, 0.0), own
    else:
        has_inf = False
        for b in parts:
            bv = {f: v for f, _, v in _fields(b)}
            bound = bv.get(2, 0.0)
            has_inf = has_inf or (math.isinf(bound) and bound > 0)
            cum = bv[4] if 4 in bv else float(bv.get(1, 0))
            yield f"{family}_bucket", lbs + [("le", number_text(bound))], cum, own
        n = count_float if count_float is not None else float(count)
        if not has_inf:
            yield f"{family}_bucket", lbs + [("le", "+Inf")], n, own
    yield f"{family}_sum", lbs, total, own
    yield f"{family}_count", lbs, float(count_float if count_float is not None else count), own


def _prometheus_families(body: bytes):
    """(family, type, samples) of each length-prefixed MetricFamily of a delimited stream."""
    i, n = 0, len(body)
    while i < n:
        ln, i = _varint(body, i)
        if i + ln > n:
            raise ValueError("truncated message")
        msg, i = body[i:i + ln], i + ln
        name, typ, metrics = "", 0, []
        for f, _, v in _fields(msg):
            if f == 1:
                name = _text(v)
            elif f == 3:
                typ = v
            elif f == 4:
                metrics.append(v)
        t = PROMETHEUS_TYPES.get(typ, "untyped")
        yield name, t, [s for m in metrics for s in _prometheus_metric(name, t, m)]


def _om_number(msg: bytes) -> float:
    """double_value (1) or int_value (2) of an OpenMetrics value message."""
    for f, wt, v in _fields(msg):
        if f == 1 and wt == 1:
            return v
        if f == 2 and wt == 0:
            return float(v)
    return 0.0


def _om_point(family: str, typ: str, lbs, point: bytes):
    own, value = None, None
    for f, _, v in _fields(point):
        if f == 8:
            ts = {ff: vv for ff, _, vv in _fields(v)}
            own = _signed(ts.get(1, 0)) * 1000 + int(ts.get(2, 0)) // 1_000_000
        else:
            value = (f, v)
    if value is None:
        return
    kind, m = value
    if kind in (1, 2):
        yield family, lbs, _om_number(m), own
    elif kind == 3:
        yield f"{family}_total", lbs, _om_number(m), own
    elif kind in (4, 7):
        total, count, parts = 0.0, 0, []
        for f, wt, v in _fields(m):
            if f == 1 and wt == 1:
                total = v
            elif f == 2 and wt == 0:
                total = float(v)
            elif f == 3 and wt == 0:
                count = v
            elif f == 5 and wt == 2:
                parts.append(v)
        if kind == 7:
            for q in parts:
                qv = {f: v for f, _, v in _fields(q)}
                yield family, lbs + [("quantile", number_text(qv.get(1, 0.0)))], qv.get(2, 0.0), own
        else:
            has_inf = False
            for b in parts:
                bv = {f: v for f, _, v in _fields(b)}
                bound = bv.get(2, 0.0)
                has_inf = has_inf or (math.isinf(bound) and bound > 0)
                yield f"{family}_bucket", lbs + [("le", number_text(bound))], float(bv.get(1, 0)), own
            if not has_inf:
                yield f"{family}_bucket", lbs + [("le", "+Inf")], float(count), own
        yield f"{family}_sum", lbs, total, own
        yield f"{family}_count", lbs, float(count), own
    elif kind == 5:
        for st in (v for f, _, v in _fields(m) if f == 1):
            sv = {f: v for f, _, v in _fields(st)}
            yield family, lbs + [(family, _text(sv.get(2, b"")))], 1.0 if sv.get(1, 0) else 0.0, own
    elif kind == 6:
        yield f"{family}_info", lbs + _label_pairs(v for f, _, v in _fields(m) if f == 1), 1.0, own


def _openmetrics_families(body: bytes):
    """(family, type, samples) of each MetricFamily of one OpenMetrics MetricSet."""
    for f, _, fam in _fields(body):
        if f != 1:
            continue
        name, typ, metrics = "", 0, []
        for ff, _, v in _fields(fam):
            if ff == 1:
                name = _text(v)
            elif ff == 2:
                typ = v
            elif ff == 5:
                metrics.append(v)
        t = OPENMETRICS_TYPES.get(typ, "unknown")
        samples = []
        for m in metrics:
            lbs, points = [], []
            for ff, _, v in _fields(m):
                if ff == 1:
                    lbs.append(v)
                elif ff == 2:
                    points.append(v)
            pairs = _label_pairs(lbs)
            for p in points:
                samples.extend(_om_point(name, t, pairs, p))
        yield name, t, samples


def decode_scrape(content_type: str | None, body: bytes):
    """Sample rows (name, family, type, labels, value, own_ms) of one protobuf scrape; [] for other forms."""
    ct = (content_type or "").strip().lower()
    if ct.startswith(OPENMETRICS_PROTOBUF):
        fams = _openmetrics_families(body)
    elif ct.startswith(PROMETHEUS_PROTOBUF):
        fams = _prometheus_families(body)
    else:
        return []
    return [
        (name, fam, typ, [{"k": k, "v": v} for k, v in lbs], float(value), own)
        for fam, typ, samples in fams for name, lbs, value, own in samples
    ]


_DECODED_ARROW = pa.schema([
    ("payload_id", pa.int64()), ("pos", pa.int32()), ("source", pa.string()), ("recv_ms", pa.int64()),
    ("name", pa.string()), ("family", pa.string()), ("type", pa.string()),
    ("labels", pa.list_(pa.struct([("k", pa.string()), ("v", pa.string())]))),
    ("value", pa.float64()), ("own_ms", pa.int64()),
])


def _decode_batches(batches):
    """Arrow batches of scrapes to Arrow batches of samples (Arrow keeps NaN values apart from nulls)."""
    for batch in batches:
        cols = {n: [] for n in _DECODED_ARROW.names}
        b = batch.to_pydict()
        for pid, src, recv, ct, body in zip(b["payload_id"], b["source"], b["recv_ms"], b["content_type"], b["body"]):
            if body is None:
                continue
            try:
                rows = decode_scrape(ct, bytes(body))
            except (ValueError, IndexError, UnicodeDecodeError, struct.error):
                continue  # an undecodable scrape yields no samples
            for i, (name, fam, typ, lbs, value, own) in enumerate(rows):
                for c, v in zip(_DECODED_ARROW.names, (pid, i, src, recv, name, fam, typ, lbs, value, own)):
                    cols[c].append(v)
        yield pa.RecordBatch.from_pydict(cols, schema=_DECODED_ARROW)


def protobuf_samples(scrapes: DataFrame, ignore_timestamp: bool = False) -> DataFrame:
    """One row per sample of protobuf scrapes, in the column layout of the text scrape samples.

    ``scrapes`` needs payload_id, source, received_at, content_type and a
    binary ``body``. A sample's time is its own (ms) when positive, else the
    arrival time; ``ignore_timestamp`` always uses the arrival time.
    """
    recv_ms = floor_div(F.unix_micros("received_at"), 1000)
    decoded = scrapes.select(
        "payload_id", "source", recv_ms.alias("recv_ms"), "content_type", "body"
    ).mapInArrow(_decode_batches, DECODED_SCHEMA)
    own, recv = F.col("own_ms"), F.col("recv_ms")
    ts = recv if ignore_timestamp else F.when(own > 0, own).otherwise(recv)
    labels = F.map_from_entries(last_wins_entries("labels"))
    return decoded.select(
        "payload_id", "pos", "source", "name", "family", "type", labels.alias("labels"), "value", ts.alias("ts_ms"),
    )
