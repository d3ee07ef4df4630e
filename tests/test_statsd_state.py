"""Carried StatsD state in batch and as a stream, against a plain Python version. All lines are made up for the tests."""

import datetime as dt
import os
import random
import tempfile

import pytest

from helpers import at, statsd_table, tags_key
from metricfold.plans import statsd_jobs
from metricfold.sources import statsd
from metricfold.tables import job_dir

STEP = 60


def made_up_lines(count, seed=1):
    """(packet_id, line_no, seconds, line), in order of arrival."""
    rng, rows = random.Random(seed), []
    for packet in range(count):
        second = packet * 7 + rng.randrange(5)
        for n in range(rng.randrange(1, 4)):
            name = rng.choice(["a", "b,k=x", "b,k=y"])
            value = rng.choice([f"{rng.randrange(9)}|c", f"{rng.randrange(9)}|c|@0.5", f"{rng.randrange(99)}|g", f"+{rng.randrange(9)}|g", f"u{rng.randrange(12)}|s", f"{rng.randrange(99)}|ms|@0.3", "5|ms|@3", "7|d"])
            rows.append((packet, n, second, f"{name}:{value}"))
    return rows


def plain_states(rows):
    """{(window end in seconds, name, tags): values} with every known key at every flush."""
    ends = [(s // STEP + 1) * STEP for _, _, s, _ in rows]
    state, found = {}, {}
    for end in range(min(ends), max(ends) + STEP, STEP):
        for (_, _, _, line), own in zip(rows, ends):
            if own != end:
                continue
            bucket, rest = line.split(":")
            name, *tag = bucket.split(",")
            value, kind, *rate = rest.split("|")
            rate = float(rate[0][1:]) if rate else 1.0
            if kind == "d" or (kind == "ms" and rate > 1):
                continue
            tags = tuple(sorted([*(tuple(t.split("=")) for t in tag), ("metric_type", {"c": "counter", "g": "gauge", "s": "set", "ms": "timing"}[kind])]))
            old = state.get((name, tags))
            if kind == "c":
                new = (old or 0) + int(int(value) / rate)
            elif kind == "g":
                new = (old or 0) + int(value) if value[0] == "+" else int(value)
            elif kind == "s":
                new = (old or frozenset()) | {value}
            else:
                n, total, low, high = old or (0, 0, 1e9, -1e9)
                w, v = int(1 / rate), int(value)
                new = (n + w, total + w * v, min(low, v), max(high, v))
            state[name, tags] = new
        found |= {(end, *key): value for key, value in state.items()}
    return found


def as_plain(df):
    found = {}
    for r in df.collect():
        values = {"counter": r["counter"], "gauge": r["gauge"], "set": r["distinct_members"], "timing": (r["count"], r["sum"], r["lower"], r["upper"])}
        kind = r["tags"]["metric_type"]
        assert all(v is None or v == (None,) * 4 for k, v in values.items() if k != kind)
        key = (int((r["window_end"].astimezone(dt.timezone.utc) - at(0)).total_seconds()), r["name"], tags_key(r["tags"]))
        assert key not in found
        found[key] = values[kind]
    return found


def expected(rows):
    return {k: len(v) if isinstance(v, frozenset) else v for k, v in plain_states(rows).items()}


def test_template_flush_quarantines_with_its_own_tag_rule(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    statsd_table(spark, [(1, 0, 1, "a.b:3|c|#env:prod"), (2, 0, 1, "a.b:x|c|#env:prod")]).write.parquet(os.path.join(root, "statsd_lines.parquet"))
    flushed = statsd_jobs.statsd_template_flush(spark, root).collect()
    assert [r["tags"]["env"] for r in flushed] == ["prod"]
    assert [r["packet_id"] for r in spark.read.parquet(job_dir(spark, root, "statsd", "template_rejects")).collect()] == [2]
