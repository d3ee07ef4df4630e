"""Streamed rollups against a plain Python version, whatever the order and batches. All payloads are made up for the tests."""

import datetime as dt
import os
import random
import tempfile

import pytest

from metricfold.streaming.rollup_stream import TIERS, stream_rollups

AT = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = "payload_id bigint, received_at timestamp, db string, source string, protocol int, precision string, ttl_days int, body string"


def made_up_payloads(count):
    """(payload_id, host, second, value) with repeated times, text and non-finite values, over two days."""
    rng = random.Random(5)
    return [(i, rng.choice("aab"), rng.choice([rng.randrange(300), 3600 + rng.randrange(99), 86_300 + rng.randrange(200)]), rng.choice(["1", "2.5", "-3i", "7u", "nan", '"text"', "inf"])) for i in range(count)]


def plain_rollups(rows):
    last = {(host, second): value for _, host, second, value in sorted(rows)}
    found = {}
    for (host, second), text in sorted(last.items(), key=lambda x: x[0][1]):
        if text not in ("nan", "inf", '"text"'):
            for tier, size in TIERS.items():
                found.setdefault((tier, host, second // size * size), []).append(float(text.rstrip("iu")))
    return {k: (len(v), sum(v), min(v), max(v), v[0], v[-1]) for k, v in found.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_rollups_do_not_depend_on_order(spark, seed):
    rows = made_up_payloads(240)
    given = list(rows)
    random.Random(seed).shuffle(given)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for n, (start, end) in enumerate([(0, 100), (100, 110), (110, 240)]):
        table = [(i, AT, "db", "s", 1, "s", None, f"m,host={host} v={value} {second}") for i, host, second, value in given[start:end]]
        spark.createDataFrame(table, SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, "payloads.parquet"))
        if n == 1:
            continue  # the next run finds two new files, and so has two micro-batches
        got = {}
        for r in stream_rollups(spark, root).collect():
            start_s = int(r["window_start"].astimezone(dt.timezone.utc).timestamp())
            got.setdefault(r["series_id"], {})[r["tier"], start_s] = tuple(r)[5:]
        want = plain_rollups(given[:end])
        by_host = [{k[::2]: v for k, v in want.items() if k[1] == host} for host in "ab"]
        assert sorted(map(sorted, (x.items() for x in got.values()))) == sorted(map(sorted, (x.items() for x in by_host)))
    assert len(got) == 2
