"""Per-source flushes against a plain Python version, and a small slow input. All payloads are made up for the tests."""

import datetime as dt
import os
import random
import time

from helpers import at
from metricfold.streaming.source_flush import SourceFlush

SCHEMA = "payload_id bigint, received_at timestamp, db string, source string, protocol int, precision string, ttl_days int, body string"


def land(spark, root, rows):
    """rows: (payload_id, second, source, body)"""
    table = [(i, at(s), "d", source, 2, None, None, body) for i, s, source, body in rows]
    spark.createDataFrame(table, SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, "payloads.parquet"))


def plain_flushes(rows, size, interval):
    found, held = [], {}
    events = sorted((s, i, n, source, line) for i, s, source, body in rows for n, line in enumerate(body.split("\n")) if line.strip() != "version")
    ticks = sorted({(s // interval + 1) * interval for s, *_ in events})
    for tick in ticks:
        for s, _, _, source, line in events:
            if tick - interval <= s < tick:
                lines = held.setdefault(source, [])
                lines.append(line)
                if len(lines) == size:
                    found.append((source, "size", s, held.pop(source)))
        found += [(source, "interval", tick, lines) for source, lines in held.items()]
        held = {}
    numbered, count = set(), {}
    for source, why, when, lines in found:
        n = count[source] = count.get(source, -1) + 1
        numbered.add((source, n, why, when, len(lines), sum(line.startswith("put") for line in lines)))
    return numbered


def shown(df):
    seconds = lambda t: int((t.astimezone(dt.timezone.utc) - at(0)).total_seconds())
    return {(r["source"], r["batch"], r["closed_by"], seconds(r["flushed_at"]), r["lines"], r["points"]) for r in df.collect()}


def test_flushes_match_plain_version(spark, tmp_path):
    rng, root = random.Random(3), str(tmp_path)
    line = lambda: rng.choice(["put m 1700000000 1 k=v"] * 3 + ["version", "", "bad"])
    rows = [(i, i * 5 + rng.randrange(60), rng.choice(["sdk", "sdk", "x"]), "\n".join(line() for _ in range(rng.randrange(1, 5)))) for i in range(150)]
    given = rng.sample(rows, len(rows))
    for start, end in ((0, 70), (70, 75), (75, 150)):
        land(spark, root, given[start:end])
        if start == 70:
            continue  # the next run has two micro-batches
        job = SourceFlush(spark, root, size=6, interval=120)
        job.run().awaitTermination()
        assert shown(job.flushed()) == plain_flushes(given[:end], 6, 120)
    assert job.flushed().where("source = 'sdk'").select("db").distinct().collect() == [("collectd_tsdb",)]
    both = sum(job.points(db).count() for db in ("collectd_tsdb", "opentsdb_telnet"))
    assert both == sum(body.count("put") for *_, body in rows)


def test_small_slow_input_is_flushed_by_age(spark, tmp_path):
    root = str(tmp_path)
    land(spark, root, [(1, 10, "sdk", "put m 1700000000 1 k=v\nput m 1700000000 2 k=w")])
    job = SourceFlush(spark, root)
    query = job.run(every="1 second")
    try:
        deadline = time.time() + 120
        while query.lastProgress is None or query.lastProgress["numInputRows"] == 0 and not any(p["numInputRows"] for p in query.recentProgress):
            assert time.time() < deadline
            time.sleep(0.5)
    finally:
        query.stop()
    assert job.points("collectd_tsdb", at(3599)).count() == 0
    assert job.points("collectd_tsdb", at(3600)).count() == 2
    assert shown(job.flushed(at(3600))) == {("sdk", 0, "interval", 3600, 2, 2)}
