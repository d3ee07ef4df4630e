import datetime as dt

import pytest
from metricfold.sources import line_protocol


def keyed(rows, key):
    return {tuple(r[k] if k != "tags" else tuple(sorted(r[k].items())) for k in key): r for r in rows}


def payloads(spark, bodies):
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(i, t, "db", "src", 1, "ns", 0, b) for i, b in enumerate(bodies)],
        "payload_id bigint, received_at timestamp, db string, source string, protocol int, precision string, "
        "ttl_days int, body string",
    )


def test_line_protocol_values(spark):
    # Made-up line protocol for the test.
    body = 'cpu,host=a\\ b,dc=x\\,y v=1.5,n=2i,u=3u,s="q\\"t",b=T,n=7i 100\n# comment\n\nbad line\nm f=nan 5'
    out = line_protocol.line_protocol_points(payloads(spark, [body])).collect()
    by = {(r.pos, r.field): r for r in out}
    assert by[(0, "v")].value_d == 1.5 and by[(0, "n")].value_l == 7 and by[(0, "u")].value_s == "3"
    assert by[(0, "s")].value_s == 'q"t' and by[(0, "b")].value_b is True
    assert by[(0, "v")].tags == {"host": "a b", "dc": "x,y"} and by[(0, "v")].ts_ns == 100
    assert (4, "f") in by and {p for p, _ in by} == {0, 4}
    rej = line_protocol.line_protocol_rejects(payloads(spark, [body])).collect()
    assert [(r.pos, r.reason) for r in rej] == [(3, "bad_line")]
