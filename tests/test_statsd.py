import math

import pytest
from metricfold.plans import statsd_jobs
from metricfold.sources import statsd

from helpers import statsd_table


def samples(spark, rows, **kw):
    return statsd.statsd_samples(statsd.dedup_lines(statsd_table(spark, rows)), **kw)


def one_key(df):
    out = df.collect()
    assert len(out) == 1, out
    return out[0]


def test_parse_groups_types_and_tags(spark):
    rows = [
        (1, 0, 0, "a.b,host=h1,dc=x:1|c|@0.1:2|c"),
        (1, 0, 0, "a.b,host=h1,dc=x:1|c|@0.1:2|c"),  # retransmitted copy
        (1, 1, 0, "g1:-4.696E+1|g"),
        (1, 2, 0, "s1:foo bar|s"),
        (1, 3, 0, "t1:3|ms|@foo:4|ms|0.1:5|zz:6|ms"),
    ]
    out = samples(spark, rows).orderBy("packet_id", "line_no", "group_pos").collect()
    assert [(r.line_no, r.group_pos) for r in out] == [(0, 0), (0, 1), (1, 0), (2, 0), (3, 0), (3, 1)]
    a = out[0]
    assert a.name == "a_b" and a.metric_type == "counter" and a.rate == pytest.approx(0.1)
    assert a.tags == {"host": "h1", "dc": "x", "metric_type": "counter"}
    assert out[2].value == pytest.approx(-46.96) and out[2].signed
    assert out[3].member == "foo bar" and out[3].value is None
    assert out[4].rate == 1.0 and out[5].rate == 1.0


def test_rejects_reasons(spark):
    rows = [
        (1, 0, 0, "nocolon"),
        (1, 1, 0, "x:1"),
        (1, 2, 0, "x:1|q"),
        (1, 3, 0, "x:+1|ms"),
        (1, 4, 0, "x:abc|c"),
        (1, 5, 0, "x:1|c:2|zz"),
        (1, 6, 0, ""),
        (1, 7, 0, "ok:1|c"),
        (1, 8, 0, "_e{1,1}:a|b"),
    ]
    out = {r.line_no: r for r in statsd.statsd_rejects(statsd_table(spark, rows)).collect()}
    assert {k: (v.first_bad_group, v.reason) for k, v in out.items()} == {
        0: (0, "no_colon"), 1: (0, "no_pipe"), 2: (0, "bad_type"), 3: (0, "bad_sign"),
        4: (0, "bad_value"), 5: (1, "bad_type"), 6: (0, "no_colon"),
    }
    assert out[6].raw == ""


def test_events(spark):
    rows = [
        (1, 0, 0, "_e{5,4}:ti|le|text|p:low|t:error|h:srv|d:1700000000|#env:prod,live"),
        (1, 1, 0, "_e{50,4}:title|text"),
        (1, 2, 0, "_e{5,4}:title|text|#host:h9"),
    ]
    out = {r.line_no: r for r in statsd.dogstatsd_events(statsd_table(spark, rows)).collect()}
    a = out[0]
    assert (a.ok, a.title, a.text, a.priority, a.alert_type, a.source, a.ts_field) == (
        True, "ti|le", "text", "low", "error", "srv", 1700000000)
    assert a.tags == {"env": "prod", "live": "true"}
    assert out[1].ok is False and out[1].title is None
    assert (out[2].priority, out[2].alert_type, out[2].source) == ("normal", "info", "h9")


def test_tag_enrich_merges_datadog_tags(spark):
    rows = [(1, 0, 0, "my_timer,host=a:3|ms|@0.1|#live,host:localhost")]
    r = samples(spark, rows, datadog_tags=True).collect()[0]
    assert r.tags == {"live": "true", "host": "localhost", "metric_type": "timing"}



def _expanded(vals_rates):
    """Brute force: every value repeated by its StatsD timing weight trunc(1/rate), sorted."""
    out = []
    for v, rate in vals_rates:
        out.extend([v] * (1 if rate <= 0 else math.floor(1.0 / rate)))
    return sorted(out)


def test_parse_then_drop_copies_equals_drop_then_parse(spark, small):
    from metricfold.plans import statsd_jobs
    from metricfold.tables import read_table

    dedup_first = statsd.statsd_samples(statsd.dedup_lines(read_table(spark, small, "statsd_lines")))
    assert sorted(statsd_jobs.samples(spark, small).collect()) == sorted(dedup_first.collect())
    rej_first = statsd.statsd_rejects(statsd.dedup_lines(read_table(spark, small, "statsd_lines")))
    assert sorted(statsd_jobs.rejects(spark, small).collect()) == sorted(rej_first.collect())
