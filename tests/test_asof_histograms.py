"""As-of joins against brute force, and quantiles of merged histograms by hand. All values are made up for the tests."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from metricfold.operators.asof import latest_before
from metricfold.operators.histograms import merged_histograms, quantile, total_count


def test_latest_before_matches_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["x", "x", "x", "X", "é ", None]), rng.randrange(-50, 400)) for i in range(300)]
    readings = sorted({(rng.choice(["x", "X", "é ", None]), rng.randrange(-50, 400)) for _ in range(60)}, key=str)
    readings = [(site, t, n) for n, (site, t) in enumerate(readings)]
    got = latest_before(
        spark.createDataFrame(rows, "id int, site string, t bigint"), spark.createDataFrame(readings, "site string, t bigint, value int"), ["site"], "t", max_age=40, bucket=25
    )
    want = {}
    for i, site, t in rows:
        near = [(r[1], r[2]) for r in readings if site is not None and r[0] == site and t - 40 <= r[1] <= t]
        want[i] = max(near)[1] if near else None
    assert {r["id"]: r["reading"] and r["reading"]["value"] for r in got.collect()} == want
    assert len(want) == got.count() and None in want.values()


def values_of(spark, histograms, *ps):
    points = spark.createDataFrame([("g", {k: float(v) for k, v in h.items()}) for h in histograms], "g string, fields map<string,double>")
    merged = merged_histograms(points, ["g"])
    return merged.select(*[quantile(F.col("buckets"), F.lit(p)) for p in ps], total_count(F.col("buckets")), "instances").first()


def test_quantiles_of_merged_histograms(spark):
    one = {"0.5": 10, "1": 30, "1e+01": 40, "+Inf": 50, "sum": 99, "count": 50}
    assert tuple(values_of(spark, [one], 20, 50, 70, 99)) == (0.5, 0.875, 5.5, 10.0, 50.0, 1)
    # The second instance lacks a bound, so the merged counts fall at 1 and are raised to those of 0.5.
    assert tuple(values_of(spark, [one, {"0.5": 30, "+Inf": 50}], 40, 80)) == (0.5, 10.0, 100.0, 2)


@pytest.mark.parametrize("histogram, total", [({"1": 0, "+Inf": 0}, 0.0), ({"1": 5}, None), ({"+Inf": 5}, 5.0), ({"sum": 1, "count": 2}, None)])
def test_histograms_without_quantiles(spark, histogram, total):
    assert tuple(values_of(spark, [histogram], 50)) == (None, total, 1)
