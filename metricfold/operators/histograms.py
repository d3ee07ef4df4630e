"""Merging cumulative histograms and reading quantiles from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.functions.values import parse_number

INFINITY = float("inf")


def merged_histograms(points: DataFrame, by: list[str]) -> DataFrame:
    """One row per ``by`` with ``buckets``, the summed counts of all points by bound, and ``instances``, their number.

    ``points`` have a map ``fields`` from a bound's text to its cumulative count;
    entries whose key is not a number are left out. Buckets are sorted by bound and
    repaired where counts of different instances made a later one smaller. Counts
    are added map-side, so a group of any size is shuffled as a row per bound.
    """
    # The entry without a bound counts the points.
    entries = F.concat(F.array(F.struct(F.lit(None).cast("double").alias("bound"), F.lit(1.0).alias("n"))), F.transform(
        F.filter(F.map_entries("fields"), lambda e: parse_number(e["key"]).isNotNull() & ~F.isnan(parse_number(e["key"]))),
        lambda e: F.struct(parse_number(e["key"]).alias("bound"), e["value"].alias("n")),
    ))
    summed = points.select(*by, F.inline(entries)).groupBy(*by, "bound").agg(F.sum("n").alias("n"))
    whole = summed.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.when(F.col("bound").isNotNull(), F.struct("bound", "n")))).alias("buckets"),
        F.max(F.when(F.col("bound").isNull(), F.col("n"))).cast("bigint").alias("instances"),
    )
    start = F.slice("buckets", 1, 0)
    raised = F.aggregate("buckets", start, lambda done, b: F.concat(done, F.array(
        F.struct(b["bound"].alias("bound"), F.greatest(b["n"], F.try_element_at(done, F.lit(-1))["n"]).alias("n"))
    )))
    return whole.select(*by, raised.alias("buckets"), "instances")


def total_count(buckets: Column) -> Column:
    """The count of the infinite bound; null without one."""
    last = F.try_element_at(buckets, F.lit(-1))
    return F.when(last["bound"] == INFINITY, last["n"])


def quantile(buckets: Column, p: Column) -> Column:
    """The value below which ``p`` percent lie, taken as evenly spread within its bucket.

    The lowest bucket starts at 0. In the infinite bucket it is the greatest
    finite bound. Null for an empty histogram, one without an infinite bound, and
    one without a finite bound.
    """
    total = total_count(buckets)
    at = F.array_position(F.transform(buckets, lambda b: b["n"] * 100 >= p * total), True).cast("int")
    here = F.try_element_at(buckets, at)
    before = F.when(at > 1, F.try_element_at(buckets, at - 1))
    low, below = F.coalesce(before["bound"], F.lit(0.0)), F.coalesce(before["n"], F.lit(0.0))
    inside = low + (here["bound"] - low) * (p * total / 100 - below) / (here["n"] - below)
    highest = F.array_max(F.transform(F.filter(buckets, lambda b: F.abs(b["bound"]) < INFINITY), lambda b: b["bound"]))
    return F.when((total > 0) & highest.isNotNull(), F.when(here["bound"] == INFINITY, highest).otherwise(inside))
