"""StatsD jobs over the landed ``statsd_lines`` table.

Each function takes a session and the folder of landed tables and returns a
DataFrame; the ones that write (quarantine, flushed points) write under the
session's shared work folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.functions.timeutil import utc_day
from metricfold.functions.names import DEFAULT_TEMPLATES, bucket_of, converted_name, template_split, upstream_name
from metricfold.operators import statsd_agg
from metricfold.sinks.tables import overwrite_partitions, replace_table, staged
from metricfold.sources import statsd
from metricfold.tables import job_dir, read_table


def lines(spark: SparkSession, root: str) -> DataFrame:
    """statsd_lines with retransmitted copies removed."""
    return statsd.dedup_lines(read_table(spark, root, "statsd_lines"))


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """statsd_lines as landed, copies included, spread over the cluster when read as few partitions."""
    return read_table(spark, root, "statsd_lines", spread=True)


# Parsing runs where the lines are read, before any shuffle, so the
# regular-expression work has the scan's parallelism; retransmitted copies
# (identical rows, about 1%) are parsed too and dropped afterwards by the
# parsed row's key, which leaves exactly the rows parsing the de-duplicated
# lines would give. De-duplicating first would put the parsing behind a
# shuffle that adaptive execution may coalesce into few tasks.
LINE_KEY = ["packet_id", "line_no"]
SAMPLE_KEY = ["packet_id", "line_no", "group_pos"]


def samples(spark: SparkSession, root: str, datadog_tags: bool = False) -> DataFrame:
    """Typed samples of the de-duplicated lines."""
    return statsd.statsd_samples(landed_lines(spark, root), datadog_tags).dropDuplicates(SAMPLE_KEY)


def rejects(spark: SparkSession, root: str, datadog_tags: bool = False) -> DataFrame:
    """Rejected lines or line tails of the de-duplicated lines."""
    return statsd.statsd_rejects(landed_lines(spark, root), datadog_tags).dropDuplicates(LINE_KEY)


def statsd_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed samples, one per valid value group, in arrival order."""
    return samples(spark, root).select(*statsd.SAMPLE_COLUMNS).orderBy("packet_id", "line_no", "group_pos")


def statsd_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of unparsable lines, written to the work folder and read back."""
    out = rejects(spark, root)
    return replace_table(out, job_dir(spark, root, "statsd", "rejects"))


def statsd_counter(spark: SparkSession, root: str) -> DataFrame:
    return statsd_agg.statsd_counter(samples(spark, root))


def statsd_gauge(spark: SparkSession, root: str) -> DataFrame:
    return statsd_agg.statsd_gauge(samples(spark, root))


def statsd_set(spark: SparkSession, root: str) -> DataFrame:
    return statsd_agg.statsd_set(samples(spark, root))


def statsd_timing(spark: SparkSession, root: str) -> DataFrame:
    return statsd_agg.statsd_timing(samples(spark, root))


def statsd_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return statsd_agg.statsd_percentiles(samples(spark, root))


def statsd_distribution(spark: SparkSession, root: str) -> DataFrame:
    return statsd_agg.statsd_distribution(samples(spark, root))


def statsd_flush(spark: SparkSession, root: str) -> DataFrame:
    """The StatsD job: de-duplicate, quarantine rejects, flush 5-second points, write by day.

    Points are written to ``points`` partitioned by UTC day with dynamic
    partition overwrite, so a rerun over the same input replaces each day it
    touches with the same rows and leaves the table unchanged.
    """
    replace_table(rejects(spark, root), job_dir(spark, root, "statsd", "rejects"))
    points = statsd_agg.flush_points(samples(spark, root))
    path = job_dir(spark, root, "statsd", "points")
    overwrite_partitions(points.select("*", utc_day("window_end").alias("day")), path, ["day"])
    return spark.read.parquet(path).select("window_end", "name", "tags", "fields")


def dogstatsd_events(spark: SparkSession, root: str) -> DataFrame:
    return statsd.dogstatsd_events(landed_lines(spark, root)).dropDuplicates(LINE_KEY)


def tag_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Samples with DogStatsD ``#`` tags merged over the bucket's inline tags."""
    return samples(spark, root, datadog_tags=True).select("packet_id", "line_no", "group_pos", "tags")


def distinct_buckets(spark: SparkSession, root: str) -> DataFrame:
    ln = read_table(spark, root, "statsd_lines")
    return ln.where(~statsd.is_event(F.col("line"))).select(bucket_of("line").alias("bucket")).distinct()


def metric_name_normalize(spark: SparkSession, root: str) -> DataFrame:
    b = distinct_buckets(spark, root)
    return b.select("bucket", upstream_name("bucket").alias("upstream"), converted_name("bucket").alias("converted"))


def template_extract(spark: SparkSession, root: str, templates=DEFAULT_TEMPLATES) -> DataFrame:
    b = distinct_buckets(spark, root)
    return b.select("bucket", template_split("bucket", templates).alias("t")).select(
        "bucket", "t.measurement", "t.field", "t.tags"
    )


def statsd_set_approx(spark: SparkSession, root: str) -> DataFrame:
    return statsd_agg.statsd_set_approx(samples(spark, root))


def statsd_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return statsd_agg.statsd_percentiles_approx(samples(spark, root))


def statsd_idle_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Counters that expire when idle. Their sums per window are written as a table, so lines are parsed once."""
    counters = statsd.statsd_samples(landed_lines(spark, root)).where(F.col("metric_type") == "counter").dropDuplicates(SAMPLE_KEY)
    windows = replace_table(statsd_agg.counter_windows(counters), job_dir(spark, root, "statsd", "counter_windows"))
    return statsd_agg.idle_expiry(windows)


def statsd_cumulative(
    spark: SparkSession, root: str, interval: int = 3600, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Carried state of every key at every flush; the output has a row per key and flush, so pick a coarse interval or a range.

    The windows that have samples are written as a table, from samples parsed once.
    """
    base = job_dir(spark, root, "statsd")
    with staged(samples(spark, root), base) as once:
        last = statsd_agg.last_flush(once, interval)
        windows = replace_table(statsd_agg.window_state(once, interval), f"{base}/windows_{interval}")
    return statsd_agg.at_every_flush(statsd_agg.carried_state(windows), last, interval, start, end)


def statsd_template_flush(spark: SparkSession, root: str, templates=DEFAULT_TEMPLATES, ps=statsd_agg.DEFAULT_PERCENTILES) -> DataFrame:
    """StatsD flush with name templates, DogStatsD tags and percentiles.

    Buckets that a template maps to fields of one measurement become one point.
    Rejected lines and the points are written as tables.
    """
    replace_table(rejects(spark, root, True), job_dir(spark, root, "statsd", "template_rejects"))
    parsed = statsd.statsd_samples(landed_lines(spark, root), True, tuple(templates)).where(F.col("metric_type") != "distribution")
    with staged(parsed.dropDuplicates(SAMPLE_KEY), job_dir(spark, root, "statsd")) as once:  # points and percentiles both read them
        return replace_table(statsd_agg.field_points(once, ps), job_dir(spark, root, "statsd", "template_points"))
