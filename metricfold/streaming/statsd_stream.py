"""Streaming StatsD flush: tumbling windows over ``statsd_lines`` read as a stream.

Retransmitted lines are dropped within the watermark, and per-(window, key)
aggregates are kept in the state store. A window is appended to the flushed
table once, when the watermark passes its end, and its state is then freed. The
aggregates are order-aware folds (gauges apply samples in arrival order), so the
result equals the batch flush.

State holds the samples of windows that are still open, so its size follows the
delay and not the stream's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.operators.statsd_agg import TIMING_FIELDS, TIMING_TYPES, counter_contribution, flush_points, timing_weight
from metricfold.sources import statsd
from metricfold.streaming.state_store import on_disk_state
from metricfold.tables import job_dir, read_table, stream_table

WATERMARK = "10 minutes"


def window_aggregates(samples: DataFrame, interval: int = 5) -> DataFrame:
    """Per (window_end, name, tag_key): the partial state every metric type needs."""
    mt = F.col("metric_type")
    s = samples.where(mt != "distribution").select(
        "*",
        F.array_sort(F.map_entries("tags")).alias("tag_key"),
        F.when(mt.isin(*TIMING_TYPES), timing_weight()).alias("w"),
    ).where(~mt.isin(*TIMING_TYPES) | F.col("w").isNotNull())
    seq = F.struct("packet_id", "line_no", "group_pos")
    # F.window keeps the watermark of received_at, which closes windows and frees their state.
    return s.groupBy(F.window("received_at", f"{interval} seconds").alias("window"), "name", "tag_key").agg(
        F.first("metric_type").alias("metric_type"),
        F.sum(F.when(mt == "counter", counter_contribution())).alias("_counter"),
        F.collect_list(F.when(mt == "gauge", F.struct(seq.alias("seq"), F.col("signed"), F.col("value")))).alias("_gauge"),
        F.collect_set(F.when(mt == "set", F.col("member"))).alias("_members"),
        F.collect_list(F.when(mt.isin(*TIMING_TYPES), F.struct(F.col("w"), F.col("value")))).alias("_timings"),
    )


def _gauge_value(g: Column) -> Column:
    """Apply gauge samples in arrival order from 0: absolute values replace, signed ones add."""
    ordered = F.array_sort(g)
    return F.aggregate(
        ordered, F.lit(0.0), lambda acc, x: F.when(x["signed"], acc + x["value"]).otherwise(x["value"])
    )


def fields_of(aggs: DataFrame) -> DataFrame:
    """The flushed point of each (window, key): ``fields`` as in the batch flush."""
    t = F.col("_timings")
    count = F.aggregate(t, F.lit(0).cast("bigint"), lambda a, x: a + x["w"])
    total = F.aggregate(t, F.lit(0.0), lambda a, x: a + x["w"] * x["value"])
    df = aggs.select("*", count.alias("_n"), total.alias("_sum"))
    mean = F.col("_sum") / F.col("_n")
    var = F.aggregate(t, F.lit(0.0), lambda a, x: a + x["w"] * (x["value"] - mean) * (x["value"] - mean)) / F.col("_n")
    vals = F.transform(t, lambda x: x["value"])
    timing = {
        "mean": mean, "stddev": F.sqrt(F.greatest(var, F.lit(0.0))), "sum": F.col("_sum"),
        "upper": F.array_max(vals), "lower": F.array_min(vals), "count": F.col("_n").cast("double"),
    }
    mtype = F.col("metric_type")
    fields = (
        F.when(mtype == "counter", F.create_map(F.lit("value"), F.col("_counter").cast("double")))
        .when(mtype == "gauge", F.create_map(F.lit("value"), _gauge_value(F.col("_gauge"))))
        .when(mtype == "set", F.create_map(F.lit("value"), F.size("_members").cast("double")))
        .otherwise(F.create_map(*[x for f in TIMING_FIELDS for x in (F.lit(f), timing[f])]))
    )
    return df.select(F.col("window.end").alias("window_end"), "name", F.map_from_entries("tag_key").alias("tags"), fields.alias("fields"))


def stream_flush(
    spark: SparkSession, root: str, interval: int = 5, delay: str = "1 day", max_files: int | None = 1, name: str = "statsd_window"
) -> DataFrame:
    """Run the streaming flush over everything available and return the flushed table.

    Lines that arrive more than ``delay`` behind the newest one may be dropped,
    so it should exceed the disorder of arrival. Windows still open when the input
    ends stay in the stream's state for later runs; the returned table has them
    as a batch flush of the lines after the last closed window.
    """
    base = job_dir(spark, root, "stream", name)
    lines = (
        stream_table(spark, root, "statsd_lines", max_files)
        .withWatermark("received_at", delay)
        .dropDuplicatesWithinWatermark(["packet_id", "line_no"])
    )
    closed = fields_of(window_aggregates(statsd.statsd_samples(lines), interval))
    with on_disk_state(spark):
        q = (
            closed.writeStream.outputMode("append").format("parquet")
            .option("path", f"{base}/closed")
            .option("checkpointLocation", f"{base}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
    done = spark.read.schema(closed.schema).parquet(f"{base}/closed")
    last = done.agg(F.max("window_end")).first()[0]
    rest = read_table(spark, root, "statsd_lines")
    if last is not None:
        rest = rest.where(F.col("received_at") >= F.lit(last))
    return done.unionByName(flush_points(statsd.statsd_samples(statsd.dedup_lines(rest)), interval))
