"""Minute, hour and day rollups per series, kept right while payloads stream in.

Each micro-batch adds its values to a stored table and computes anew just the
windows that it touches, from all values in them. So a late point, and one that
replaces an earlier value, corrects its own windows and no others, and neither
order nor batching of the payloads matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.functions.timeutil import floor_div
from metricfold.functions.values import is_finite
from metricfold.operators import points as pt
from metricfold.sinks.tables import rebalanced
from metricfold.sources import schemaless
from metricfold.tables import job_dir, spread_rows, stream_table

#: Seconds in the windows of each tier.
TIERS = {"minute": 60, "hour": 3600, "day": 86_400}
SERIES = ["db", "series_id", "field"]
_VALUES = "db string, series_id string, field string, ts_ns bigint, payload_id bigint, pos int, value double, batch bigint, day bigint"
_WINDOW = ["tier", *SERIES, "window_start"]
_ROLLUPS = "tier string, db string, series_id string, field string, window_start timestamp, count bigint, sum double, min double, max double, first double, last double, batch bigint"


def _windows() -> Column:
    """The window of each tier that holds ``ts_ns``."""
    start = lambda s: F.timestamp_seconds(floor_div("ts_ns", s * 10**9) * s)
    return F.inline(F.array(*[F.struct(F.lit(tier).alias("tier"), start(s).alias("window_start")) for tier, s in TIERS.items()]))


def rollups(values: DataFrame) -> DataFrame:
    """One row per tier, series, field and window over the last written value of each time.

    ``values`` have ``payload_id``, ``pos`` and a ``value`` that is null where the
    write was no finite number. Such a write replaces a number, so a window may be
    left with a count of 0.
    """
    last = values.groupBy(*SERIES, "ts_ns").agg(F.max(F.struct("payload_id", "pos", "value"))["value"].alias("value"))
    timed = F.when(F.col("value").isNotNull(), F.struct("ts_ns", "value"))
    return last.select("*", _windows()).groupBy(*_WINDOW).agg(
        F.count("value").alias("count"), F.sum("value").alias("sum"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.min(timed)["value"].alias("first"), F.max(timed)["value"].alias("last"),
    )


def stream_rollups(spark: SparkSession, root: str, max_files: int | None = 1, name: str = "rollups") -> DataFrame:
    """Run the stream over everything available and return the current rollups.

    Both tables get a folder per micro-batch, which a replayed one replaces. Only
    days that a micro-batch touches are read, and of those its own series.
    """
    base = job_dir(spark, root, "stream", name)
    values, rolled = f"{base}/values", f"{base}/rollups"

    def write(batch: DataFrame, batch_id: int) -> None:
        points = pt.with_series(schemaless.mixed_points(spread_rows(batch))).withColumn("value", pt.number())
        points = points.select(*SERIES, "ts_ns", "payload_id", "pos", F.when(is_finite("value"), F.col("value")).alias("value"), floor_div("ts_ns", 86_400 * 10**9).alias("day"))
        rebalanced(points, ["day"]).write.mode("overwrite").partitionBy("day").parquet(f"{values}/batch={batch_id}")
        held = spark.read.schema(_VALUES).parquet(values).where(F.col("batch") <= batch_id)
        mine = held.where(F.col("batch") == batch_id)
        days = F.broadcast(mine.select("day").distinct())  # as many rows as the payloads span days
        near = held.join(days, "day", "left_semi").join(mine.select("day", *SERIES).distinct(), ["day", *SERIES], "left_semi")
        touched = mine.select(*SERIES, _windows()).distinct()
        rollups(near).join(touched, _WINDOW, "left_semi").write.mode("overwrite").parquet(f"{rolled}/batch={batch_id}")

    query = stream_table(spark, root, "payloads", max_files).writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    stored = spark.read.schema(_ROLLUPS).parquet(rolled)
    facts = [c for c in stored.columns if c not in (*_WINDOW, "batch")]
    newest = stored.groupBy(*_WINDOW).agg(F.max(F.struct("batch", *facts)).alias("now"))
    return newest.where("now.count > 0").select(*_WINDOW, *[f"now.{c}" for c in facts])
