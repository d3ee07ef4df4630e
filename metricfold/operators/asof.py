"""As-of join: each row with the latest earlier reading of its own key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricfold.functions.timeutil import floor_div


def latest_before(rows: DataFrame, readings: DataFrame, by: list[str], time: str, max_age: int, bucket: int) -> DataFrame:
    """``rows`` with a struct ``reading``: the row of ``readings`` with equal ``by`` and the greatest ``time`` not after the row's.

    ``readings`` has one row per key and time. A reading more than ``max_age``
    before the row is not attached; such rows, and those with a null in ``by``,
    stay with a null. ``time`` is a bigint in both tables.

    Time is cut into buckets of ``bucket``, so the rows of a busy key are sorted
    by many tasks. What a bucket needs from before it is a single reading, which
    a window over the key's buckets carries forward.
    """
    sound = F.lit(True)
    for name in by:
        sound = sound & F.col(name).isNotNull()
    whole = F.struct(*readings.columns)
    none = F.lit(None)
    key = [f"_by{i}" for i in range(len(by))]
    keys = [F.col(name).alias(k) for name, k in zip(by, key)]
    place = [F.col(time).alias("_time"), floor_div(time, bucket).alias("_bucket")]
    events = rows.where(sound).select(*keys, *place, F.struct(*rows.columns).alias("_row"), none.cast(readings.select(whole).schema[0].dataType).alias("_reading")).unionByName(
        readings.where(sound).select(*keys, *place, none.cast(rows.select(F.struct(*rows.columns)).schema[0].dataType).alias("_row"), whole.alias("_reading"))
    )
    in_order = Window.partitionBy(*key, "_bucket").orderBy("_time", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = events.withColumn("_near", F.last("_reading", ignorenulls=True).over(in_order)).where("_row is not null")

    newest = events.groupBy(*key, "_bucket").agg(F.max_by("_reading", F.when(F.col("_reading").isNotNull(), F.col("_time"))).alias("_newest"))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.select(*key, "_bucket", F.last("_newest", ignorenulls=True).over(earlier).alias("_carried"))

    found = near.join(carried, [*key, "_bucket"], "left").withColumn("reading", F.coalesce("_near", "_carried"))
    fresh = F.col("_time") - F.col(f"reading.{time}") <= max_age
    return found.select("_row.*", F.when(fresh, F.col("reading")).alias("reading")).unionByName(rows.where(~sound), allowMissingColumns=True)
