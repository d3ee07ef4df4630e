import datetime as dt

from pyspark.sql import functions as F

T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def statsd_table(spark, rows):
    """rows: (packet_id, line_no, seconds after T0, line)."""
    return spark.createDataFrame(
        [(p, n, at(s), "10.0.0.1:8125", line) for p, n, s, line in rows],
        "packet_id bigint, line_no int, received_at timestamp, source string, line string",
    )


def rows_by(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def tags_key(m):
    return tuple(sorted((m or {}).items()))


def sort_tags(df):
    return df.select("*", F.array_sort(F.map_entries("tags")).alias("_tk"))
