"""Request-log summaries: statement classes, per-request rollups and in-flight counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricfold.functions.timeutil import MICROS_PER_SECOND, window_end

SQL_PHASES = ("connect", "query", "fetch")
PREPARED_PHASES = ("prepare", "bind", "exec")
# Statements a policy blocks, and normalized prefixes that free a select from limits.
DEFAULT_REJECT = (r"^\s*drop", r"^\s*alter", r"^\s*delete")
DEFAULT_EXEMPT = ("show", "describe", "selectserver_version")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def statement_class(sql) -> Column:
    """insert, select or other by the first six characters after leading white space, any case."""
    head = F.lower(F.substring(F.regexp_replace(_col(sql), r"^[ \t\r\n]+", ""), 1, 6))
    return F.when(_col(sql).isNull(), F.lit(None)).when(head == "insert", F.lit("insert")).when(
        head == "select", F.lit("select")
    ).otherwise(F.lit("other"))


def normalized_sql(sql) -> Column:
    """The statement with every (Unicode) white-space character removed, lower-cased."""
    return F.lower(F.regexp_replace(_col(sql), r"(?U)\s+", ""))


def sql_requests(log: DataFrame) -> DataFrame:
    """One row per SQL request (qid with connect, query or fetch phases).

    start (earliest started_at), end (latest ended_at, NULL while any phase
    is unfinished), failed, transport, user, ip, source_port, app, sql, class
    and per-phase durations in µs (NULL when that phase is unfinished).
    """
    r = log.where(F.col("phase").isin(*SQL_PHASES))
    dur = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at"))
    g = r.groupBy("qid").agg(
        F.min("started_at").alias("start"),
        F.max("ended_at").alias("_last_end"),
        F.max(F.col("ended_at").isNull().cast("int")).alias("_open"),
        F.max((F.col("result_code") != 0).cast("int")).alias("_failed"),
        F.first("transport", ignorenulls=True).alias("transport"),
        F.first("user", ignorenulls=True).alias("user"),
        F.first("ip", ignorenulls=True).alias("ip"),
        F.first("source_port", ignorenulls=True).alias("source_port"),
        F.first("app", ignorenulls=True).alias("app"),
        F.first("sql", ignorenulls=True).alias("sql"),
        F.sum(F.when(F.col("phase") == "connect", dur)).alias("get_conn_us"),
        F.max(F.when(F.col("phase") == "connect", F.col("ended_at").isNull().cast("int"))).alias("_conn_open"),
        F.sum(F.when(F.col("phase") == "query", dur)).alias("query_us"),
        F.max(F.when(F.col("phase") == "query", F.col("ended_at").isNull().cast("int"))).alias("_query_open"),
        F.sum(F.when(F.col("phase") == "fetch", dur)).alias("fetch_us"),
        F.max(F.when(F.col("phase") == "fetch", F.col("ended_at").isNull().cast("int"))).alias("_fetch_open"),
    )
    finished = F.col("_open") == 0
    return g.select(
        "qid", "start", F.when(finished, F.col("_last_end")).alias("end"),
        (F.col("_failed") == 1).alias("failed"), "transport", "user", "ip", "source_port", "app", "sql",
        statement_class(F.col("sql")).alias("class"),
        F.when(F.col("_conn_open") == 0, F.col("get_conn_us")).alias("get_conn_us"),
        F.when(F.col("_query_open") == 0, F.col("query_us")).alias("query_us"),
        F.when(F.col("_fetch_open") == 0, F.col("fetch_us")).alias("fetch_us"),
    )


def ceil_to_grid(ts, seconds: int) -> Column:
    """The first epoch-aligned grid point at or after ``ts``."""
    step = seconds * MICROS_PER_SECOND
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us + F.pmod(F.lit(step) - F.pmod(us, F.lit(step)), F.lit(step)))


def windowed_rollup(requests: DataFrame, group: list[str], interval: int = 15) -> DataFrame:
    """Per (window_end, group): total, success, fail and in_flight requests.

    A request counts in the window of its start. It is in flight at a
    window end W when it started before W and had not finished by W. Start
    and finish events are first counted per (group, grid point), a table
    whose size is set by the time span rather than the number of requests;
    in-flight counts are running sums over it.
    """
    r = requests.select(
        *group, "end", "failed",
        window_end("start", interval).alias("window_end"),
        F.when(F.col("end").isNotNull(), F.greatest(window_end("start", interval), ceil_to_grid("end", interval))).alias("_fin"),
    )
    started = r.groupBy("window_end", *group).agg(
        F.count(F.lit(1)).alias("total"),
        F.sum((F.col("end").isNotNull() & ~F.col("failed")).cast("long")).alias("success"),
        F.sum(F.col("failed").cast("long")).alias("fail"),
    )
    finished = r.where(F.col("_fin").isNotNull()).groupBy(F.col("_fin").alias("window_end"), *group).agg(
        F.count(F.lit(1)).alias("_done")
    )
    # Summed rather than joined, as requests without SQL text have a null in the group.
    counts = ["total", "success", "fail", "_done"]
    ev = started.unionByName(finished, allowMissingColumns=True).groupBy("window_end", *group).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
    run = Window.partitionBy(*group).orderBy("window_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.select("*", (F.sum("total").over(run) - F.sum("_done").over(run)).alias("in_flight"))
    return ev.where(F.col("total") > 0).select(
        "window_end", *group, "total", "success", "fail",
        F.col("in_flight").cast("bigint").alias("in_flight"),
    )
