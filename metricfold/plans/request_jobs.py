"""Request-log jobs: statement classes and policies, rollups, audits and top-k."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricfold.functions.timeutil import utc_day, window_end
from metricfold.operators import requests as rq
from metricfold.tables import job_dir, read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "request_log")


def statements(spark: SparkSession, root: str) -> DataFrame:
    log = _log(spark, root).where(F.col("sql").isNotNull()).select("qid", "sql").distinct()
    return log.select("qid", "sql", rq.statement_class("sql").alias("class"), rq.normalized_sql("sql").alias("normalized"))


def statement_classify(spark: SparkSession, root: str) -> DataFrame:
    return statements(spark, root).select("qid", "class", "normalized")


def statement_policy_audit(
    spark: SparkSession, root: str, reject=rq.DEFAULT_REJECT, exempt=rq.DEFAULT_EXEMPT
) -> DataFrame:
    s = statements(spark, root)
    hit = F.lit(False)
    for p in reject:
        hit = hit | F.col("sql").rlike("(?i)" + p)
    exempted = F.lit(False)
    for e in exempt:
        exempted = exempted | F.col("normalized").startswith(e)
    return s.select(
        "qid", "class",
        ((F.col("class") != "insert") & hit).alias("rejected"),
        ((F.col("class") == "select") & ~exempted).alias("limited"),
    )


def request_rollup(spark: SparkSession, root: str, interval: int = 15) -> DataFrame:
    return rq.windowed_rollup(rq.sql_requests(_log(spark, root)), ["transport", "class"], interval)


def user_request_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of request start and user: requests, failed and unfinished (all phases)."""
    g = _log(spark, root).groupBy("qid").agg(
        F.min("started_at").alias("start"),
        F.first("user").alias("user"),
        F.max((F.col("result_code") != 0).cast("int")).alias("failed"),
        F.max(F.col("ended_at").isNull().cast("int")).alias("open"),
    )
    return g.groupBy(utc_day("start").alias("day"), "user").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.sum("open").cast("bigint").alias("unfinished"),
    )


def ingest_rollup(spark: SparkSession, root: str, interval: int = 15) -> DataFrame:
    w = _log(spark, root).where(F.col("phase") == "write")
    rc0 = F.col("result_code") == 0
    return w.groupBy(window_end("started_at", interval).alias("window_end"), "endpoint").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum((rc0 & F.col("ended_at").isNotNull()).cast("long")).alias("success"),
        F.sum((~rc0).cast("long")).alias("fail"),
        F.sum(F.col("ended_at").isNull().cast("long")).alias("in_flight"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("affected_rows").cast("bigint").alias("affected"),
    )


def _period(df: DataFrame, col: str, start: str | None, end: str | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col(col) >= F.lit(dt.datetime.fromisoformat(start)))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(dt.datetime.fromisoformat(end)))
    return df


def audit_records(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    r = _period(rq.sql_requests(_log(spark, root)), "start", start, end)
    return r.select(
        "qid", "sql", "user", "ip", "source_port", "app",
        F.col("start").alias("receive_time"), F.col("end").alias("free_time"),
        "get_conn_us", "query_us", "fetch_us",
        F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end")).alias("total_us"),
        "class",
    )


def query_audit(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Audit record per SQL query of the period, also written as CSV files under the work folder."""
    out = audit_records(spark, root, start, end).drop("class")
    path = job_dir(spark, root, "audit", "queries")
    out.write.mode("overwrite").option("header", True).csv(path)
    return out


def prepared_audit(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """One record per prepare, bind or exec row of the period, written as CSV files too."""
    log = _log(spark, root).where(F.col("phase").isin(*rq.PREPARED_PHASES))
    per_q = Window.partitionBy("qid")
    stmt = F.first(F.when(F.col("phase") == "prepare", F.col("stmt")), ignorenulls=True).over(per_q)
    dur = F.coalesce(F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")), F.lit(-1))
    # The statement comes from the prepare row, which may lie before the period.
    out = _period(log.withColumn("_stmt", stmt), "started_at", start, end).select(
        "log_id", "qid", F.col("phase").alias("action"), F.col("_stmt").alias("stmt"), "result_code",
        dur.cast("bigint").alias("duration_us"), F.col("bind_data").alias("data"),
    )
    path = job_dir(spark, root, "audit", "prepared")
    out.write.mode("overwrite").option("header", True).csv(path)
    return out


def slow_query_top(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k slowest finished queries of each UTC day, ties to the smaller qid.

    ``row_number() <= k`` lets Spark keep each task's k best rows per day
    before the shuffle, so a day moves at most k rows per task.
    """
    a = audit_records(spark, root).where(F.col("free_time").isNotNull())
    a = a.select("qid", "total_us", "class", utc_day("receive_time").alias("day"))
    w = Window.partitionBy("day").orderBy(F.col("total_us").desc(), F.col("qid").asc())
    return a.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), "qid", "total_us", "class"
    )


def failed_request_breakdown(spark: SparkSession, root: str) -> DataFrame:
    log = _log(spark, root).select("qid", "endpoint", "result_code", utc_day("started_at").alias("day"))
    fails = log.where(F.col("result_code") != 0).groupBy("day", "endpoint", "result_code").agg(
        F.count_distinct("qid").alias("failures")
    )
    all_q = log.groupBy("day", "endpoint").agg(F.count_distinct("qid").alias("_all"))
    return fails.join(all_q, ["day", "endpoint"]).select(
        "day", "endpoint", "result_code", "failures", (F.col("failures") / F.col("_all")).alias("share")
    )


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests.
INGEST_ROLLUP_SQL = """
SELECT make_timestamp((floor(epoch_us(started_at) / 15000000) * 15000000 + 15000000)::BIGINT) AS window_end,
       endpoint,
       count(*) AS total,
       sum(CASE WHEN result_code = 0 AND ended_at IS NOT NULL THEN 1 ELSE 0 END) AS success,
       sum(CASE WHEN result_code <> 0 THEN 1 ELSE 0 END) AS fail,
       sum(CASE WHEN ended_at IS NULL THEN 1 ELSE 0 END) AS in_flight,
       sum("rows") AS "rows",
       sum(affected_rows) AS affected
FROM request_log WHERE phase = 'write'
GROUP BY ALL
"""

FAILED_REQUEST_BREAKDOWN_SQL = """
WITH l AS (SELECT qid, endpoint, result_code, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day FROM request_log),
f AS (SELECT day, endpoint, result_code, count(DISTINCT qid) AS failures FROM l WHERE result_code <> 0 GROUP BY ALL),
a AS (SELECT day, endpoint, count(DISTINCT qid) AS n FROM l GROUP BY ALL)
SELECT f.day, f.endpoint, f.result_code, f.failures, f.failures / a.n AS share
FROM f JOIN a USING (day, endpoint)
"""

USER_REQUEST_ROLLUP_SQL = """
WITH q AS (
  SELECT qid, min(started_at) AS start, first("user") AS "user",
         max(CASE WHEN result_code <> 0 THEN 1 ELSE 0 END) AS failed,
         max(CASE WHEN ended_at IS NULL THEN 1 ELSE 0 END) AS open
  FROM request_log GROUP BY qid
)
SELECT CAST(start AT TIME ZONE 'UTC' AS DATE) AS day, "user", count(*) AS requests,
       sum(failed) AS failed, sum(open) AS unfinished
FROM q GROUP BY ALL
"""

# Leading white space a statement's class skips, and every (Unicode) white-space character the
# normalized form drops, as RE2 classes.
_SQL_CLASS = r"""CASE WHEN sql IS NULL THEN NULL
            WHEN lower(substr(regexp_replace(sql, '^[ \t\r\n]+', ''), 1, 6)) = 'insert' THEN 'insert'
            WHEN lower(substr(regexp_replace(sql, '^[ \t\r\n]+', ''), 1, 6)) = 'select' THEN 'select'
            ELSE 'other' END"""

STATEMENT_CLASSIFY_SQL = rf"""
SELECT DISTINCT qid, {_SQL_CLASS} AS class,
       lower(regexp_replace(sql, '[\t\n\x0B\f\r\x{{85}}\p{{Z}}]+', '', 'g')) AS normalized
FROM request_log WHERE sql IS NOT NULL
"""

QUERY_AUDIT_SQL = r"""
SELECT qid, sql, "user", ip, source_port, app, receive_time, free_time, get_conn_us, query_us, fetch_us,
       epoch_us(free_time) - epoch_us(receive_time) AS total_us
FROM (
  SELECT qid, any_value(sql) AS sql, any_value("user") AS "user", any_value(ip) AS ip,
         any_value(source_port) AS source_port, any_value(app) AS app,
         min(started_at) AS receive_time,
         CASE WHEN bool_or(ended_at IS NULL) THEN NULL ELSE max(ended_at) END AS free_time,
         CASE WHEN bool_or(phase = 'connect' AND ended_at IS NULL) THEN NULL
              ELSE sum(CASE WHEN phase = 'connect' THEN epoch_us(ended_at) - epoch_us(started_at) END) END AS get_conn_us,
         CASE WHEN bool_or(phase = 'query' AND ended_at IS NULL) THEN NULL
              ELSE sum(CASE WHEN phase = 'query' THEN epoch_us(ended_at) - epoch_us(started_at) END) END AS query_us,
         CASE WHEN bool_or(phase = 'fetch' AND ended_at IS NULL) THEN NULL
              ELSE sum(CASE WHEN phase = 'fetch' THEN epoch_us(ended_at) - epoch_us(started_at) END) END AS fetch_us
  FROM request_log WHERE phase IN ('connect', 'query', 'fetch') GROUP BY qid
)
"""

SLOW_QUERY_TOP_SQL = rf"""
WITH r AS (
  SELECT qid, min(started_at) AS receive_time, max(ended_at) AS free_time,
         bool_or(ended_at IS NULL) AS open, any_value(sql) AS sql
  FROM request_log WHERE phase IN ('connect', 'query', 'fetch') GROUP BY qid
), a AS (
  SELECT qid, CAST(receive_time AT TIME ZONE 'UTC' AS DATE) AS day,
         epoch_us(free_time) - epoch_us(receive_time) AS total_us, {_SQL_CLASS} AS class
  FROM r WHERE NOT open
), ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY total_us DESC, qid) AS INTEGER) AS rank,
         qid, total_us, class
  FROM a
)
SELECT * FROM ranked WHERE rank <= 20
"""

# In flight at a window end W, stated directly: same transport and class, started before W, not
# finished by W.
REQUEST_ROLLUP_SQL = rf"""
WITH q AS (
  SELECT qid, min(started_at) AS start,
         CASE WHEN bool_or(ended_at IS NULL) THEN NULL ELSE max(ended_at) END AS finish,
         bool_or(result_code <> 0) AS failed, any_value(transport) AS transport, any_value(sql) AS sql
  FROM request_log WHERE phase IN ('connect', 'query', 'fetch') GROUP BY qid
), r AS (
  SELECT start, finish, failed, transport, {_SQL_CLASS} AS class,
         make_timestamp((floor(epoch_us(start) / 15000000) * 15000000 + 15000000)::BIGINT) AS window_end
  FROM q
), w AS (
  SELECT window_end, transport, class, count(*) AS total,
         sum(CASE WHEN finish IS NOT NULL AND NOT failed THEN 1 ELSE 0 END) AS success,
         sum(CASE WHEN failed THEN 1 ELSE 0 END) AS fail
  FROM r GROUP BY ALL
)
SELECT w.window_end, w.transport, w.class, w.total, w.success, w.fail,
       (SELECT count(*) FROM r
        WHERE r.transport IS NOT DISTINCT FROM w.transport AND r.class IS NOT DISTINCT FROM w.class
          AND r.start < w.window_end AND (r.finish IS NULL OR r.finish > w.window_end)) AS in_flight
FROM w
"""

PREPARED_AUDIT_SQL = r"""
WITH p AS (SELECT qid, any_value(stmt) AS stmt FROM request_log WHERE phase = 'prepare' GROUP BY qid)
SELECT l.log_id, l.qid, l.phase AS action, p.stmt, l.result_code,
       coalesce(epoch_us(l.ended_at) - epoch_us(l.started_at), -1) AS duration_us, l.bind_data AS data
FROM request_log l LEFT JOIN p USING (qid)
WHERE l.phase IN ('prepare', 'bind', 'exec')
"""
