"""Streaming jobs over a table that landed as many small files. All rows are made up for the tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import at
from metricfold.plans import topic_jobs
from metricfold.tables import job_dir


def landed(spark, files=5):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, at(i), "d", "s", 1 + i % 2, "s", None, f"m,host=a v={i} {i}" if i % 2 == 0 else f"put m {1772409600 + i} {i} host=a\nbad") for i in range(20)]
    payloads = spark.createDataFrame(rows, "payload_id bigint, received_at timestamp, db string, source string, protocol int, precision string, ttl_days int, body string")
    payloads.repartition(files, "payload_id").write.parquet(os.path.join(root, "payloads.parquet"))
    feed = spark.range(20).select(F.lit("t").alias("topic"), F.lit(1).alias("vgroup"), F.col("id").alias("offset"))
    feed.repartition(files, "offset").write.parquet(os.path.join(root, "change_feed.parquet"))
    spark.createDataFrame([("g", "t", 1, 5, at(0))], "group_id string, topic string, vgroup int, committed_offset bigint, committed_at timestamp").write.parquet(os.path.join(root, "consumer_commits.parquet"))
    return root


@pytest.mark.parametrize(
    "job, place, count",
    [
        (topic_jobs.topic_resume, ("topics", "resumed", "delivered"), 15),
    ],
)
def test_small_files_are_read_together(spark, job, place, count):
    root = landed(spark)
    rows = job(spark, root).count()
    assert rows > 0 and count in (None, rows)
    batches = [x for x in os.listdir(job_dir(spark, root, *place).removeprefix("file:")) if x.startswith("batch=")]
    assert batches == ["batch=0"]
