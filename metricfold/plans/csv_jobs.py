"""CSV upload jobs over ``csv_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.sinks.tables import replace_table
from metricfold.sources import csv_schema, csv_upload
from metricfold.tables import existing_table, job_dir, read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """csv_lines; each (upload_id, line_no) is one line."""
    return read_table(spark, root, "csv_lines", spread=True)


def csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Load accepted uploads into their target tables; quarantine rejected ones.

    Uploads already loaded or quarantined are skipped, so a rerun appends
    nothing. Rows are appended partitioned by target. Returns this input's
    rows read back from the table.
    """
    base = job_dir(spark, root, "csv")
    rows_path, rej_path = f"{base}/rows", f"{base}/rejects"
    src = _lines(spark, root)
    rows_schema = "upload_id bigint, line_no int, ts timestamp, n1 int, n2 double, n3 binary, target string"
    todo = src
    for path, schema in ((rows_path, rows_schema), (rej_path, "upload_id bigint")):
        held = existing_table(spark, path, schema)
        if held is not None:
            todo = todo.join(held.select("upload_id").distinct(), "upload_id", "left_anti")
    judged = csv_upload.judged_uploads(todo).persist()
    try:
        rej = judged.where(F.col("reason").isNotNull()).groupBy("upload_id").agg(
            F.first("target").alias("target"), F.count(F.lit(1)).alias("lines"), F.first("reason").alias("reason")
        )
        rej.write.mode("append").parquet(rej_path)
        ok = judged.where(F.col("reason").isNull()).select("upload_id", "line_no", "target", "ts", "n1", "n2", "n3")
        ok.write.mode("append").partitionBy("target").parquet(rows_path)
    finally:
        judged.unpersist()
    out = spark.read.schema(rows_schema).parquet(rows_path).join(src.select("upload_id").distinct(), "upload_id", "left_semi")
    return out.select("upload_id", "line_no", "target", "ts", "n1", "n2", "n3")


def typed_coerce(spark: SparkSession, root: str) -> DataFrame:
    return csv_upload.coerced(_lines(spark, root))


def csv_schema_load(spark: SparkSession, root: str, schemas=csv_schema.DEFAULT_SCHEMAS) -> DataFrame:
    """Load uploads into targets that each have columns of their own.

    Rejected uploads are written with their reason, and rows are written by
    target. Each run replaces both tables.
    """
    base = job_dir(spark, root, "csv_schema")
    judged = csv_schema.judged_by_schema(_lines(spark, root), schemas)
    rejects = judged.where("reason is not null").groupBy("upload_id", "target", "reason").agg(F.count("*").alias("lines"))
    replace_table(rejects, f"{base}/rejects")
    rows = judged.where("reason is null").drop("reason")
    rows.write.mode("overwrite").partitionBy("target").parquet(f"{base}/rows")
    return spark.read.schema(rows.schema).parquet(f"{base}/rows").select(*rows.columns)
