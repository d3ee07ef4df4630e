"""Writing job outputs as Parquet tables in the shared work folder.

Writes are idempotent: a table is replaced whole, or by the partitions the
new data touches, so a job retried after a lost executor or a failed driver
leaves the same table as one clean run.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole table at ``path`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def staged(df: DataFrame, base: str) -> Iterator[DataFrame]:
    """``df`` computed once for several writes: a table in a new folder under ``base``, deleted when the block ends.

    It lies on shared storage, so a lost executor costs no second computation.
    """
    spark = df.sparkSession
    path = f"{base}/staged-{uuid.uuid4().hex}"
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def overwrite_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Rows are placed with :func:`rebalanced`, so files stay few and of even
    size however hot one partition is.
    """
    (
        rebalanced(df, by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def append_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Append ``df`` to the table at ``path`` partitioned by ``by``, placed by :func:`rebalanced`."""
    rebalanced(df, by).write.mode("append").partitionBy(*by).parquet(path)


def rebalanced(df: DataFrame, by: list[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    The REBALANCE hint shuffles on ``by`` and lets adaptive execution split a
    partition value that is too large over several tasks and merge small
    ones, so each table partition gets a few evenly sized files instead of
    one file per task. Each task then sorts by ``by`` and keeps one file open
    at a time.
    """
    return df.hint("rebalance", *by).sortWithinPartitions(*by)


def newest_version(spark: SparkSession, path: str) -> int | None:
    """The greatest n of the finished folders ``<path>/version=<n>``; None without any.

    Spark marks a folder as its last step, so a table written this way is seen
    whole or not at all. A job that changes several tables writes them first and
    then such a table that names their new parts: they take effect together.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((int(f.getPath().getParent().getName().removeprefix("version=")) for f in found or []), default=None)
