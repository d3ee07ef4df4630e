"""Reading landed tables and locating the shared work folder.

Every job reads its inputs with :func:`read_table` from a folder of Parquet
tables (one ``<name>.parquet`` per table) and writes its outputs under
:func:`work_root`, a folder the cluster shares between executors.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

#: Size of the files that a stream reads in one micro-batch; at least one file is read.
MICRO_BATCH_BYTES = 128 << 20


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Load one landed table ``<root>/<name>.parquet``.

    With ``spread``, a table whose scan yields fewer partitions than the
    cluster's default parallelism (one large file or row group) is
    redistributed round-robin first, so CPU-heavy parsing runs on every
    core. A table landed as many files already splits by itself and is left
    as it is.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame) -> DataFrame:
    """``df``, redistributed round-robin if it has fewer partitions than the cluster's default parallelism."""
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def work_root(spark: SparkSession) -> str:
    """The shared folder that outputs, quarantines and stream checkpoints go to.

    It is the cluster's ``spark.checkpoint.dir``; on a cluster that folder is
    on shared storage, so every executor and a restarted driver see the same
    files. Jobs refuse to run without it rather than fall back to a
    machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that write tables or checkpoints"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """A sub-folder of :func:`work_root` for one job's outputs over the landed folder ``root``.

    Written tables, quarantines, consumer positions and stream checkpoints
    belong to the landed folder they were made from: the same job pointed
    at another folder gets state of its own rather than resuming, skipping
    or returning the first folder's. The folder is named by the landed
    folder's last path part and a hash of its full path.
    """
    src = root.rstrip("/")
    key = f"{posixpath.basename(src) or 'root'}-{hashlib.sha1(src.encode('utf-8')).hexdigest()[:12]}"
    return "/".join([work_root(spark), "metricfold", key, *parts])


def existing_table(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path`` read with its own ``schema``, or None when it has not been written yet.

    Partition values are read as the schema says, so a database named ``007``
    stays text. Any other failure is raised.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
        return None
    return spark.read.schema(schema).parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = 1) -> DataFrame:
    """Read the landed table ``name`` as a file stream.

    A micro-batch takes ``max_files`` files; with None, files of MICRO_BATCH_BYTES
    together. Then the number of micro-batches follows the size of what has landed
    and not its number of files, so that each has work worth its fixed cost.

    A table landed as a folder of files streams the folder, picking up new
    files as they land; a table landed as one file streams its folder
    filtered to that file name.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    limit = ("maxBytesPerTrigger", MICRO_BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.schema(schema).option(*limit)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
