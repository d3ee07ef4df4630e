"""Where streaming queries keep their state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STORE = "spark.sql.streaming.stateStore"
_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",  # a commit writes what changed only
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",  # saves a lookup for each write
}


@contextmanager
def on_disk_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so that it may outgrow the executors' memory."""
    before = {k: spark.conf.get(k, None) for k in _ON_DISK}
    for k, v in _ON_DISK.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
