"""Intermediate tables in the cluster's shared folder, and bounded samples."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.tables import work_root

#: Most rows of a table that is sent to every executor; at some 50 bytes a row this takes 25 MB.
BROADCAST_ROWS = 500_000
_WRITTEN: set[str] = set()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under ``spark.checkpoint.dir`` and return the table read back.

    What follows reads the files instead of computing ``df`` again, also after
    an executor is lost.
    """
    path = f"{work_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _WRITTEN.add(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(df: DataFrame) -> None:
    """Delete a table that :func:`stored` wrote in this run, once nothing reads it any more."""
    path = getattr(df, "stored_at", None)
    if path in _WRITTEN:
        _WRITTEN.remove(path)
        folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def sent_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it is counted to have few rows, else as it is for a join by shuffle.

    It is meant for stored tables of narrow rows that are joined to documents,
    whose texts then stay where they are.
    """
    return F.broadcast(df) if df.count() <= rows else df


def folded(items: Column, start: Column, step: Callable[[Column, Column], Column], listed: str, block: int = 256) -> Column:
    """``F.aggregate`` for a state whose array field ``listed`` grows with the items.

    Appending copies the array, so items are folded in blocks with arrays of their
    own, and only finished blocks are appended to the whole: long arrays cost little
    more than in proportion to their length. ``step`` must only append to the array.
    """

    def blocks(whole: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(whole) - 1, F.lit(0)), F.lit(block)), lambda at: F.slice(whole, at + 1, block))

    def whole_block(state: Column, part: Column) -> Column:
        own = F.aggregate(part, state.withField(listed, F.slice(state[listed], 1, 0)), step)
        return own.withField(listed, F.concat(state[listed], own[listed]))

    # An array of one element binds ``items`` to a name, so that it is computed once.
    return F.transform(F.array(items), lambda whole: F.aggregate(blocks(whole), start, whole_block)[listed])[0]


def sampled(df: DataFrame, group: Column, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of each group, picked by a hash of ``key``; all rows of smaller groups.

    Group sizes are counted first (a table with a row per group), so the pick is
    a filter and no text is shuffled. Reruns pick the same rows.
    """
    sizes = {r[0]: r[1] for r in df.groupBy(group.alias("g")).count().collect()}
    share = F.lit(0.0)
    for value, count in sizes.items():
        share = F.when(group.eqNullSafe(F.lit(value)), F.lit(rows / count)).otherwise(share)
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))
