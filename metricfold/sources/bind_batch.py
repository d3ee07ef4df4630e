"""Prepared inserts: batches with one array per column, checked whole and turned into rows.

A batch inserts into the child table ``tbname``, or, where that is null, into the
one that ``tbnames`` gives for each row. ``ts`` is in ms since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUES = ("ts", "current", "voltage", "phase", "note")
#: Most characters in a note, and the range of a voltage.
LONGEST_NOTE, VOLTAGE = 20, (-(2**31), 2**31 - 1)


def _table_names() -> Column:
    """The child table of every row."""
    return F.when(F.col("tbname").isNull(), F.col("tbnames")).otherwise(F.array_repeat("tbname", F.size("ts")))


def reject_reason() -> Column:
    """Why a batch is rejected as a whole; null for a good one."""
    size = F.size("ts")
    unequal = F.col("tbname").isNull() & (F.size("tbnames") != size)
    for name in VALUES[1:]:
        unequal = unequal | (F.size(name) != size)
    return (
        F.when(F.col("tbname").isNull() & F.col("tbnames").isNull() | (F.col("tbname") == ""), "no_table")
        .when(unequal, "unequal_lengths")
        .when(size <= 0, "no_rows")
        .when(F.exists(_table_names(), lambda t: t.isNull() | (t == "")), "no_table")
        .when(F.exists("ts", lambda t: t.isNull()), "no_time")
        .when(F.exists("voltage", lambda v: ~v.between(*VOLTAGE)), "voltage_out_of_range")
        .when(F.exists("note", lambda n: F.length(n) > LONGEST_NOTE), "note_too_long")
    )


def batch_rows(batches: DataFrame) -> DataFrame:
    """One row per array position of each good batch; ``pos`` is the position."""
    good = batches.where(reject_reason().isNull())
    rows = good.select("db", "stable", "batch_id", F.posexplode(F.arrays_zip(_table_names().alias("tbname"), *VALUES)).alias("pos", "v"))
    return rows.select(
        "db", "stable", "v.tbname", F.timestamp_millis("v.ts").alias("ts"), "batch_id", "pos",
        "v.current", F.col("v.voltage").cast("int").alias("voltage"), "v.phase", "v.note",
    )


def first_tags(batches: DataFrame) -> DataFrame:
    """The tags that each child table was first given by a good batch that names it in ``tbname``."""
    given = batches.where(reject_reason().isNull() & F.col("tbname").isNotNull() & F.col("tags").isNotNull())
    return given.groupBy("db", "stable", "tbname").agg(F.min(F.struct("batch_id", "tags")).alias("first"))
