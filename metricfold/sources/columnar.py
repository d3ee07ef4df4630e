"""Prepared bulk inserts: per-table tags with one array per column, loaded as typed rows.

A batch is ``(batch_id, target, tags, ts, n1, n2, n3)`` where the last four
are arrays holding one value per row. A batch whose column arrays differ in
length is rejected whole. Loading is one ``posexplode`` of the zipped arrays
per batch row, so batches are spread over tasks and never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ("ts", "n1", "n2", "n3")


def _reason():
    sizes = [F.size(F.col(c)) for c in COLUMNS]
    unequal = F.lit(False)
    for s in sizes[1:]:
        unequal = unequal | (s != sizes[0])
    missing = F.lit(False)
    for c in COLUMNS:
        missing = missing | F.col(c).isNull()
    return F.when(missing, F.lit("missing_column")).when(unequal, F.lit("unequal_lengths"))


def batch_rejects(batches: DataFrame) -> DataFrame:
    return batches.select("batch_id", "target", _reason().alias("reason")).where(F.col("reason").isNotNull())


def load_batches(batches: DataFrame) -> DataFrame:
    """One typed row per array position of every accepted batch, with the batch's tags."""
    ok = batches.where(_reason().isNull())
    z = ok.select(
        "batch_id", "target", "tags",
        F.posexplode(F.arrays_zip(*[F.col(c) for c in COLUMNS])).alias("row", "v"),
    )
    return z.select(
        "batch_id", "target", "tags", F.col("row").cast("int").alias("row"),
        F.col("v.ts").alias("ts"), F.col("v.n1").alias("n1"), F.col("v.n2").alias("n2"), F.col("v.n3").alias("n3"),
    )
