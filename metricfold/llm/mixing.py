"""Mixing sources to target weights by entropy balancing.

Each document gets the rate closest to its prior (in relative entropy, weighted
by size) such that every source gives its target number of tokens. The solution
is an exponential tilt per source, capped per document; Newton steps on the
convex dual find the tilts, each step one distributed sum over the corpus.
Rates are then rounded into whole copies such that every source stays near its
target.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricfold.llm.workspace import sent_if_small, stored

#: Documents of one source are rounded in groups of about this many.
ROUNDED_TOGETHER = 4000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float = 3.0) -> DataFrame:
    """``source, source_size, target``: shares of all tokens by weight, capped at ``most`` times a source's size.

    ``sizes`` has a row per source. Sources take the weights in turn, in order of
    code points with null last. What a capped source leaves goes to the others by
    weight, until none is above its cap: all uncapped sources then get the same
    amount per weight, and it is found from running sums over the caps per weight.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int")))
    rows = rows.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    fills = everything.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    rows = rows.withColumns({
        "rest": F.sum("source_size").over(everything) - F.sum("cap").over(fills) + F.col("cap"),
        "open": F.sum("weight").over(everything) - F.sum("weight").over(fills) + F.col("weight"),
    })
    # With all sources before this one capped, the rest shares evenly by weight; the first one that is not capped sets the level.
    level = F.min(F.when(F.col("rest") * F.col("weight") <= F.col("cap") * F.col("open") * (1 + 1e-12), F.struct(F.col("cap") / F.col("weight"), F.col("rest") / F.col("open")))).over(everything)
    level = F.coalesce(level["col2"], F.lit(float("inf")))
    return rows.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def tilts(cells: DataFrame, targets: DataFrame, most: float, tolerance: float = 1e-6, steps: int = 50) -> DataFrame:
    """``source, tilt`` such that the tokens of a source, each at rate ``min(most, prior * exp(tilt))``, sum to its target.

    ``cells`` holds tokens by source and prior. Newton's method starts at the
    uncapped solution and works on all sources at once. Only the largest relative
    error reaches the driver. Sources whose target is out of reach stay at the cap.
    """
    start = cells.groupBy("source").agg(F.sum(F.col("tokens") * F.col("prior")).alias("base")).alias("c")
    state = start.join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
    state = stored(state.select("c.source", "target", F.when((F.col("base") > 0) & (F.col("target") > 0), F.log(F.col("target") / F.col("base"))).otherwise(0.0).alias("tilt")), "tilts")
    for _ in range(steps):
        rate = F.col("prior") * F.exp("tilt")
        joined = cells.alias("c").join(state.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source"))).select("s.*", "tokens", rate.alias("rate"))
        sums = joined.groupBy("source", "target", "tilt").agg(
            F.sum(F.col("tokens") * F.least("rate", F.lit(most))).alias("given"),
            F.sum(F.when(F.col("rate") < most, F.col("tokens") * F.col("rate")).otherwise(0.0)).alias("slope"),
        )
        missing = F.col("target") - F.col("given")
        step = F.when((F.col("slope") > 0) & (F.col("target") > 0), missing / F.col("slope")).otherwise(0.0)
        error = F.when(F.col("slope") > 0, F.abs(missing) / F.greatest("target", F.lit(1.0))).otherwise(0.0)
        state = stored(sums.select("source", "target", (F.col("tilt") + F.greatest(F.lit(-3.0), F.least(F.lit(3.0), step))).alias("tilt"), error.alias("error")), "tilts")
        if (state.agg(F.max("error")).first()[0] or 0.0) <= tolerance:
            break
    return state.select("source", "tilt")


def _rounded(batches):
    """Whole copies for rates: documents of a group from long to short, each taking up what is owed so far."""
    held, owed = None, 0.0
    for batch in batches:
        groups = batch.column("part").to_numpy()
        sizes, rates, most = (batch.column(c).to_numpy() for c in ("size", "rate", "most"))
        copies = np.zeros(len(groups), np.int64)
        for i in range(len(groups)):
            if groups[i] != held:
                held, owed = groups[i], 0.0
            if sizes[i]:
                owed += rates[i] * sizes[i]
                copies[i] = min(most[i], max(0, int(owed / sizes[i] + 0.5)))
                owed -= copies[i] * sizes[i]
            else:
                copies[i] = 1
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(copies)], names=["row", "copies"])


def mix(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), most: int = 3, prior: Column | None = None,
) -> DataFrame:
    """``id, text_key, source, size, source_size, target, copies``, one row for each row of ``docs``.

    ``copies`` (0 to ``most``) says how often the mix takes the document. Targets
    are those of :func:`source_targets`. ``prior`` is a rate wanted before
    balancing, 1 by default. A text without words has size 0 and stays once.
    Rows that agree in id, text and source get the same number of copies.
    Reruns give the same result.
    """
    rate = F.lit(1.0) if prior is None else prior.cast("double")
    slim = docs.select(
        F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), rate.alias("prior")
    )
    slim = stored(slim, "sizes")
    cells = stored(slim.groupBy("source", "prior").agg(F.sum("size").alias("tokens"), F.count("*").alias("docs")), "cells")
    sizes = cells.groupBy("source").agg(F.sum("tokens").alias("source_size"), F.sum("docs").alias("docs"))
    targets = stored(source_targets(sizes.select("source", "source_size"), weights, most), "targets")
    tilt = tilts(cells, targets, float(most))
    per_source = (
        targets.alias("t").join(tilt.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source"))).join(sizes.alias("n"), F.col("t.source").eqNullSafe(F.col("n.source")))
        .select("t.*", "tilt", F.ceil(F.col("docs") / ROUNDED_TOGETHER).alias("parts"))
    )

    row = F.struct("id", "text_key", F.col("d.source").alias("source"))
    same = F.struct("id", "text_key", "source", "size", "prior")
    distinct = slim.groupBy(same.alias("d")).agg(F.count("*").alias("times")).select("d.*", "times").alias("d")
    part = F.xxhash64("d.source", F.pmod(F.xxhash64("id", "text_key"), "parts"))
    rated = distinct.join(per_source.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        row.alias("row"), part.alias("part"), (F.col("size") * F.col("times")).alias("size"), F.least(F.lit(float(most)), F.col("prior") * F.exp("tilt")).alias("rate"), F.lit(most).cast("bigint").alias("most")
    )
    schema = rated.select("row").schema.add("copies", "long")
    copies = rated.repartition("part").sortWithinPartitions("part", F.desc("size"), "row").mapInArrow(_rounded, schema).select("row.*", "copies")
    taken = slim.alias("d").join(copies.alias("c"), F.col("d.id").eqNullSafe(F.col("c.id")) & (F.col("d.text_key") == F.col("c.text_key")) & F.col("d.source").eqNullSafe(F.col("c.source")))
    return taken.select("d.*", "copies").alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "id", "text_key", "d.source", "size", "source_size", "target", "copies"
    )


def take_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **how) -> DataFrame:
    """The documents as often as the mix takes them, with their own columns."""
    taken = mix(docs, doc_id, text, source, **how).where("copies > 0").select(F.struct("id", "text_key", "source").alias("mixed row"), F.col("copies").alias("mixed copies")).distinct()
    taken = sent_if_small(stored(taken, "taken"))
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_key"), F.col(source).alias("source"))
    joined = docs.join(taken, key.eqNullSafe(F.col("mixed row"))).withColumn("mixed row", F.explode(F.sequence(F.lit(1), F.col("mixed copies"))))
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns))
