"""Near-duplicate documents: an exact Jaccard join on word shingles with PartEnum signatures.

Shingle sets are compared only within bands of similar size. For such a band
the similarity bounds the number k of shingles in which two linked sets can
differ. The shingle domain is cut into a third more than k partitions, so two
linked sets agree on many whole partitions, and a hash of a partition's shingles
is a signature they share. Empty partitions say nothing; a document leaves them
out whenever the count of its other partitions proves that one of those must
agree too. A set that shares fewer signatures than any link would bring has no
link and is dropped early. No link is lost.

Documents that share a signature are then compared in blocks by exact set
intersection. Exact copies count as one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricfold.llm.arrow_text import hashed, scrambled, text_blocks, words
from metricfold.llm.graph import components
from metricfold.llm.workspace import discard, sent_if_small, stored

#: A block of sets that are compared with each other holds about so many sets and shingles.
BLOCK_SETS, BLOCK_SHINGLES = 256, 400_000
#: Set hashes are 64 bits wide; collisions become likely only beyond some 10^9 different documents.

def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct ``width``-word shingles, A to Z in lower case.

    A shorter text is one shingle; a text without words has none.
    """
    starts, flat = words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = hashed(flat)
    mixed = np.zeros(len(hashes), np.uint64)
    for k in range(min(width, len(hashes))):
        mixed[: len(hashes) - k] = scrambled(mixed[: len(hashes) - k] + hashes[k:])
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= width:
            yield np.unique(mixed[a : b - width + 1])
        else:
            whole = np.zeros(min(1, b - a), np.uint64)
            for h in hashes[a:b]:
                whole = scrambled(whole + h)
            yield whole


def set_key(shingles: np.ndarray) -> int:
    """A hash of the whole set, signed as Spark's bigint."""
    return int(scrambled(np.array([scrambled(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def size_bands(percent: int) -> np.ndarray:
    """First size of each band; sets that link lie in one band or in two that adjoin."""
    first = [1]
    while first[-1] < 1 << 40:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first)


def signatures(shingles: np.ndarray, bands: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """PartEnum signatures of a set, for its own band and for the next one, and how many of each a link shares.

    The lowest bit of a signature says whether its band's number is even or odd,
    and the two least counts come in that order.
    """
    found, least = [], [0, 0]
    band = int(np.searchsorted(bands, len(shingles), side="right")) - 1
    for tag in (band, band + 1):
        differ = int((100 - percent) * (bands[tag] + bands[tag + 1] - 2) // (100 + percent))
        parts = differ + 1 + (differ + 1) // 3
        part = (scrambled(shingles + np.uint64(tag)) % np.uint64(parts)).astype(np.int64)
        sizes = np.bincount(part, minlength=parts)
        content = np.zeros(parts, np.uint64)
        np.add.at(content, part, scrambled(shingles ^ np.uint64(0x5BD1E995)))
        filled = np.flatnonzero(sizes)
        used = filled if len(filled) > differ else np.arange(parts)
        least[tag & 1] = max(1, len(filled) - differ)
        signed = scrambled(content[used] + scrambled(used.astype(np.uint64) + np.uint64(tag << 40)))
        found.append(signed & ~np.uint64(1) | np.uint64(tag & 1))
    return np.concatenate(found), least


def _keys(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """id, text_key, n_shingles, set_key, signatures and their least shared counts for each document.

    Copies within one task carry the signatures once.
    """
    bands = size_bands(percent)

    def sign(batches):
        seen = set()
        for batch in batches:
            for start, length in text_blocks(batch.column("text")):
                block = batch.slice(start, length)
                sizes, keys, signed, least = [], [], [], []
                for shingles in shingle_sets(block.column("text"), width):
                    key = set_key(shingles) if len(shingles) else None
                    sizes.append(len(shingles))
                    keys.append(key)
                    own, counts = (None, None) if key is None or key in seen else signatures(shingles, bands, percent)
                    signed.append(None if own is None else own.view(np.int64))
                    least.append(counts)
                    seen.add(key)
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), block.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(signed, pa.list_(pa.int64())), pa.array(least, pa.list_(pa.int32()))],
                    names=["id", "text_key", "n_shingles", "set_key", "signatures", "least"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, text_key bigint, n_shingles bigint, set_key bigint, signatures array<bigint>, least array<int>")


def _neighbourhoods(keys: DataFrame) -> DataFrame:
    """``(leader, set_key)``: every two sets that share a signature have a common leader.

    A signature's leader is the set that shares most signatures with others, so
    the many signatures within one family of near copies mostly name the same leader.
    """
    rows = keys.select(F.explode("signatures").alias("signature"), "set_key")
    same = Window.partitionBy("signature")
    shared = rows.withColumns({"low": F.min("set_key").over(same), "high": F.max("set_key").over(same)}).where("low != high")
    met = shared = stored(shared.select("signature", "set_key").distinct(), "shared")
    band = F.col("signature").bitwiseAND(1).cast("int")
    least = keys.where("least is not null").select("set_key", F.posexplode("least").alias("band", "least")).distinct()
    enough = shared.groupBy("set_key", band.alias("band")).agg(F.count("*").alias("n")).join(least, ["set_key", "band"]).where("n >= least")
    shared = shared.withColumn("band", band).join(enough.select("set_key", "band"), ["set_key", "band"]).drop("band")
    sizes = shared.groupBy("signature").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = stored(shared.join(sizes.select("signature"), "signature"), "shared-enough")
    discard(met)
    sizes = shared.groupBy("signature").agg(F.count("*").alias("sets"))
    weights = shared.join(sizes, "signature").groupBy("set_key").agg(F.sum("sets").alias("weight"))
    leaders = shared.join(weights, "set_key").groupBy("signature").agg(F.max_by("set_key", F.struct("weight", "set_key")).alias("leader"))
    return shared.join(leaders, "signature").select("leader", "set_key").distinct()


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one of its component, by exact similarity of all pairs."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((count, count), np.float32)
    width = 4096
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + width + 1, width))
    for a, b in zip(cuts[:-1], cuts[1:]):
        held = np.zeros((count, width), np.float32)
        held[owner[a:b], column[a:b] % width] = 1
        common += held @ held.T
    links = (100 + percent) * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(links, True)
    root = np.arange(count)
    while True:
        lower = np.where(links, root[None, :], count).min(axis=1)
        if (lower == root).all():
            return root
        root = lower


def _compared(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)`` for each set ``a`` of a cell whose component in that cell starts with another set, ``b``.

    ``placed`` holds ``cell, set_key, leads``; a set that leads comes first in its cell.
    """

    def compare(batches):
        held_cell, held_keys, held_sets = None, [], []

        def found():
            if len(held_sets) < 2:
                return
            root = linked(held_sets, percent)
            other = np.flatnonzero(root != np.arange(len(root)))
            if len(other):
                keys = np.array(held_keys, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys[other]), pa.array(keys[root[other]])], names=["a", "b"])

        for batch in batches:
            for cell, key, shingles in zip(*(batch.column(c).to_pylist() for c in ("cell", "set_key", "shingles"))):
                if cell != held_cell:
                    yield from found()
                    held_cell, held_keys, held_sets = cell, [], []
                held_keys.append(key)
                held_sets.append(np.frombuffer(shingles, np.uint64))
        yield from found()

    rows = placed.join(sets, "set_key").select("cell", "leads", "set_key", "shingles")
    return rows.repartition("cell").sortWithinPartitions("cell", F.desc("leads")).drop("leads").mapInArrow(compare, "a bigint, b bigint")


def _links(neighbourhoods: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)`` pairs that join the linked sets of each neighbourhood.

    A neighbourhood of any size is cut into blocks that fit a task. Each block is
    first compared within itself and with the leader. Sets found in the leader's
    component need no comparison among themselves; only the rest of a large
    neighbourhood is then compared with all of its blocks. No pair becomes a row
    unless it links.
    """
    def blocks(count: Column, shingles: Column) -> Column:
        return F.coalesce(F.greatest(F.ceil(count / BLOCK_SETS), F.ceil(shingles / BLOCK_SHINGLES)), F.lit(0)).cast("int")

    measured = sets.select("set_key", "n_shingles")
    sizes = neighbourhoods.join(measured, "set_key").groupBy("leader").agg(blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    # Few neighbourhoods need more than one block; only those are looked up.
    large = stored(sizes.where("blocks > 1"), "large")
    leads = F.col("set_key") == F.col("leader")
    placed = neighbourhoods.join(sent_if_small(large), "leader", "left").fillna(1, "blocks").withColumn("leads", leads)
    own = F.when(F.col("leads"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(F.hash("set_key"), F.col("blocks"))))
    placed = placed.withColumn("own", F.explode(own)).select("set_key", "leads", F.xxhash64("leader", "own").alias("cell"))
    near = stored(_compared(placed, sets, percent), "near-links")
    if large.isEmpty():
        discard(large)
        return near

    leaders = sent_if_small(large.select("leader"))
    joined = near.select(F.col("b").alias("leader"), F.col("a").alias("set_key"), F.lit(True).alias("joined")).join(leaders, "leader", "left_semi").distinct()
    split = neighbourhoods.join(leaders, "leader").where(~leads).join(joined, ["leader", "set_key"], "left").fillna(False, "joined")
    split = stored(split.join(measured, "set_key"), "split")
    counts = split.groupBy("leader").agg(*(
        blocks(F.count_if(side), F.sum(F.when(side, F.col("n_shingles")))).alias(name) for name, side in (("rests", ~F.col("joined")), ("joins", F.col("joined")))
    ))
    counts = stored(counts.where("rests > 0"), "counts")
    # Blocks of the rest are numbered below 0, those of the leader's component from 0 on; two of the latter never meet.
    rest = split.join(sent_if_small(counts), "leader")
    rest = rest.withColumn("own", F.when(F.col("joined"), F.pmod(F.hash("set_key"), F.col("joins"))).otherwise(-1 - F.pmod(F.hash("set_key"), F.col("rests"))))
    rest = rest.withColumn("other", F.explode(F.sequence(-F.col("rests"), F.when(F.col("joined"), F.lit(-1)).otherwise(F.col("joins") - 1), F.lit(1))))
    rest = stored(rest.select("set_key", F.lit(False).alias("leads"), F.xxhash64("leader", F.least("own", "other"), F.greatest("own", "other")).alias("cell")), "rest")
    links = stored(near.union(_compared(sent_if_small(rest), sets, percent)), "links")
    for spent in (large, near, split, counts, rest):
        discard(spent)
    return links


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, text_key, first`` for every row of ``docs``.

    Two documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the
    smallest id reachable by links. A null or wordless text has no shingles and
    only its own id. Repeated rows keep a row each. ``first`` marks the document
    that stands for its group.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    signed = stored(_keys(docs, width, percent), "signatures")
    keys = stored(signed.drop("signatures", "least"), "set-keys")
    neighbourhoods = stored(_neighbourhoods(signed), "neighbourhoods")
    discard(signed)

    def take(batches):
        for batch in batches:
            for start, length in text_blocks(batch.column("text")):
                sets = list(shingle_sets(batch.column("text").slice(start, length), width))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("set_key").slice(start, length), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["set_key", "n_shingles", "shingles"],
                )

    firsts = keys.where("set_key is not null").groupBy("set_key").agg(F.min(F.struct("id", "text_key")).alias("first"))
    wanted = firsts.join(neighbourhoods.select("set_key").distinct(), "set_key", "left_semi").select("set_key", "first.*")
    wanted = sent_if_small(stored(wanted, "wanted"))
    texts = docs.join(wanted, docs["id"].eqNullSafe(wanted["id"]) & (docs["text_key"] == wanted["text_key"])).select("set_key", "text")
    sets = stored(texts.mapInArrow(take, "set_key bigint, n_shingles bigint, shingles binary"), "sets")

    roots = components(_links(neighbourhoods, sets, percent))
    discard(sets)
    named = firsts.select("set_key", "first").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    smallest = named.groupBy("root").agg(F.min("first").alias("smallest"))
    groups = named.join(smallest, "root").select("set_key", "smallest")
    return keys.join(groups, "set_key", "left").select(
        F.col("id").alias(doc_id), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest.id")).otherwise(F.col("id")).alias("component_id"),
        "text_key", (F.col("smallest").isNull() | F.struct("id", "text_key").eqNullSafe(F.col("smallest"))).alias("first"),
    )


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of :func:`near_duplicate_groups`, with its own columns.

    The one with the smallest id stays, once if its row is repeated. Texts
    without words are in no group and stay.
    """
    row = F.struct(F.col(f"`{doc_id}`").alias("id"), F.xxhash64(text).alias("text_key"))
    groups = near_duplicate_groups(docs, doc_id, text, width, percent).where("n_shingles > 0")
    rows = groups.groupBy(F.struct(F.col(doc_id).alias("id"), "text_key").alias("known row")).agg(F.first("first").alias("stays"), F.count("*").alias("times"))
    rows = stored(rows.where(~F.col("stays") | (F.col("times") > 1)), "repeats")
    rest = docs.join(sent_if_small(rows.select("known row")), row.eqNullSafe(F.col("known row")), "left_anti")
    repeated = rows.where("stays").select("known row")
    if repeated.isEmpty():
        return rest
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (doc_id, text)]
    order = Window.partitionBy("known row").orderBy(F.to_json(F.struct(F.lit(0).alias("none"), *others)))
    once = docs.join(sent_if_small(repeated), row.eqNullSafe(F.col("known row"))).withColumn("repeat of row", F.row_number().over(order)).where("`repeat of row` = 1")
    return rest.union(once.select(*(F.col(f"`{c}`") for c in docs.columns)))
