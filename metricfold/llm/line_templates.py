"""Boilerplate lines found as log-style templates and dropped.

Lines go down a tree of fixed depth: their number of tokens, then their leading
tokens. Within a leaf, a token stays constant where many different lines have it
at that position, and any other counts as a variable field, as do all tokens with
digits. Templates that recur across documents are boilerplate.

Copies of a document repeat all its lines, which does not make them boilerplate.
A template therefore has to occur in several texts of which no two are mostly the
same. Texts are compared by MinHash sketches of their word pairs. Edited copies
resemble any one of them, so a group of copies counts once whatever its size,
also where chains of links between near duplicates would break.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricfold.llm.arrow_text import hashed, scrambled, text_blocks, words
from metricfold.llm.workspace import discard, sent_if_small, stored

#: Leading tokens in the tree.
DEPTH = 3
_FIELD = np.uint64(0x5851F42D4C957F2D)
#: Bytes of a sketch, and the share of common word pairs from which two texts are mostly the same.
SKETCH, SAME_TEXT = 128, 0.5
#: Texts with one template are compared in groups of about this many.
COMPARED_TOGETHER = 500


def _line_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number and place of each line with a word, token boundaries of these lines, and token hashes."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), per_text)
    place = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts, flat = words(pc.list_flatten(split))
    used = np.diff(starts) > 0
    encoded = flat.dictionary_encode()
    fields = pc.match_substring_regex(encoded.dictionary, "[0-9]").to_numpy(zero_copy_only=False)
    tokens = np.where(fields, _FIELD, hashed(encoded.dictionary))[encoded.indices.to_numpy()] if len(flat) else np.zeros(0, np.uint64)
    return text[used], place[used], np.append(starts[:-1][used], starts[-1]), tokens


def sketches(text: np.ndarray, starts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A row of bytes for each text with lines: the smallest hash of its word pairs in each of ``SKETCH`` classes, 0 for none.

    ``text`` and ``starts`` are those of :func:`_line_tokens`.
    """
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    bounds = np.append(starts[first], starts[-1])
    after = np.append(tokens[1:], np.uint64(0))
    after[bounds[1:] - 1] = 0
    pairs = scrambled(tokens + scrambled(after))
    least = np.full(len(first) * SKETCH, np.iinfo(np.uint64).max)
    np.minimum.at(least, np.repeat(np.arange(len(first)), np.diff(bounds)) * SKETCH + (pairs % np.uint64(SKETCH)).astype(np.int64), pairs)
    short = np.where(least == np.iinfo(np.uint64).max, 0, scrambled(least) % np.uint64(255) + np.uint64(1))
    return short.astype(np.uint8).reshape(len(first), SKETCH)


def different(sketched: np.ndarray, most: int) -> list[int]:
    """Rows of up to ``most`` sketches of which no two are mostly the same."""
    chosen, left = [], np.arange(len(sketched))
    while len(left) and len(chosen) < most:
        own, others = sketched[left[0]], sketched[left]
        chosen.append(int(left[0]))
        same = ((others == own) & (own > 0)).sum(axis=1)
        left = left[same < SAME_TEXT * ((others > 0) | (own > 0)).sum(axis=1)]
    return chosen


def _described(batches):
    """One row per line: its document, place, leaf and hash; the first one of a document has its sketch."""
    for batch in batches:
        for start, length in text_blocks(batch.column("text")):
            block = batch.slice(start, length)
            text, place, starts, tokens = _line_tokens(block.column("text"))
            if not len(text):
                continue
            counts = np.diff(starts)
            position = np.arange(len(tokens)) - np.repeat(starts[:-1], counts)
            line = scrambled(np.add.reduceat(scrambled(tokens + scrambled(position)), starts[:-1]))
            leaf = scrambled(counts)
            for k in range(DEPTH):
                has = counts > k
                leaf[has] = scrambled(leaf[has] + tokens[starts[:-1][has] + k])
            first = np.append(True, text[1:] != text[:-1])
            sketched = np.full(len(text), None, object)
            sketched[first] = [row.tobytes() for row in sketches(text, starts, tokens)]
            signed = lambda x: pa.array(x.view(np.int64))
            at = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(at), block.column("text_key").take(at), pa.array(place, pa.int32()), signed(leaf), signed(line), pa.array(sketched, pa.binary())],
                names=["id", "text_key", "place", "leaf", "line", "sketch"],
            )


def line_templates(lines: DataFrame, docs: DataFrame, least_families: int, constant: float) -> DataFrame:
    """``line, template`` for lines of leaves in which ``least_families`` or more different lines met."""
    busy = lines.select("leaf", "line").distinct().groupBy("leaf").agg(F.count("*").alias("lines")).where(F.col("lines") >= least_families).select("leaf")
    wanted = lines.join(sent_if_small(stored(busy, "leaves")), "leaf").groupBy("line", "leaf").agg(F.min(F.struct("id", "text_key", "place")).alias("at")).select("line", "leaf", "at.*")
    wanted = sent_if_small(stored(wanted, "wanted-lines"))
    split = docs.select("id", "text_key", "text").join(wanted, docs["id"].eqNullSafe(wanted["id"]) & (docs["text_key"] == wanted["text_key"])).select(
        "line", "leaf", F.get(F.split("text", "\n"), F.col("place")).alias("text")
    )
    tokens = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    masked = F.transform(tokens, lambda w: F.when(w.rlike("[0-9]"), F.lit("")).otherwise(w))
    listed = stored(split.dropDuplicates(["line"]).select("line", "leaf", F.posexplode(masked).alias("position", "token")), "tokens")
    common = listed.groupBy("leaf", "position", "token").agg(F.count("*").alias("n")).where((F.col("n") >= least_families) & (F.col("token") != ""))
    deeper = F.col("position") >= DEPTH  # all lines of a leaf have the leading tokens in common
    fixed = listed.join(common, ["leaf", "position", "token"], "left").groupBy("leaf", "line").agg(
        F.count("*").alias("tokens"), F.count("n").alias("fixed"), F.count_if(deeper).alias("deeper"), F.count_if(deeper & F.col("n").isNotNull()).alias("deeper_fixed"),
        F.sum(F.when(F.col("n").isNotNull(), F.shiftright(F.xxhash64("position", "token"), 20)).otherwise(0)).alias("shape"),
    )
    found = fixed.where((F.col("deeper_fixed") >= constant * F.col("deeper")) & (F.col("fixed") < F.col("tokens"))).select("line", F.xxhash64("leaf", "shape").alias("template"))
    found = stored(found, "templates")
    discard(listed)
    return found


def _compared(uses: DataFrame, least_families: int) -> DataFrame:
    """Of the texts with the same ``template`` and ``part``, up to ``least_families`` different ones, and how many were ``found``."""

    def compare(batches):
        template, part, key, sketch = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, SKETCH), np.uint8)

        def chosen(a: int, b: int):
            rows = np.array(different(sketch[a:b], least_families)) + a
            return rows, np.full(len(rows), len(rows))

        def batch_of(bounds):
            rows, found = (np.concatenate(x) for x in zip(*(chosen(a, b) for a, b in zip(bounds[:-1], bounds[1:]))))
            return pa.RecordBatch.from_arrays(
                [pa.array(template[rows]), pa.array(key[rows]), pa.array([x.tobytes() for x in sketch[rows]], pa.binary()), pa.array(found, pa.int64())],
                names=["template", "text_key", "sketch", "found"],
            )

        for batch in batches:
            new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("template", "part", "text_key")]
            template, part, key = (np.concatenate(x) for x in zip((template, part, key), new))
            sketch = np.concatenate([sketch, np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)])
            bounds = np.append(0, np.flatnonzero((template[1:] != template[:-1]) | (part[1:] != part[:-1])) + 1)
            if len(bounds) > 1:
                yield batch_of(bounds)
                # The last group may go on in the next batch.
                template, part, key, sketch = (x[bounds[-1] :] for x in (template, part, key, sketch))
        if len(template):
            yield batch_of([0, len(template)])

    dealt = uses.select("template", "part", "text_key", "sketch").repartition("template", "part").sortWithinPartitions("template", "part", "text_key")
    return dealt.mapInArrow(compare, "template bigint, text_key bigint, sketch binary, found bigint")


def recurring_templates(uses: DataFrame, texts: DataFrame, least_families: int) -> DataFrame:
    """``template`` of those ``uses`` (template, text_key) that occur in ``least_families`` or more different ``texts`` (text_key, sketch).

    A template's texts are compared in parts of bounded size. Where no part has
    enough different ones, those found in all its parts are compared.
    """
    counts = uses.groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= least_families)
    counts = counts.select("template", F.ceil(F.col("n") / COMPARED_TOGETHER).alias("parts"))
    uses = uses.join(sent_if_small(stored(counts, "template-counts")), "template").join(texts, "text_key")
    found = stored(_compared(uses.withColumn("part", F.pmod(F.xxhash64("text_key"), F.col("parts"))), least_families), "different-texts")
    totals = found.groupBy("template").agg(F.max("found").alias("most"), F.count("*").alias("n"))
    open_ = totals.where((F.col("most") < least_families) & (F.col("n") >= least_families)).select("template")
    again = _compared(found.join(open_, "template").withColumn("part", F.lit(0).cast("bigint")), least_families)
    return found.union(again).where(F.col("found") >= least_families).select("template").distinct()


def recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_families: int = 8, constant: float = 0.6) -> DataFrame:
    """``id, text_key, lines, dropped``: places of boilerplate lines in each different document that has any.

    A line's template keeps at least the share ``constant`` of the tokens after the
    ``DEPTH`` leading ones; a line that varies more is its own template. Templates found in ``least_families``
    or more different texts are boilerplate; copies and edited copies are one. A document made of nothing
    else stays as it is: that is a copy or a short text, not a page around its
    boilerplate.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    lines = stored(docs.mapInArrow(_described, f"id {kind}, text_key bigint, place int, leaf bigint, line bigint, sketch binary"), "lines")
    templates = line_templates(lines, docs, least_families, constant)
    named = lines.select("line", "text_key").distinct().join(templates, "line", "left").select("line", F.coalesce("template", "line").alias("template"), "text_key")
    texts = lines.where("sketch is not null").select("text_key", "sketch").dropDuplicates(["text_key"])
    common = stored(recurring_templates(named.select("template", "text_key").distinct(), texts, least_families), "recurring-templates")
    found = named.select("line", "template").distinct().join(common, "template", "left_semi").select("line")
    marked = lines.select("id", "text_key", "place", "line").distinct().join(found.withColumn("common", F.lit(True)), "line", "left")
    per_doc = marked.groupBy("id", "text_key").agg(F.count("*").alias("lines"), F.sort_array(F.collect_list(F.when(F.col("common"), F.col("place")))).alias("dropped"))
    found = stored(per_doc.where((F.size("dropped") > 0) & (F.size("dropped") < F.col("lines"))), "recurring")
    discard(lines)
    return found


def drop_recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and their number as ``dropped_lines``.

    Every row stays. A null text stays null, and rows that repeat are treated alike.
    """
    found = recurring_lines(docs, doc_id, text, **how).select(F.struct("id", "text_key").alias("dropped row"), F.col("dropped").alias("dropped places"))
    row = F.struct(F.col(f"`{doc_id}`").alias("id"), F.xxhash64(text).alias("text_key"))
    joined = docs.join(sent_if_small(found), row.eqNullSafe(F.col("dropped row")), "left")
    kept = F.array_join(F.filter(F.split(text, "\n", -1), lambda line, at: ~F.array_contains("dropped places", at)), "\n")
    columns = [F.when(F.col("dropped places").isNull(), F.col(text)).otherwise(kept).alias(text) if c == text else docs[f"`{c}`"] for c in docs.columns if c != "dropped_lines"]
    return joined.select(*columns, F.coalesce(F.size("dropped places"), F.lit(0)).alias("dropped_lines"))
