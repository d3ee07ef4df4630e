"""Best-fit packing of tokenized documents into fixed-length sequences.

Documents are cut into pieces that fit one sequence. How full sequences can be
made depends on piece lengths alone, so the plan is computed from the histogram
of lengths (one row per length, whatever the corpus size) by minimum bin slack:
for each sequence a subset-sum over the lengths at hand, held in bitsets, finds
the fullest combination. Combinations are taken off the histogram as often as
they fit. Pieces are then matched to the plan by their rank within their length.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metricfold.llm.arrow_text import text_blocks
from metricfold.llm.workspace import stored

#: How GPT-2's byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of one length are ranked in buckets of about this many.
RANKED_TOGETHER = 2000


@dataclass(frozen=True)
class Ranks:
    """The lines of a rank file (token in base64, id), the ids of ``added`` tokens, which are found in texts before anything is merged, and the ``whole`` vocabulary as JSON."""

    lines: bytes
    added: dict[str, int]
    whole: str


def load_tokenizer(ranks: Ranks) -> tiktoken.Encoding:
    """The byte-level BPE of a vocabulary."""
    pairs = (line.split() for line in ranks.lines.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs}, special_tokens=ranks.added)


def token_encoder(ranks: Ranks) -> Callable[[str], np.ndarray]:
    """A function from text to token ids.

    The fast tokenizer gives up on white space of a million characters or so in a
    row. Such a text is encoded by a slower one with the same vocabulary.
    """
    fast = load_tokenizer(ranks)
    slow = functools.cache(lambda: Tokenizer.from_str(ranks.whole))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(slow().encode(text, add_special_tokens=False).ids)

    return encode


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, longest first, whose sum is the largest possible within ``room``.

    ``counts`` says how many pieces of each length are at hand. Lengths are
    tried from long to short and the search ends once the room can be filled.
    """
    fits = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = reached | (reached << length & fits)
            if grown == reached:
                break
            steps.append((length, reached))
            reached = grown
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return sorted(chosen, reverse=True)


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``(times, lengths)``: sequences to make, each around the longest piece left."""
    left = {length: count for length, count in histogram.items() if count}
    made = []
    while left:
        longest = max(left)
        rest = dict(left)
        rest[longest] -= 1
        lengths = [longest, *fullest({k: v for k, v in rest.items() if v and k <= capacity - longest}, capacity - longest)]
        times = min(left[k] // lengths.count(k) for k in set(lengths))
        made.append((times, lengths))
        for k in lengths:
            left[k] -= times
        left = {k: v for k, v in left.items() if v}
    return made


def token_pieces(docs: DataFrame, ranks: Ranks, doc_id: str, text: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    A document is its token ids and then ``end_id``. One that is longer than
    ``capacity`` is cut into full pieces; what is over comes first.
    """

    def cut(batches):
        encode = token_encoder(ranks)
        for batch in batches:
            for first, rows in text_blocks(batch.column("text")):
                block = batch.slice(first, rows)
                owner, piece, start, length, crc, kept = [], [], [], [], [], []
                for row, value in enumerate(block.column("text").to_pylist()):
                    ids = np.append(encode(value or ""), end_id).astype("<u4")
                    ends = np.arange(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                    for n, end in enumerate(ends.tolist()):
                        begin = max(0, ends[n - 1]) if n else 0
                        part = ids[begin:end]
                        owner.append(row)
                        piece.append(n)
                        start.append(begin)
                        length.append(len(part))
                        crc.append(zlib.crc32(part.tobytes()))
                        if keep_ids:
                            kept.append(part.astype(np.int32))
                columns = {
                    doc_id: block.column(doc_id).take(pa.array(owner, pa.int64())), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
                }
                if keep_ids:
                    columns["ids"] = pa.array(kept, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    return docs.select(F.col(doc_id), F.col(text).alias("text")).mapInArrow(cut, schema)


def _slots(spark: SparkSession, made: list[tuple[int, list[int]]]) -> DataFrame:
    """``length, rank_from, rank_to, sequence_from, offset``: where the pieces of a length go, by rank."""
    rows, used, sequence = [], {}, 0
    for times, lengths in made:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            rows.append((length, rank, rank + times, sequence, offset))
            used[length] = rank + times
            offset += length
        sequence += times
    return spark.createDataFrame(rows, "length bigint, rank_from bigint, rank_to bigint, sequence_from bigint, offset bigint")


def pack(
    docs: DataFrame, ranks: Ranks, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 0, keep_ids: bool = True
) -> DataFrame:
    """Every document's pieces with their place: ``sequence_id`` and ``offset`` within that sequence.

    ``ids`` holds a piece's token ids unless ``keep_ids`` is false. A null or
    empty text is its end token alone. Sequences have no gaps, and no sequence
    exceeds ``capacity``. Repeated rows are packed like any others.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, ranks, doc_id, text, capacity, end_id, keep_ids), "pieces")
    lengths = stored(pieces.groupBy("length").agg(F.count("*").alias("n")), "lengths")
    slots = _slots(spark, plan({r["length"]: r["n"] for r in lengths.collect()}, capacity))

    # A table of lengths has at most ``capacity`` rows, and the plan some more, whatever the corpus size.
    buckets = lengths.select("length", F.ceil(F.col("n") / RANKED_TOGETHER).alias("buckets"))
    pieces = pieces.join(F.broadcast(buckets), "length").withColumn("bucket", F.pmod(F.xxhash64(doc_id, "piece", "ids_crc32"), "buckets"))
    sizes = pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = sizes.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")).drop("n")
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "bucket").orderBy(doc_id, "piece", "ids_crc32")) - 1)
    ranked = ranked.join(before, ["length", "bucket"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed = ranked.join(F.broadcast(slots), "length").where("rank >= rank_from and rank < rank_to")
    columns = [doc_id, "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    return placed.select(*columns, (F.col("sequence_from") + F.col("rank") - F.col("rank_from")).alias("sequence_id"), "offset")


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k") -> Ranks:
    """The vocabulary's rank file and the added tokens of its JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``; read on the driver."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(f"{path}.tiktoken", "rb") as ranks, open(f"{path}.json", encoding="utf-8") as file:
        whole = file.read()
        return Ranks(ranks.read(), {token["content"]: token["id"] for token in json.loads(whole)["added_tokens"]}, whole)
