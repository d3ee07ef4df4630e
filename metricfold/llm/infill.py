"""Fill-in-the-middle rewriting: a document is cut at two word boundaries and its parts are reordered between marks.

Cuts are drawn as ranks among a text's units. A learned index turns ranks into
positions: straight segments, fitted so that no boundary lies further than a set
bound from its segment, predict a position, and a stored residual of one byte
corrects it exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.llm.arrow_text import in_blocks, sums, text_bytes

#: Furthest that a boundary may lie from its segment; residuals then take one byte each.
BOUND = 127
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


@dataclass(frozen=True)
class RankIndex:
    """Ascending positions by rank: segment i starts at rank ``first[i]`` and position ``at[i]`` and rises by ``slope[i]`` a rank."""

    first: np.ndarray
    at: np.ndarray
    slope: np.ndarray
    residuals: np.ndarray

    @staticmethod
    def fit(positions: np.ndarray, first: np.ndarray, bound: int = BOUND) -> RankIndex:
        """Segments over ``positions``, starting with those that begin at the ranks ``first``; too inexact ones are halved.

        A segment joins its first and last position, so one of two positions is exact.
        """
        ranks = np.arange(len(positions))
        while True:
            last = np.append(first[1:], len(positions)) - 1
            slope = (positions[last] - positions[first]) / np.maximum(last - first, 1)
            index = RankIndex(first, positions[first], slope, np.zeros(len(positions), np.int8))
            errors = positions - index.positions(ranks)
            wide = np.maximum.reduceat(np.abs(errors), first) > bound if len(first) else np.zeros(0, bool)
            if not wide.any():
                return RankIndex(first, index.at, slope, errors.astype(np.int8))
            first = np.sort(np.concatenate([first, ((first + last + 1) // 2)[wide]]))

    def positions(self, ranks: np.ndarray) -> np.ndarray:
        """The exact position at each rank: predicted, then corrected."""
        segment = np.searchsorted(self.first, ranks, side="right") - 1
        return self.at[segment] + np.rint(self.slope[segment] * (ranks - self.first[segment])).astype(np.int64) + self.residuals[ranks]


def unit_cuts(texts: pa.Array, draws: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of units, and the characters before the first cut and between the cuts.

    A unit is a word with the white space before it, or white space at the end of
    the text. Each draw, divided by the number of possible cuts, leaves a cut's rank.
    """
    data, bounds = text_bytes(texts)
    space = _SPACE[data]
    ends = np.zeros(len(data), bool)
    ends[:-1] = ~space[:-1] & space[1:]
    ends[bounds[1:][np.diff(bounds) > 0] - 1] = True
    positions = np.flatnonzero(ends) + 1
    before = np.searchsorted(positions, bounds, side="right")  # units that end at or before each text's start
    units = np.diff(before)
    index = RankIndex.fit(positions, before[:-1][units > 0])
    ranks = np.sort([draw % (units + 1) for draw in draws], axis=0)
    cuts = np.tile(bounds[:-1], (2, 1))
    cuts[ranks > 0] = index.positions((before[:-1] + ranks - 1)[ranks > 0])
    starts = (data & 0xC0) != 0x80
    return units, sums(starts, bounds[:-1], cuts[0]), sums(starts, cuts[0], cuts[1])


def fill_in_middle(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 50, suffix_first: int = 80, seed: int = 42
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    About ``percent`` percent of the documents are rewritten: of those,
    ``suffix_first`` percent as ``<S>`` suffix ``<P>`` prefix ``<M>`` middle (form
    ``spm``) and the others as ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    (``psm``). The rest stay ``plain``, as do empty and null texts and those that
    hold a mark themselves. ``n`` counts the text's units. Draws depend on ``seed``
    and the id alone, so reruns and copies of a row agree; a missing id counts as
    an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    body = F.coalesce(F.col(text), F.lit(""))
    plain = (body == "") | body.contains("<P>") | body.contains("<S>") | body.contains("<M>") | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    kind = pa.struct([("n", pa.int64()), ("prefix", pa.int64()), ("middle", pa.int64())])

    @F.arrow_udf("n bigint, prefix bigint, middle bigint")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        at = 0

        def work(block: pa.Array) -> pa.Array:
            nonlocal at
            drawn = tuple(d.slice(at, len(block)).to_numpy() for d in (first, second))
            at += len(block)
            return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in unit_cuts(block, drawn)], fields=list(kind))

        return in_blocks(work, texts, kind)

    rows = docs.select(F.col(doc_id).alias("id"), body.alias("body"), form.alias("form"), cut(body, draws[0], draws[1]).alias("cut"))
    prefix = F.substr("body", F.lit(1), F.col("cut.prefix").cast("int"))
    middle = F.substr("body", (F.col("cut.prefix") + 1).cast("int"), F.col("cut.middle").cast("int"))
    suffix = F.substr("body", (F.col("cut.prefix") + F.col("cut.middle") + 1).cast("int"))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
        .when(F.col("form") == "spm", F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle))
        .otherwise(F.col("body"))
    )
    moved = F.col("form") != "plain"
    return rows.select(
        F.col("id").alias(doc_id), "cut.n", "form", F.when(moved, F.col("cut.prefix")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle")).alias("middle_chars"), output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an output of the given form was made from; a null text comes back empty."""
    part = F.split(output, "<[PSM]>", -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
