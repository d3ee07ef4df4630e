"""Language identification with language-bitmask n-gram filters.

The most frequent byte n-grams of each language are put into one Bloom filter
whose cells hold a bit per language (a bit-sliced filter). Looking an n-gram up
once returns the set of all languages that contain it. A text's n-grams are
counted per language, each count is corrected for the filter's rate of false
positives in that language, and the largest count decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricfold.llm.arrow_text import in_blocks, sums, text_blocks, text_bytes
from metricfold.llm.workspace import sampled

GRAM = 5
UNKNOWN = "und"
#: Bytes of text whose n-grams are looked up at once; each takes some 80 bytes of memory meanwhile.
LOOKUP_BYTES = 512 << 10
_FOUND = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("coverage", pa.float64()), ("grams", pa.int64())])
_HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_KEPT = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all n-grams, and where each text's begin and end.

    Letters are lower-cased, and a run of other ASCII characters counts as one space.
    """
    data, bounds = text_bytes(pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(texts, "")), "", " "))
    data = _KEPT[data]
    kept = np.ones(len(data), bool)
    kept[1:] = (data[1:] != 32) | (data[:-1] != 32)
    kept[bounds[:-1]] = True
    bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
    data = data[kept].astype(np.uint64)
    count = max(0, len(data) - GRAM + 1)
    codes = np.zeros(count, np.uint64)
    for k in range(GRAM):
        codes |= data[k : k + count] << np.uint64(8 * k)
    starts = np.minimum(bounds[:-1], count)
    return codes, starts, np.maximum(starts, np.minimum(bounds[1:] - GRAM + 1, count))


@dataclass(frozen=True)
class LanguageFilter:
    """cells[group, slot] holds the bits of up to 64 languages; false_rates is per language."""

    languages: tuple[str, ...]
    cells: np.ndarray
    false_rates: np.ndarray

    @staticmethod
    def build(grams: dict[str, np.ndarray], bits: int) -> LanguageFilter:
        languages = tuple(sorted(grams))
        cells = np.zeros((-(-len(languages) // 64), 1 << bits), np.uint64)
        for i, language in enumerate(languages):
            for factor in _HASHES:
                np.bitwise_or.at(cells[i // 64], _slots(grams[language], factor, bits), np.uint64(1 << (i % 64)))
        filled = [np.mean(cells[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))]
        return LanguageFilter(languages, cells, np.array(filled) ** len(_HASHES))

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Corrected number of each text's n-grams in each language, and the number of all its n-grams."""
        codes, starts, ends = _grams(texts)
        bits = self.cells.shape[1].bit_length() - 1
        slots = [_slots(codes, factor, bits) for factor in _HASHES]
        total = ends - starts
        found = np.zeros((len(self.languages), len(texts)))
        for group, cells in enumerate(self.cells):
            masks = cells[slots[0]] & cells[slots[1]]
            for i in range(64 * group, min(64 * group + 64, len(self.languages))):
                found[i] = sums(masks >> np.uint64(i % 64) & np.uint64(1), starts, ends)
        rates = self.false_rates[:, None]
        return np.clip((found - rates * total) / (1 - np.minimum(rates, 0.99)), 0, total), total

    def identify(self, texts: pa.Array) -> pa.Array:
        """Language, score, coverage and number of n-grams of each text, worked on in small blocks."""

        def block(texts: pa.Array) -> pa.Array:
            found, total = self.counts(texts)
            order = np.sort(found, axis=0)[::-1]
            second = order[1] if len(order) > 1 else np.zeros(len(texts))
            names = pa.array(self.languages).take(pa.array(found.argmax(axis=0)))
            return pa.StructArray.from_arrays([names, pa.array(order[0] / np.maximum(order[0] + second, 1e-9)), pa.array(order[0] / np.maximum(total, 1)), pa.array(total)], fields=list(_FOUND))

        return in_blocks(block, texts, _FOUND, LOOKUP_BYTES)


def _slots(codes: np.ndarray, factor: int, bits: int) -> np.ndarray:
    return (codes * np.uint64(factor)) >> np.uint64(64 - bits)


def learn_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str | None = None, docs_per_language: int = 1500, grams_per_language: int = 12_000, bits: int = 18
) -> LanguageFilter:
    """Build the filter from labelled texts.

    Rows without text or language are left out. About ``docs_per_language`` texts
    of a language are read, picked by ``doc_id``, so that copies of a text are
    picked like any other texts; without that column by their text. A language's ``grams_per_language`` most frequent n-grams
    reach the driver.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(doc_id or text).alias("id"))

    def count(batches):
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for start, length in text_blocks(batch.column("text")):
                codes, starts, ends = _grams(batch.column("text").slice(start, length))
                block = langs[start : start + length]
                for language in sorted(set(block)):
                    own = [codes[a:b] for a, b, x in zip(starts, ends, block) if x == language]
                    values, counts = np.unique(np.concatenate(own), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(values), pa.string()), pa.array(values.astype(np.int64)), pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"])

    totals = sampled(rows, F.col("lang"), F.col("id"), docs_per_language).drop("id").mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = totals.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).where(F.col("place") <= grams_per_language)
    grams = best.select("lang", "gram").toPandas()
    return LanguageFilter.build({k: v.to_numpy(np.uint64) for k, v in grams.groupby("lang")["gram"]}, bits)


def language_of(text: Column, model: LanguageFilter) -> Column:
    """A struct of ``lang``, ``score``, ``coverage`` and ``grams`` for each whole text.

    ``score`` is the winner's share of the n-grams counted for the two best
    languages; ``coverage`` is the share of the text's ``grams`` n-grams that
    the winner contains. A null text, a text without a letter, and any text when nothing
    was learned get ``und`` with zeros. A text none of whose n-grams is known
    gets the first language with score 0. Ties go to the first language by name.
    """

    @F.arrow_udf("lang string, score double, coverage double, grams bigint")
    def predict(texts: pa.Array) -> pa.Array:
        return model.identify(texts)

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("coverage"), F.lit(0).cast("bigint").alias("grams"))
    if not model.languages:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)


def known_language(docs: DataFrame, model: LanguageFilter, text: str = "text", coverage: float = 0.2, least_grams: int = 40) -> DataFrame:
    """The documents written in a learned language, with their own columns only.

    A document goes if its text is null or has no letter, or if the best
    language contains less than ``coverage`` of its n-grams (number tables,
    encoded data, another language). Texts of under ``least_grams`` n-grams are
    too short for that second test and stay.
    """
    found = language_of(F.col(text), model)
    return docs.where((found["lang"] != UNKNOWN) & ((found["coverage"] >= coverage) | (found["grams"] < least_grams)))
