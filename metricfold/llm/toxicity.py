"""Toxicity from a learned lexicon, matched with spelling errors and judged in context.

The lexicon holds stems that labelled toxic texts use far more than others. Its
trie and the Levenshtein automata of its stems are intersected into one table of
states, so a word is compared with all stems at once in a step per letter. Hits
inside quotation marks count apart from open abuse, and a logistic model fitted
on labelled texts turns a document's counts into a score.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.llm.arrow_text import coded, in_blocks, sums, words
from metricfold.llm.workspace import sampled, stored

#: Most letters of a learned stem, and the mark that ends a word.
LONGEST_STEM, END = 40, "\x00"
#: Stems of so many letters or more also match with one spelling error, which counts as a part of a hit.
FUZZY_FROM, MISSPELLED = 5, 0.7
#: A hit is quoted if quotation marks stand within so many words on both sides.
WINDOW = 6
QUOTES = "\"“”„«»"
#: Log-likelihood gain over chance that a stem needs.
LEAST_GAIN = 14.0
_DEAD = 0


@dataclass(frozen=True)
class StemMatcher:
    """``table[state, letter]`` is the next state; ``errors[state]`` is 0 or 1 if a stem has matched, else 2.

    ``ordinary`` beginnings belong to words of their own, not to misspelled stems.
    """

    letters: np.ndarray
    table: np.ndarray
    errors: np.ndarray
    longest: int
    ordinary: frozenset[str] = frozenset()

    @staticmethod
    def build(stems: list[str]) -> StemMatcher:
        children: list[dict[str, int]] = [{}]
        ends, longest = set(), [max((len(stem.rstrip(END)) for stem in stems), default=0)]
        for stem in stems:
            node = 0
            for letter in stem:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    longest.append(0)
                node = children[node][letter]
                longest[node] = max(longest[node], len(stem.rstrip(END)))
            ends.add(node)
        alphabet = sorted({letter for stem in stems for letter in stem} | {END})

        def closed(places: dict[int, int]) -> tuple:
            """Adds letters of a stem that the word lacks; keeps the fewest errors for each node."""
            found = dict(places)
            for node, wrong in places.items():
                if wrong == 0:
                    for child in children[node].values():
                        if longest[child] >= FUZZY_FROM:
                            found[child] = min(found.get(child, 1), 1)
            return tuple(sorted(found.items()))

        def step(places: tuple, letter: str) -> tuple:
            found: dict[int, int] = {}
            for node, wrong in places:
                if letter in children[node]:
                    child = children[node][letter]
                    found[child] = min(found.get(child, 2), wrong)
                if wrong == 0 and letter != END:
                    if longest[node] >= FUZZY_FROM:
                        found[node] = min(found.get(node, 2), 1)
                    for child in children[node].values():
                        if longest[child] >= FUZZY_FROM:
                            found[child] = min(found.get(child, 2), 1)
            return closed({node: wrong for node, wrong in found.items() if wrong < 2})

        # State 0 has lost all stems; states 1 and 2 have matched one, without and with an error.
        states: dict[tuple, int] = {(): _DEAD, ("matched",): 1, ("nearly",): 2, closed({0: 0}): 3}
        queue, rows = list(states)[3:], [[0] * (len(alphabet) + 1), [1] * (len(alphabet) + 1), [2] * (len(alphabet) + 1)]
        for places in queue:
            row = []
            for letter in [*alphabet, "other"]:
                after = step(places, letter)
                hit = min((wrong for node, wrong in after if node in ends and (not wrong or longest[node] >= FUZZY_FROM)), default=2)
                exact_later = any(wrong == 0 for _, wrong in after)
                if hit == 0:
                    after = ("matched",)
                elif hit == 1 and not exact_later:
                    after = ("nearly",)
                if after not in states:
                    states[after] = len(states)
                    queue.append(after)
                row.append(states[after])
            rows.append(row)
        errors = np.full(len(states), 2)
        errors[1], errors[2] = 0, 1
        letters = np.array([ord(letter) for letter in alphabet], np.uint32)
        return StemMatcher(letters, np.array(rows, np.int32), errors, longest[0])

    def match(self, vocabulary: pa.Array) -> np.ndarray:
        """Errors with which each word begins with a stem: 0, 1, or 2 for no match."""
        errors, beginnings = self.beginnings(vocabulary)
        for row, beginning in beginnings.items():
            if beginning in self.ordinary:
                errors[row] = 2
        return errors

    def beginnings(self, vocabulary: pa.Array) -> tuple[np.ndarray, dict[int, str]]:
        """Errors of each word by spelling alone, and for those with one error the part, with the end mark, that is like a stem."""
        if not len(vocabulary):
            return np.zeros(0, int), {}
        # Letters beyond the longest stem, an added one and the end mark can't change the state any more.
        reach = self.longest + 2
        head = np.array(pc.utf8_slice_codeunits(vocabulary, 0, reach).to_pylist(), f"U{reach}")
        points = np.concatenate([head.view(np.uint32).reshape(len(head), reach), np.zeros((len(head), 1), np.uint32)], axis=1)
        place = np.searchsorted(self.letters, points)
        known = self.letters[np.minimum(place, len(self.letters) - 1)] == points
        classes = np.where(known, place, len(self.letters))
        state, length = np.full(len(head), 3, np.int32), np.ones(len(head), int)
        for column in classes.T:
            state = self.table[state, column]
            length += state != 2
        errors = self.errors[state]
        return errors, {row: (str(head[row]) + END)[: length[row]] for row in np.flatnonzero(errors == 1).tolist()}


def _spoken(texts: pa.Array, matcher: StemMatcher) -> tuple[np.ndarray, pa.Array]:
    """Words in lower case, with boundaries as :func:`words` gives them.

    Symbols separate words, unless a symbol between letters is the spelling
    error with which the whole matches a stem and no part of it does alone.
    """
    starts, flat = words(pc.utf8_lower(pc.fill_null(texts, "")))
    codes, written = coded(flat)
    parts = pc.split_pattern(pc.utf8_trim_whitespace(pc.replace_substring_regex(written, rf"[^\pL\pN{QUOTES}]+", " ")), " ")
    whole = pc.replace_substring_regex(written, r"^[^\pL\pN]+|[^\pL\pN]+$", "")
    inside = np.flatnonzero(pc.match_substring_regex(whole, rf"^[\pL\pN]+([^\pL\pN\pZ{QUOTES}][\pL\pN]+)+$").to_numpy(zero_copy_only=False))
    if len(inside):
        tried = parts.take(pa.array(inside))
        owner = np.repeat(np.arange(len(inside)), pc.list_value_length(tried).to_numpy(zero_copy_only=False))
        alone = np.bincount(owner, matcher.match(pc.list_flatten(tried)) < 2, len(inside)) > 0
        masked = inside[(matcher.match(whole.take(pa.array(inside))) < 2) & ~alone]
        if len(masked):
            place = np.arange(len(written))
            place[masked] = len(written) + np.arange(len(masked))
            marks = pc.replace_substring_regex(written.take(pa.array(masked)), rf"^[^\pL\pN{QUOTES}]+|[^\pL\pN{QUOTES}]+$", "")
            parts = pa.concat_arrays([parts, pa.array([[w] for w in marks.to_pylist()], parts.type)]).take(pa.array(place))
    said = parts.take(pa.array(codes))
    flat = pc.list_flatten(said)
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64))
    ends = np.append(0, np.cumsum(pc.list_value_length(said).to_numpy(zero_copy_only=False), dtype=np.int64))
    return before[ends[starts]], flat.filter(full)


def _features(texts: pa.Array, matcher: StemMatcher) -> np.ndarray:
    """Per text: open hits and quoted hits, as logarithms, and open hits per ten words."""
    starts, flat = _spoken(texts, matcher)
    codes, vocabulary = coded(flat)
    errors = matcher.match(pc.utf8_trim(vocabulary, QUOTES))[codes] if len(codes) else np.zeros(0, int)
    marks = pc.match_substring_regex(vocabulary, f"[{QUOTES}]").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    hits = np.flatnonzero(errors < 2)
    text = np.searchsorted(starts, hits, side="right") - 1
    behind = sums(marks, np.maximum(starts[text], hits - WINDOW), hits + 1)
    ahead = sums(marks, hits, np.minimum(starts[text + 1], hits + WINDOW + 1))
    both_ends = marks[hits] & (behind + ahead == 2)  # one word in quotation marks of its own
    quoted = ((behind > 0) & (ahead > 0)) & (~marks[hits] | (behind + ahead > 2) | both_ends)
    worth = np.where(errors[hits] == 0, 1.0, MISSPELLED)
    said = np.bincount(text, worth * quoted, len(texts))
    open_ = np.bincount(text, worth * ~quoted, len(texts))
    return np.stack([np.log1p(open_), np.log1p(said), 10 * open_ / np.maximum(np.diff(starts), 10)], axis=1)


def _word_uses(labelled: DataFrame) -> DataFrame:
    """``word, toxic, other``: uses of each word in texts of label 1 and 0.

    A use counts once for each pair of neighbouring words, so copies of a text
    add nothing.
    """
    tokens = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    listed = labelled.select("label", tokens.alias("w")).where(F.size("w") > 0)
    uses = listed.select("label", F.posexplode("w").alias("at", "word"), "w").select(
        "label", "word", F.xxhash64(F.get("w", F.col("at") - 1), F.get("w", F.col("at") + 1)).alias("around")
    ).distinct()
    counts = uses.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    return stored(counts, "word-uses")


def _mostly_toxic(share: float) -> Column:
    return F.col("toxic") > (0.5 + share / 2) * (F.col("toxic") + F.col("other"))


def _ordinary(counts: DataFrame, matcher: StemMatcher) -> frozenset[str]:
    """Beginnings like a misspelled stem that texts of label 0 use as well."""

    @F.arrow_udf("string")
    def close(words_: pa.Array) -> pa.Array:
        found = matcher.beginnings(words_)[1]
        return pa.array([found.get(row) for row in range(len(words_))], pa.string())

    toxic, other = counts.agg(F.sum("toxic"), F.sum("other")).first()
    if not toxic or not other:
        return frozenset()
    uses = counts.select(close("word").alias("beginning"), "toxic", "other").where("beginning is not null").groupBy("beginning").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    return frozenset(r["beginning"] for r in uses.where(~_mostly_toxic(toxic / (toxic + other))).select("beginning").collect())


def _stems(counts: DataFrame) -> list[str]:
    """Word beginnings that mark label 1 beyond chance, best first."""
    toxic, other = counts.agg(F.sum("toxic"), F.sum("other")).first()
    if not toxic or not other:
        return []
    lengths = F.sequence(F.lit(3), F.least(F.length("word"), F.lit(LONGEST_STEM)) + 1)
    beginnings = counts.where(F.length("word") >= 3).select(F.explode(F.transform(lengths, lambda n: F.substring(F.concat("word", F.lit(END)), F.lit(1), n))).alias("stem"), "toxic", "other")
    sums_ = beginnings.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    share = toxic / (toxic + other)
    found = sums_.where((F.col("toxic") >= 6) & _mostly_toxic(share)).collect()
    toxic_uses = {row["stem"]: row["toxic"] for row in found}
    ordered = sorted(toxic_uses)
    chosen: dict[str, float] = {}
    begun: set[str] = set()  # all beginnings of chosen stems
    for row in sorted(found, key=lambda r: (len(r["stem"]), r["stem"])):
        stem, rate = row["stem"], row["toxic"] / (row["toxic"] + row["other"])
        gain = (row["toxic"] + row["other"]) * (rate * math.log(rate / share) + ((1 - rate) * math.log((1 - rate) / (1 - share)) if rate < 1 else 0))
        if gain > LEAST_GAIN and stem not in begun and not any(stem[:n] in chosen for n in range(1, len(stem))):
            # The longest stem that keeps nearly all of these uses says most about the word.
            for longer in sorted(ordered[bisect_left(ordered, stem) : bisect_left(ordered, stem + chr(0x10FFFF))], key=len):
                if longer.startswith(stem) and toxic_uses[longer] >= 0.9 * row["toxic"]:
                    stem = longer
            chosen[stem] = gain
            begun.update(stem[:n] for n in range(1, len(stem) + 1))
    return sorted(chosen, key=lambda s: (-chosen[s], s))


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    ridge = penalty * np.diag([1.0] * (x.shape[1] - 1) + [0.01])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    stems: tuple[str, ...]
    matcher: StemMatcher
    weights: np.ndarray


def learn_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", docs_per_label: int = 6000) -> ToxicityModel:
    """Learn stems and weights from about ``docs_per_label`` texts of each label (0 or 1).

    Rows without text or label are left out. Only stems and each sampled text's
    three features reach the driver. Without both labels every text scores 0.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    rows = stored(sampled(rows, F.col("label"), F.col("text"), docs_per_label), "labelled")
    counts = _word_uses(rows)
    stems = _stems(counts)
    matcher = StemMatcher.build(stems)
    matcher = replace(matcher, ordinary=_ordinary(counts, matcher))
    seen = rows.select("label", _counted(F.col("text"), matcher).alias("x")).toPandas()
    y = seen["label"].to_numpy(float)
    weights = _fit(np.array(seen["x"].tolist()), y) if 0 < y.sum() < len(y) else np.array([0.0] * 3 + [-30.0])
    return ToxicityModel(tuple(stems), matcher, weights)


def _counted(text: Column, matcher: StemMatcher) -> Column:
    kind = pa.list_(pa.float64())

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return in_blocks(lambda block: pa.array(list(_features(block, matcher)), kind), texts, kind)

    return features(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 for each whole text; null and empty texts have no hits and get the lowest score."""

    def score(block: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(_features(block, model.matcher) @ model.weights[:-1] + model.weights[-1], -30, 30))))

    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        return in_blocks(score, texts, pa.float64())

    return predict(text)
