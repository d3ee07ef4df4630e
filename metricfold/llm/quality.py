"""Document quality: counting rules, then a sequence model over lines.

A linear-chain conditional random field labels the lines of a document as
content or boilerplate; Viterbi decoding finds the most likely labels together,
so neighbouring lines support each other. The share of words in content lines
decides whether a document that passes the counting rules is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.llm.arrow_text import coded, in_blocks, scrambled, sums, text_bytes, words
from metricfold.llm.workspace import sampled

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [32, *range(9, 14)])
_SYMBOL = np.isin(_BYTES, [ord(c) for c in "#*$%&|<>"])
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SHOUT = _BYTES == ord("!")
#: Per line: a constant, then the shares of symbols, capitals, digits and exclamation marks among characters, of words in
#: repeated windows, of words that equal the one before, and whether the line is an earlier one again or has under four words.
LINE_FEATURES = 9
#: Neighbouring lines that the model learns from together, and the penalty on its moves between labels. The latter is strong:
#: as documents are mostly of one kind, lines would else hardly ever differ from their neighbours.
RUN, MOVE_PENALTY = 30, 0.2
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class Measured:
    """``counts[name]`` per text; ``lines`` are features of all lines with a word; text i has lines[bounds[i]:bounds[i + 1]]."""

    counts: dict[str, np.ndarray]
    lines: np.ndarray
    line_words: np.ndarray
    bounds: np.ndarray


def measure(texts: pa.Array) -> Measured:
    """Counts and line features of whole texts; a null text is empty."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    lines = pc.list_flatten(split)
    line_text = np.repeat(np.arange(len(texts)), per_text)
    starts, flat = words(lines)
    used = np.diff(starts) > 0
    lines, line_text = lines.filter(pa.array(used)), line_text[used]
    starts = np.append(starts[:-1][used], starts[-1])
    n_words = np.diff(starts)
    data, bounds = text_bytes(lines)
    total = lambda kind: sums(kind[data], bounds[:-1], bounds[1:])
    characters = sums((data & 0xC0) != 0x80, bounds[:-1], bounds[1:])
    word_chars, symbols = characters - total(_SPACE), total(_SYMBOL)

    # An equal line or window earlier in the same text, found by sorting 64-bit hashes that include the text's number.
    line_codes = coded(lines)[0].astype(np.uint64)
    again = np.ones(len(lines), bool)
    again[np.unique(scrambled(scrambled(line_text.astype(np.uint64)) + line_codes), return_index=True)[1]] = False

    codes = coded(flat)[0].astype(np.uint64)
    word_text = np.repeat(line_text, n_words).astype(np.uint64)
    windows = max(0, len(codes) - 2)
    mixed = scrambled(word_text[:windows])
    for k in range(3):
        mixed = scrambled(mixed + codes[k : k + windows])
    inside = np.flatnonzero(word_text[:windows] == word_text[2 : windows + 2])
    _, which, times = np.unique(mixed[inside], return_inverse=True, return_counts=True)
    found = inside[times[which] > 1]
    repeated = np.zeros(len(codes), bool)
    for k in range(3):
        repeated[found + k] = True
    echo = np.zeros(len(codes), bool)
    echo[1:] = codes[1:] == codes[:-1]

    size = len(texts)
    by_text = lambda values: np.bincount(line_text, values, size).astype(np.int64)
    repeats = sums(repeated, starts[:-1], starts[1:])
    counts = dict(zip(COUNTS, (by_text(n_words), by_text(word_chars), by_text(symbols), by_text(again), by_text(repeats))))
    per_char = lambda kind: total(kind) / np.maximum(characters, 1)
    features = np.column_stack([
        np.ones(len(n_words)), per_char(_SYMBOL) * 4, per_char(_CAPITAL), per_char(_DIGIT), per_char(_SHOUT) * 4, repeats / n_words,
        sums(echo, starts[:-1], starts[1:]) / n_words, again, n_words < 4,
    ])
    return Measured(counts, features, n_words, np.searchsorted(line_text, np.arange(size + 1)))


@dataclass(frozen=True)
class LineModel:
    """Weights for boilerplate against content, and ``moves[a, b]`` for label b after label a (0 content, 1 boilerplate)."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, lines: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The most likely label of every line (Viterbi), all texts at once, longest first."""
        gain = lines @ self.weights
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        first, sizes = bounds[:-1][order], sizes[order]
        came = np.zeros((len(lines), 2), np.int8)
        labels = np.zeros(len(lines), np.int8)
        active = int(np.count_nonzero(sizes))
        best = np.column_stack([np.zeros(active), gain[first[:active]]])
        for step in range(1, int(sizes[0]) if active else 0):
            now = int(np.searchsorted(-sizes, -step, side="left"))
            at = first[:now] + step
            options = best[:now, :, None] + self.moves[None]
            came[at] = options.argmax(axis=1)
            best[:now] = options.max(axis=1)
            best[:now, 1] += gain[at]
        labels[(first + sizes - 1)[:active]] = best[:active].argmax(axis=1)
        for step in range(int(sizes[0]) - 1 if active else 0, 0, -1):
            at = first[: int(np.searchsorted(-sizes, -step, side="left"))] + step
            labels[at - 1] = came[at, labels[at]]
        return labels


def fit_lines(lines: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.1, penalty: float = 0.001) -> LineModel:
    """Maximum likelihood of labelled line sequences by gradient steps; forward and backward sums give the expectations."""
    count, longest = len(bounds) - 1, int(np.diff(bounds).max())
    place = np.arange(len(lines)) - np.repeat(bounds[:-1], np.diff(bounds))
    row = np.repeat(np.arange(count), np.diff(bounds))
    x = np.zeros((longest, count, lines.shape[1]))
    y, there = np.zeros((longest, count), int), np.zeros((longest, count), bool)
    x[place, row], y[place, row], there[place, row] = lines, labels, True
    pairs = there[1:]
    seen_moves = np.array([[(pairs & (y[:-1] == a) & (y[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    theta = np.zeros(lines.shape[1] + 4)
    penalties = np.append(np.full(lines.shape[1], penalty), np.full(4, MOVE_PENALTY))
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for n in range(1, steps + 1):
        weights, moves = theta[:-4], theta[-4:].reshape(2, 2)
        local = np.stack([np.zeros((longest, count)), x @ weights], axis=-1) * there[..., None]
        ahead, behind = np.zeros_like(local), np.zeros_like(local)
        ahead[0] = local[0]
        for t in range(1, longest):
            onward = np.logaddexp(ahead[t - 1][:, :1] + moves[0], ahead[t - 1][:, 1:] + moves[1]) + local[t]
            ahead[t] = np.where(there[t][:, None], onward, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            back = local[t + 1] + behind[t + 1]
            behind[t] = np.where(there[t + 1][:, None], np.logaddexp(moves[:, 0] + back[:, :1], moves[:, 1] + back[:, 1:]), 0)
        whole = np.logaddexp(ahead[-1][:, 0], ahead[-1][:, 1])
        chance = np.exp(np.minimum(ahead[..., 1] + behind[..., 1] - whole, 0)) * there
        joint = ahead[:-1, :, :, None] + moves + (local[1:] + behind[1:])[:, :, None, :] - whole[None, :, None, None]
        expected = (np.exp(np.minimum(joint, 0)) * pairs[..., None, None]).sum(axis=(0, 1))
        slope = np.concatenate([np.einsum("tn,tnf->f", (y - chance) * there, x), (seen_moves - expected).ravel()]) / max(len(lines), 1) - penalties * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta + rate * (mean / (1 - 0.9**n)) / (np.sqrt(spread / (1 - 0.99**n)) + 1e-8)
    return LineModel(theta[:-4], theta[-4:].reshape(2, 2))


def fit_documents(lines: np.ndarray, sizes: np.ndarray, bad: np.ndarray, turns: int = 2) -> LineModel:
    """Learn from documents of ``sizes`` lines each of which only the whole is known to be good or ``bad``.

    The labels of lines are hidden. They start as their document's; then the fitted
    model labels them anew, with the constraint that at least half of the lines, those
    that fit it best, keep their document's label; and the model is fitted again.
    """
    document = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(lines)) - first[document]
    bounds = np.append(np.flatnonzero(place % RUN == 0), len(lines))
    own = bad[document].astype(int)
    labels = own
    for turn in range(turns):
        model = fit_lines(lines, bounds, labels)
        if turn < turns - 1:
            order = np.lexsort((np.where(own == 1, -1, 1) * (lines @ model.weights), document))
            rank = np.empty(len(lines), int)
            rank[order] = place
            labels = np.where(rank < (sizes[document] + 1) // 2, own, model.decode(lines, bounds))
    return model


def _runs(count: int, most: int) -> np.ndarray:
    """The lines of a document to learn from: all, or runs with about ``most`` lines picked by hash over the whole document."""
    starts = np.arange(0, count, RUN)
    if count > most:
        starts = np.sort(starts[np.argsort(scrambled(starts + count))[: max(1, most // RUN)]])
    lines = (starts[:, None] + np.arange(RUN)).ravel()
    return lines[lines < count]


def learn_lines(labelled: DataFrame, text: str = "text", good: str = "quality", docs_per_label: int = 1500, lines_per_doc: int = 240) -> LineModel:
    """Learn from documents labelled good (1) or bad (0); see :func:`fit_documents`.

    About ``docs_per_label`` documents of each label are used, and of those with
    more than ``lines_per_doc`` lines runs from all over the document. Without both
    labels every line is content.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(good).isin(0, 1)).select(F.col(text).alias("text"), F.col(good).cast("int").alias("good"))
    kind = pa.list_(pa.float64())

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        def work(block: pa.Array) -> pa.Array:
            found = measure(block)
            return pa.array([found.lines[a + _runs(b - a, lines_per_doc)].ravel() for a, b in zip(found.bounds[:-1], found.bounds[1:])], kind)

        return in_blocks(work, texts, kind)

    seen = sampled(rows, F.col("good"), F.col("text"), docs_per_label).select("good", features("text").alias("x")).toPandas()
    seen = seen[seen["x"].map(len) > 0]
    if seen["good"].nunique() < 2:
        return LineModel(np.array([-1.0] + [0.0] * (LINE_FEATURES - 1)), np.zeros((2, 2)))
    sizes = seen["x"].map(len).to_numpy() // LINE_FEATURES
    return fit_documents(np.concatenate(seen["x"].to_list()).reshape(-1, LINE_FEATURES), sizes, seen["good"].to_numpy() == 0)


def quality(text: Column, model: LineModel, least_words: int = 50, most_repeated: int = 50, content: float = 0.5) -> Column:
    """A struct of the counts, ``base_failed``, ``content_share`` and ``kept`` for each whole text.

    The base rules fail a text with under ``least_words`` words or with more than
    ``most_repeated`` percent of its words in repeated three-word windows. Others
    are kept if at least ``content`` of their words are in content lines. A null
    or empty text has no words and fails.
    """
    kind = pa.struct([*((name, pa.int64()) for name in COUNTS), ("base_failed", pa.bool_()), ("content_share", pa.float64()), ("kept", pa.bool_())])

    def judge(block: pa.Array) -> pa.Array:
        found = measure(block)
        total = found.counts["n_words"]
        labels = model.decode(found.lines, found.bounds)
        share = sums(found.line_words * (labels == 0), found.bounds[:-1], found.bounds[1:]) / np.maximum(total, 1)
        failed = (total < least_words) | (100 * found.counts["n_repeat_words"] > most_repeated * total)
        columns = [*found.counts.values(), failed, share, ~failed & (share >= content)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(kind))

    @F.arrow_udf(", ".join([*(f"{name} bigint" for name in COUNTS), "base_failed boolean, content_share double, kept boolean"]))
    def judged(texts: pa.Array) -> pa.Array:
        return in_blocks(judge, texts, kind)

    return judged(text)
