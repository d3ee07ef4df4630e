"""Document quality by regularised quadratic discriminant analysis.

Each class of labelled documents is described by the mean and covariance of
transformed text statistics. Covariances are shrunk towards a round shape, which
keeps them sound for small classes. A text's score comes from the difference of
its two log densities: squared Mahalanobis distances and log determinants, both
read off Cholesky factors that are computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.llm.arrow_text import coded, in_blocks, sums, text_bytes, words

_BYTES = np.arange(256)
_KINDS = {
    "letter": (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)),
    "capital": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "stop": np.isin(_BYTES, np.frombuffer(b".?!", np.uint8)),
    "pause": np.isin(_BYTES, np.frombuffer(b",;:'\"()-", np.uint8)),
    "line": _BYTES == 10,
    "space": np.isin(_BYTES, [32, *range(9, 14)]),
}
#: Characters without any feature that shares are damped with, since a share says little in a short text; a fifth as many words.
DAMPING = 40


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of eleven numbers for each whole text; a null text is empty.

    Logarithms of the numbers of words and of characters a word; then, each as the
    root of a share: symbols, digits, capitals, sentence marks, other marks and line
    breaks among characters, and words that repeat the one before, words seen
    earlier in the text, and the commonest word among words.
    """
    data, bounds = text_bytes(texts)
    total = {name: sums(kind[data], bounds[:-1], bounds[1:]) for name, kind in _KINDS.items()}
    size = np.maximum(np.diff(bounds), 1)
    starts, flat = words(texts)
    count = np.diff(starts)
    codes = coded(flat)[0]
    owner = np.repeat(np.arange(len(texts)), count)
    echo = np.zeros(len(codes), bool)
    echo[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    pairs, times = np.unique(owner * (len(codes) + 1) + codes, return_counts=True)
    holder = pairs // (len(codes) + 1)
    commonest = np.zeros(len(texts), np.int64)
    np.maximum.at(commonest, holder, times)
    symbols = np.diff(bounds) - sum(total[name] for name in ("letter", "digit", "stop", "pause", "space"))
    by_char = [symbols, *(total[name] for name in ("digit", "capital", "stop", "pause", "line"))]
    by_word = [sums(echo, starts[:-1], starts[1:]), count - np.bincount(holder, minlength=len(texts)), commonest]
    shares = [x / (size + DAMPING) for x in by_char] + [x / (count + DAMPING / 5) for x in by_word]
    return np.column_stack([np.log1p(count), np.log1p((size - total["space"]) / np.maximum(count, 1)), *np.sqrt(shares)])


@dataclass(frozen=True)
class Discriminant:
    """For both labels (0 and 1): the mean, the inverse Cholesky factor of the covariance, and log prior minus half the log determinant."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, label: np.ndarray, shrinkage: float) -> Discriminant:
        """Class covariances, mixed with ``shrinkage`` parts of the variances over all rows."""
        spread = np.diag(x.var(axis=0) + 1e-6)
        means, factors, offsets = [], [], []
        for value in (0, 1):
            own = x[label == value]
            covariance = (1 - shrinkage) * np.cov(own.T, bias=True) + shrinkage * spread
            factor = np.linalg.cholesky(covariance)
            means.append(own.mean(axis=0))
            factors.append(np.linalg.inv(factor))
            offsets.append(np.log(len(own) / len(x)) - np.log(np.diag(factor)).sum())
        return Discriminant(np.array(means), np.array(factors), np.array(offsets))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, c in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def learn_quality(labelled: DataFrame, text: str = "text", label: str = "quality", shrinkage: float = 0.05) -> Discriminant | float:
    """Fit to labelled texts: a row of statistics for each reaches the driver, so callers bound their number.

    Rows with a label other than 0 and 1 are left out; a null text is empty. Where
    a label has no rows, the share of label 1 is returned, and 0.5 without any rows.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("label"), _measured(F.col(text)).alias("x")).toPandas()
    known = rows["label"].to_numpy()
    if len(np.unique(known)) < 2:
        return float(known.mean()) if len(known) else 0.5
    return Discriminant.fit(np.stack(rows["x"]), known, shrinkage)


def _measured(text: Column) -> Column:
    kind = pa.list_(pa.float64())

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return in_blocks(lambda block: pa.array(list(statistics(block)), kind), texts, kind)

    return measured(text)


def quality_score(text: Column, model: Discriminant | float) -> Column:
    """How likely each whole text has label 1, from 0 to 1; null and empty texts are scored by their statistics too."""
    if isinstance(model, float):
        return F.lit(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return in_blocks(lambda block: pa.array(model.scores(statistics(block))), texts, pa.float64())

    return score(text)
