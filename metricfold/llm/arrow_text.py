"""Word and byte arrays over Arrow text columns, shared by the batch operators.

Texts are worked on in blocks of bounded size, so memory follows the block and
the longest single text, not the number of rows in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 << 20


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows with about ``limit`` bytes of text each (one row at least)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop - start
        start = stop


def in_blocks(work: Callable[[pa.Array], pa.Array], texts: pa.Array, kind: pa.DataType, limit: int = BLOCK_BYTES) -> pa.Array:
    """``work`` applied to blocks of about ``limit`` bytes; ``kind`` is the type of its result, for a batch without rows."""
    done = [work(texts.slice(start, length)).cast(kind) for start, length in text_blocks(texts, limit)]
    return pa.concat_arrays(done) if done else pa.array([], kind)


def _pieces(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Row boundaries and values of a list array, without its empty strings."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(lists)
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return before[np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])], flat.filter(full)


def words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words between ASCII white space: row i holds words[starts[i]:starts[i + 1]]; a null text has none."""
    return _pieces(pc.ascii_split_whitespace(pc.fill_null(texts, "")))


def coded(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value's number in the dictionary of the distinct values, and that dictionary."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def hashed(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each value, the same in every batch; each distinct value is hashed once."""
    codes, vocabulary = coded(values)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_pylist()), np.uint64, len(vocabulary))[codes]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and each text's boundaries in it; nulls are empty."""
    whole = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), pa.scalar("", pa.large_string()), pa.scalar("", pa.large_string()))
    bounds = np.frombuffer(whole.buffers()[1], np.int64)[: len(whole) + 1]
    data = whole.buffers()[2]
    return np.frombuffer(data, np.uint8)[: bounds[-1]] if data is not None else np.zeros(0, np.uint8), bounds


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of values[starts[i]:ends[i]] for each i; an empty range gives 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[np.maximum(ends, starts)] - total[starts]


def scrambled(x: np.ndarray) -> np.ndarray:
    """A 64-bit mix in which every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))
