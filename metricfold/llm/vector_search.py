"""Exact top-k search by inner product with MaxScore over inverted lists.

A term is a dimension with a sign, and its list holds the vectors whose component
has that sign. A query's terms are sorted by the most they can add to a score.
Those that together stay below the k-th best score so far are not essential: a
vector found only there cannot enter the result. The essential lists are
traversed; other terms are looked up only for vectors that are still competitive.
Vectors are dealt into shards, each moved once. Every shard's task holds its
vectors while all queries pass by in batches, and the shards' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most components in a shard, which bound a task's memory to some hundred MB; small tables get MIN_TASKS shards.
SHARD, MIN_TASKS = 1 << 22, 24
#: Terms that are always traversed, as they give the first bound.
LEADING = 8
#: Terms that aren't essential are looked up row by row where fewer than one row in so many is competitive.
SPARSE = 16
#: Queries that traverse the lists together.
TOGETHER = 64


def quantized(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component, or null for a vector that is null, empty or not finite throughout."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound & (F.size(wide) > 0), F.transform(wide, lambda x: F.floor(x * scale)))


class Shard:
    """Inverted lists over the rows of a matrix of whole numbers; ids ascend, so earlier rows win ties.

    Embeddings have few zeros, so the list of a term is a whole column in which
    components of the other sign are 0. Traversing lists for many queries at once
    is then a product of matrices, which is exact for the number type chosen.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], rows[order]
        self.lists = np.concatenate([np.maximum(self.rows, 0), np.minimum(self.rows, 0)], axis=1).T
        self.best = np.concatenate([self.rows.max(axis=0).clip(0), self.rows.min(axis=0).clip(None, 0)])

    def top(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the rows and scores of the ``k`` best vectors, best first, without those with its own id."""
        weights = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1)
        most = weights * self.best  # what each term can add
        order = np.argsort(-most, axis=1, kind="stable")
        place = np.argsort(order, axis=1)
        left = np.cumsum(np.take_along_axis(most, order, 1)[:, ::-1], axis=1)[:, ::-1]
        left = np.concatenate([left, np.zeros((len(queries), 1), left.dtype)], axis=1)  # left[:, i]: what terms i and later can add

        # Rows that lead in the strongest terms get whole scores; the k-th best of those is the first bound.
        gained = np.where(place < LEADING, weights, 0) @ self.lists
        gained[own[:, None] == self.ids] = -1
        count = min(4 * k, len(self.ids))
        first = np.argpartition(-gained, count - 1, axis=1)[:, :count]
        scores = np.where(np.take_along_axis(gained, first, 1) < 0, -np.inf, np.einsum("qcd,qd->qc", self.rows[first], queries))
        bound = np.sort(scores, axis=1)[:, -k] if count >= k else np.full(len(queries), -np.inf)

        # Terms that together stay below the bound are not essential. They are traversed too where most rows are still competitive.
        essential = np.maximum((left >= bound[:, None]).sum(axis=1), LEADING).clip(None, weights.shape[1])[:, None]
        gained += np.where((place >= LEADING) & (place < essential), weights, 0) @ self.lists
        rest = np.take_along_axis(left, essential, 1)
        many = ((gained + rest >= bound[:, None]).sum(axis=1) > len(self.ids) // SPARSE) & (rest[:, 0] > 0)
        gained[many] += np.where(place[many] >= essential[many], weights[many], 0) @ self.lists
        rest[many] = 0

        found = []
        for query, mine, sums, limit in zip(queries, own, gained + rest, bound):
            rows = np.flatnonzero(sums >= limit) if limit > 0 else np.arange(len(self.ids))  # at or below 0, a row without any gain may enter
            rows = rows[self.ids[rows] != mine]
            scores = self.rows[rows] @ query
            best = np.lexsort((rows, -scores))[:k]
            found.append((rows[best], scores[best].astype(np.int64)))
        return found


def _matrix(column: pa.ListArray, width: int, number: type) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), width), number)
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def top_k(vectors: DataFrame, queries: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest integer inner products for each query row.

    ``queries`` is a condition that picks the query rows; all other rows are
    candidates, also the other queries. Ties go to the smaller id. Vectors that
    are null, empty or hold null or non-finite components take no part, nor do
    rows without an id. A vector that is shorter than another counts as zero in
    the dimensions it lacks. Repeated rows are candidates each, and a repeated
    query is asked once.
    """
    rows = vectors.withColumn("is query", queries).select(F.col(vec_id).cast("bigint").alias("id"), "is query", quantized(F.col(vector), scale).alias("x"))
    rows = rows.where("id is not null and x is not null")
    largest = F.max(F.array_max(F.transform("x", lambda v: F.abs(v))))
    total, asked, width, most = rows.agg(F.count("*"), F.count(F.when(F.col("is query"), 1)), F.max(F.size("x")), largest).first()
    # Floating-point numbers hold whole sums exactly below 2^24 and 2^53.
    number = next((n for n, limit in ((np.float32, 1 << 24), (np.float64, 1 << 53)) if (width or 0) * (most or 0) ** 2 < limit), np.int64)
    shards = max(1, -(-total * (width or 1) // SHARD), min(MIN_TASKS, total))

    candidates = rows.select(F.pmod(F.hash("id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "id", "x")
    wanted = rows.where("`is query`").select("id", "x").distinct().select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "id", "x")

    def search(batches):
        """The task's vectors come first and are held as its shard; then all queries pass by."""
        held, shard = [], None
        for batch in batches:
            ids, asks = batch.column("id").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            matrix = _matrix(batch.column("x"), width or 0, number)
            if not asks.all():
                held.append((ids[~asks], matrix[~asks]))
            if not asks.any() or not held and shard is None:
                continue
            if shard is None:
                shard, held = Shard(*(np.concatenate(parts) for parts in zip(*held))), []
            ids, matrix, found = ids[asks], matrix[asks], []
            for start in range(0, len(ids), TOGETHER):
                own = ids[start : start + TOGETHER]
                found += [(np.full(len(at), query_id), shard.ids[at], scores) for query_id, (at, scores) in zip(own, shard.top(matrix[start : start + TOGETHER], own, k))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts)) for parts in zip(*found)], names=["query_id", "vec_id", "score"])

    dealt = candidates.union(wanted).repartitionById(shards, "shard").sortWithinPartitions("asks")
    best = dealt.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    merged = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return merged.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
