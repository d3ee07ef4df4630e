"""Exact centroid clustering with a table of distances to fixed pivots (LAESA).

Each vector's distances to a few pivots are stored once. In every round the
difference between a vector's and a centroid's distance to the same pivot is a
lower bound for the distance between the two, so most centroids are ruled out
without touching components. The others are compared exactly in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.llm.workspace import discard, stored

#: Vectors that are compared at a time, which bounds a task's memory.
BLOCK = 4096
#: Whole-number components lie below this, so that squared distances of up to 500 dimensions fit 64 bits.
LARGEST = 1 << 26


def whole_vector(vector: Column, width: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null unless there are ``width`` finite ones whose results are below LARGEST."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    sound = (F.size(vector) == width) & F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return F.when(sound, F.transform(scaled, lambda x: F.floor(x).cast("int")))


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different points, each the furthest from those before it."""
    chosen = [0]
    far = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < count and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every vector to every point."""
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(axis=1)) for p in points], axis=1)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, from_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
    least = np.zeros((len(vectors), len(centroids)))
    for own, theirs in zip(to_pivots.T, from_pivots.T):
        np.maximum(least, np.abs(own[:, None] - theirs), out=least)
    best = ((vectors - centroids[least.argmin(axis=1)]) ** 2).sum(axis=1)
    # Bounds are lowered a little, as roots are rounded.
    left = np.maximum(least * (1 - 1e-9) - 1e-6, 0) ** 2 <= best[:, None]
    exact = np.full(left.shape, np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(left[:, number])
        exact[rows, number] = ((vectors[rows] - centroid) ** 2).sum(axis=1)
    found = exact.argmin(axis=1)
    return found, exact[np.arange(len(vectors)), found]


def _matrix(column: pa.Array, width: int, number: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(number).reshape(-1, width)


def cluster_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", width: int = 64, clusters: int = 40, rounds: int = 5, pivots: int = 12, scale: int = 256, seed: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` for every sound vector, and the final centroids by number.

    Components become ``floor(scale * x)``. The first centroids are the vectors
    with the smallest hashes of seed and id. In each round vectors go to the
    nearest centroid (squared distance, ties to the smaller number), which then
    moves to the rounded-down mean of its vectors; an empty one stays. A last
    assignment follows. Vectors that are null, of another width, or hold null,
    non-finite or huge components (see LARGEST) take no part. With fewer vectors
    than ``clusters`` each starts a cluster. Repeated rows count each.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(vec_id).cast("string"), F.lit(""))), 256)
    rows = vectors.select(F.col(vec_id).alias("id"), key.alias("key"), whole_vector(F.col(vector), width, scale).alias("x")).where("x is not null")
    centroids = np.array([r["x"] for r in rows.orderBy("key", "x").limit(clusters).collect()], np.int64).reshape(-1, width)
    id_type = vectors.schema[vec_id].dataType.simpleString()
    schema = f"`{vec_id}` {id_type}, cluster int, distance bigint"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema), centroids
    fixed = spread_out(centroids, pivots)

    def with_distances(batches):
        for batch in batches:
            table = distances(_matrix(batch.column("x"), width, np.int64), fixed)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("x"), pa.FixedSizeListArray.from_arrays(table.ravel(), len(fixed)).cast(pa.list_(pa.float64()))], names=["id", "x", "to_pivots"])

    table = stored(rows.select("id", "x").mapInArrow(with_distances, f"id {id_type}, x array<int>, to_pivots array<double>"), "pivot-distances")

    def assigned(batches, centroids):
        """Blocks of rows with their vectors, nearest centroids and distances."""
        from_pivots = distances(centroids, fixed)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                x = _matrix(block.column("x"), width, np.int64)
                yield block, x, *nearest(x, _matrix(block.column("to_pivots"), len(fixed), np.float64), centroids, from_pivots)

    for _ in range(rounds):

        def partial_sums(batches, centroids=centroids):
            totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for _, x, found, _ in assigned(batches, centroids):
                for number in np.unique(found):
                    totals[number] += x[found == number].sum(axis=0)
                counts += np.bincount(found, minlength=len(centroids))
            number, place = np.indices(totals.shape)
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (number, place, totals, np.repeat(counts, width))], names=["cluster", "place", "total", "n"])

        moved = table.mapInArrow(partial_sums, "cluster bigint, place bigint, total bigint, n bigint").groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        centroids = centroids.copy()
        for cluster, place, total, n in moved.where("n > 0").collect():  # a row per component, whatever the number of vectors
            centroids[cluster, place] = total // n

    def last(batches):
        for block, _, found, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(found.astype(np.int32)), pa.array(distance)], names=[vec_id, "cluster", "distance"])

    result = stored(table.mapInArrow(last, schema), "clusters")
    discard(table)
    return result, centroids
