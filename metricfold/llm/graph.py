"""Connected components over edge tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricfold.llm.workspace import discard, stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edge table ``(a, b)``; root is the component's smallest node.

    Every node takes the smallest label among its neighbours, then its label's
    own label, until nothing changes. Labels stay in the shared folder between
    rounds; only the number of changed nodes reaches the driver.
    """
    edges = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")), "labels")
    while True:
        offered = edges.join(labels.select("node", "root"), edges["b"] == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        closer = labels.select("node", "root").join(offered, "node").select("node", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        onward = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = closer.join(onward, "root").select("node", F.least("root", "next").alias("root"), (F.least("root", "next") < F.col("was")).alias("moved"))
        moved = stored(moved, "labels")
        discard(labels)
        labels = moved
        if moved.where("moved").isEmpty():
            return labels.select("node", "root")
