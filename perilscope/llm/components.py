"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, label) for every id in ``edges`` (a, b): ids have equal labels if edges connect them.

    Each round every label joins its neighbour of least random priority, which removes a constant
    share of the labels whatever the graph's shape; the contracted edges are written and read back,
    so a lost executor costs one round at most.
    """
    links = edges.where("a != b").select("a", "b")
    links = materialize(links.union(links.select("b", "a")).distinct(), "links")
    labels = materialize(links.select(F.col("a").alias("id"), F.col("a").alias("label")).distinct(), "labels")
    turn = 0
    while not links.isEmpty():
        def order(column):
            return F.struct(F.xxhash64(column, F.lit(turn)).alias("priority"), F.col(column).alias("to"))

        best = links.groupBy("a").agg(F.least(F.min(order("b")), F.min(order("a")))["to"].alias("to"))
        best = materialize(best.withColumnRenamed("a", "from"), "joins")
        labels = materialize(labels.join(best, labels["label"] == best["from"], "left")
                             .select("id", F.coalesce("to", "label").alias("label")), "labels")
        moved = links.join(best, links["a"] == best["from"]).select(F.col("to").alias("a"), "b")
        moved = moved.join(best, moved["b"] == best["from"]).select("a", F.col("to").alias("b"))
        links = materialize(moved.where("a != b").distinct(), "links")
        turn += 1
    return labels
