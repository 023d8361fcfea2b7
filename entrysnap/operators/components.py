"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pointing_to_least(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other) with the least of each node's others and itself.
    The least is found by a partial aggregation, so a node with very many others
    is no burden on one task, and meets its pairs in a join that Spark can split."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least.select("node", F.least("node", "least").alias("least")), "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node in ``edges`` (src, dst): columns ``id`` and
    ``component``, the least id that can be reached.

    Alternating large-star and small-star steps hang every node's greater, then
    its smaller neighbours on the least one. The number of rounds grows with the
    logarithm of the graph's size; it runs until no edge changes. Each round is
    checkpointed, so ``spark.checkpoint.dir`` must be set. Edges with a null end
    and loops are ignored.
    """
    current = edges.select("src", "dst").where("src <> dst").distinct().checkpoint()
    before = None
    while True:
        both = current.select(F.col("src").alias("node"), F.col("dst").alias("other"))
        both = both.union(both.select("other", "node"))
        large = _pointing_to_least(both).where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        down = large.distinct().select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        small = _pointing_to_least(down)
        current = (small.select(F.col("other").alias("src"), F.col("least").alias("dst"))
                   .union(small.select("node", "least")).where("src <> dst").distinct().checkpoint())
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select("dst").distinct().select(F.col("dst").alias("id"), F.col("dst").alias("component"))
    return current.select(F.col("src").alias("id"), F.col("dst").alias("component")).union(roots)
