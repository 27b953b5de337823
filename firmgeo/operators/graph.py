"""Connected components of a large graph, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for the long columns ``a, b`` of ``links``.

    ``component`` is the smallest node that links reach.  In each turn every
    node joins the node with the smallest hash at most two links away, and nodes
    that joined the same one become a single node.  So a star shrinks to one
    node at once, and as the hash changes per turn, chains shrink as fast; the
    number of turns grows with the logarithm of the longest path.  Each turn
    only handles what the last one left; the joins are followed back at the end.
    Nothing is gathered in one place.
    """
    edges, turns = cut_lineage(links.where("a <> b").select("a", "b").distinct()), []
    while not edges.isEmpty():
        def ranked(c: str, turn: int = len(turns)):
            return F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("h"), F.col(c).alias("to"))

        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(ranked("b")).alias("_b"), F.min(ranked("a")).alias("_a"))
        first = cut_lineage(first.select("a", F.least("_a", "_b").alias("best")))
        second = both.join(first.withColumnRenamed("a", "b"), "b").select("a", "best").union(first)
        joins = cut_lineage(second.groupBy("a").agg(F.min("best")["to"].alias("to")).withColumnRenamed("a", "from"))
        turns.append(joins)
        moved = edges.join(joins.select(F.col("from").alias("a"), F.col("to").alias("_a")), "a")
        moved = moved.join(joins.select(F.col("from").alias("b"), F.col("to").alias("_b")), "b")
        edges = cut_lineage(moved.where("_a <> _b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct())
    if not turns:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = turns.pop().select(F.col("from").alias("node"), F.col("to").alias("label"))
    while turns:
        later = labels.withColumnRenamed("node", "to")
        labels = cut_lineage(turns.pop().join(later, "to", "left").select(F.col("from").alias("node"), F.coalesce("label", "to").alias("label")))
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
