"""Connected components of a graph, in a number of rounds that grows with its logarithm.

Each round every node joins the neighbour that a random order puts first, and
the one that this one joined; then the edges are redrawn between those. A constant share of the
nodes disappears each round, whatever the length of the chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``).

    ``component`` is the smallest node of the component. Loops and repeated
    edges are allowed; edges with a null end are ignored.
    """
    edges = written(edges.select("a", "b").where("a is not null and b is not null").distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    joins = []
    left = edges.where("a <> b")
    while not left.isEmpty():
        seed = F.lit(len(joins))
        both = left.union(left.select("b", "a"))
        first = F.min(F.struct(F.xxhash64(seed, "b").alias("rank"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64(seed, "a").alias("rank"), F.col("a").alias("node"))
        joined = both.groupBy("a").agg(first.alias("near")).select(F.col("a").alias("node"), F.least("near", own)["node"].alias("to"))
        joined = written(joined, "joined")
        further = joined.select(F.col("node").alias("to"), F.col("to").alias("next"))
        joined = written(joined.join(further, "to").select("node", F.col("next").alias("to")), "joined")
        joins.append(joined)
        for end in ("a", "b"):
            left = left.join(joined.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        left = written(left.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    roots = None
    for joined in reversed(joins):
        if roots is not None:
            joined = joined.join(roots, joined["to"] == roots["from"], "left").select("node", F.coalesce("root", "to").alias("to"))
        roots = joined.select(F.col("node").alias("from"), F.col("to").alias("root"))
    if roots is None:
        return nodes.select("node", F.col("node").alias("component"))
    found = nodes.join(roots, nodes["node"] == roots["from"], "left").select("node", F.coalesce("root", "node").alias("root"))
    found = written(found, "roots")
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(smallest, "root").select("node", "component")
