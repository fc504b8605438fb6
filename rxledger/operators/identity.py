"""Prescriber identities: name spellings grouped by chains of shared name words.

Two spellings are linked when they share at least two distinct words. Rather
than pairing every two names that share a word (quadratic in a popular
word's group), each name is linked to the *pairs of words* it contains, a
handful per name. Two names share two words exactly when they share one
such word pair, so the connected components of the bipartite graph
``name - word pair`` are the identities, and the graph grows linearly with
the names.

The smallest name of a component stands for the identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .access import strict_name_words
from .components import connected_components


def word_pair_edges(names: DataFrame) -> DataFrame:
    """``(name, pair)`` edges: every unordered pair of a name's distinct words."""
    words = names.select("name", F.array_sort(strict_name_words(F.col("name"))).alias("w"))
    pairs = words.select("name", F.explode(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("w") - 1, F.lit(0))),
        lambda i: F.transform(F.slice("w", i + 2, F.size("w")), lambda b: F.concat_ws("\u0001", F.get("w", i), b)),
    )).alias("ps")).select("name", F.explode("ps").alias("pair"))
    return pairs.distinct()


def identity_clusters(names: DataFrame) -> DataFrame:
    """One row per distinct name with its cluster (smallest name) and cluster size."""
    distinct = names.select("name").filter(F.col("name").isNotNull()).distinct()
    # The first letter keeps names and word pairs apart, and names first.
    edges = word_pair_edges(distinct).select(F.concat(F.lit("n"), "name").alias("a"), F.concat(F.lit("p"), "pair").alias("b"))
    found = connected_components(edges).withColumnRenamed("node", "_node")
    labels = (distinct.join(found, F.concat(F.lit("n"), "name") == F.col("_node"), "left")
              .select("name", F.coalesce(F.expr("substring(component, 2)"), "name").alias("cluster")))
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster").select("name", "cluster", "cluster_size").orderBy("cluster", "name")
