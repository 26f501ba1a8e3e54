"""Large-star/small-star connected components (Kiveris et al., "Connected Components in MapReduce", 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack.runtime import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    ``edges`` has two numeric columns. Each iteration reattaches nodes to smaller ones until the graph is a star
    forest, which takes a logarithmic number of iterations even for long chains. An iteration is a min aggregation and
    a join of materialized tables, so the neighbours of a high-degree node are never collected and Spark can split
    them across tasks.
    """
    pairs = store(_orient_edges(edges))
    steps = cycle([_small_star, _large_star])
    while not _is_star_forest(pairs):
        parents = store(pairs.groupBy("high").agg(F.min("low").alias("parent")))
        pairs = store(_orient_edges(next(steps)(pairs, parents)))
    return pairs.toDF("node", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    return non_loop_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).distinct()


def _large_star(pairs: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return pairs.join(parents.toDF("low", "parent"), "low", "left").select(
        "high", F.coalesce("parent", "low")
    )


def _small_star(pairs: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    return pairs.join(parents, "high").select(
        F.expr("if(low = parent, high, low)"), "parent"
    )


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = pairs.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").count() == 0
