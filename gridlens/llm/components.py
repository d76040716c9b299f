"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named by one of its nodes.

    In each round every node joins its smallest neighbour, if that is smaller
    than itself, and the links between joined nodes go on to the next round.
    A third of the nodes or more go in a round, and a star takes one.
    """
    links = materialize(links.select("a", "b").filter("a != b").distinct())
    steps = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")))
        steps.append(parents)
        left = parents.select("a", F.col("parent").alias("pa"))
        right = parents.select(F.col("a").alias("b"), F.col("parent").alias("pb"))
        onward = links.join(left, "a").join(right, "b").filter("pa != pb")
        onward = onward.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
        links = materialize(onward.distinct(), replaces=links)
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    named = steps[-1].select(F.col("a").alias("node"), F.col("parent").alias("component"))
    for parents in reversed(steps[:-1]):
        higher = named.withColumnsRenamed({"node": "parent", "component": "top"})
        named = parents.join(higher, "parent", "left").select(
            F.col("a").alias("node"), F.coalesce("top", "parent").alias("component")
        )
    named = materialize(named)
    for table in (*steps, links):
        discard(table)
    return named
