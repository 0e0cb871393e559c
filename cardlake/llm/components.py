"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.plans.materialize import materialize


def _link_to_smallest(edges: DataFrame, among_smaller: bool) -> DataFrame:
    """Links the neighbours of every node to the smallest node around it.

    Either each larger neighbour, or each smaller one and the node itself.  Both
    keep the components.  The smallest neighbour is a partial aggregate, and a
    node with many edges is a skewed join key that adaptive execution splits.
    """
    both = edges if among_smaller else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("node", "least").alias("least")
    )
    joined = both.join(smallest, F.col("a") == F.col("node"))
    if among_smaller:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes in ``edges`` (``a``, ``b``).

    Alternates the two linking steps until every node points straight to the
    smallest node of its component, which takes about the logarithm of the
    longest path in rounds.  Each round is written to the shared folder, so a
    lost executor costs one round at most.  Nodes linked only to themselves are left out.
    """
    current = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    while True:
        current = materialize(_link_to_smallest(_link_to_smallest(current, False), True), "edges")
        # Done when each node has one link and no link ends at a node that links on.
        branching = current.groupBy("a").count().where("count > 1")
        onward = current.join(current.select(F.col("a").alias("next")), F.col("b") == F.col("next"), "left_semi")
        if branching.isEmpty() and onward.isEmpty():
            break
    pairs = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return pairs.unionByName(pairs.select(F.col("component").alias("node"), "component").distinct())
