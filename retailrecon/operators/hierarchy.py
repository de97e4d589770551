"""Hierarchy closure: every (ancestor, descendant) pair of a parent-link tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All ancestor-descendant pairs of ``edges(child, parent)`` with their hop count.

    The frontier of new pairs is extended by one parent link per round until it
    is empty (a fixed point), however deep the tree; a cycle, in which a node
    would be its own ancestor, is an error.  Each round's frontier is checkpointed to the
    session's checkpoint folder, so the plan does not grow with the depth and a
    lost executor recomputes only the current round.
    """
    shared_dir(edges.sparkSession)
    links = edges.select(F.col("child").alias("_c"), F.col("parent").alias("_p")).distinct()
    frontier = links.select(F.col("_p").alias("ancestor"), F.col("_c").alias("descendant"),
                            F.lit(1).alias("depth")).checkpoint()
    result = frontier
    while True:
        frontier = (frontier.join(links, frontier["ancestor"] == links["_c"])
                    .select(F.col("_p").alias("ancestor"), "descendant", (F.col("depth") + 1).alias("depth"))
                    .checkpoint())
        if frontier.isEmpty():
            return result
        if not frontier.filter(F.col("ancestor") == F.col("descendant")).isEmpty():
            raise ValueError("the parent links have a cycle")
        result = result.unionByName(frontier)
