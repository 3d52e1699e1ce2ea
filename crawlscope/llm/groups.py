"""Groups of linked items: connected components over a table of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.operators.traversal import is_star_forest, large_star, small_star
from crawlscope.session import checkpointed


def linked_groups(pairs: DataFrame) -> DataFrame:
    """(node, group) for every node of ``pairs`` (a, b) that is not the least of its group.

    The group is the smallest node that can be reached over the pairs. Alternating star
    rounds shrink every group to a star in O(log^2 n) rounds; each round is checkpointed.
    """
    edges = checkpointed(
        pairs.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).filter("u < v").distinct()
    )
    while not is_star_forest(edges):
        edges = checkpointed(small_star(checkpointed(large_star(edges))))
    return edges.select(F.col("v").alias("node"), F.col("u").alias("group"))
