"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.scratch import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of the edges ``(a, b)``; root is the smallest node of its component.

    Each round points every node to its smallest neighbour and draws the edges
    anew between those, which keeps components whole and shrinks them fast
    where node numbers have no order along paths, such as hashes. Rounds end
    when no edge is left; the driver only sees whether there is one.
    """
    edges = written(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("next"))
        lowest = written(lowest, "lowest")
        left, right = lowest.toDF("a", "next_a"), lowest.toDF("b", "next_b")
        edges = written(
            edges.join(left, "a").join(right, "b").where("next_a <> next_b")
            .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b")).distinct(),
            "edges",
        )
        if labels is None:
            labels = lowest.toDF("node", "root")
        else:
            step = lowest.toDF("root", "next")
            labels = labels.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return labels
