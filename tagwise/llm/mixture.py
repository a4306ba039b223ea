"""Mixing sources to target weights by budgets that flow down a tree.

The token budget is split from the root over domains, languages and sources by
their weights. A node that holds less than its share gives up the rest: its
siblings take it by their weights, and only what all of them cannot hold goes
to the level above. Each leaf then takes whole passes over its documents and a
prefix of one more pass, each pass in its own seeded order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.llm.scratch import written

#: Relative error allowed where a node's share is compared with its room: dividing by a weight and multiplying again may lose the last bit.
ROUNDING = 1e-9


@dataclass(frozen=True)
class Level:
    """A level of the tree: how to name a document's node, and what a node weighs.

    ``weight`` may use the level's name, those above it and ``supply``, the
    tokens that the node's documents hold. Null and negative weights are zero.
    """

    name: str
    key: Column
    weight: Column


def node_tables(leaves: DataFrame, levels: list[Level], epochs: int) -> list[DataFrame]:
    """For each level its nodes with supply, weight and room, the most tokens that they can take."""
    names = [level.name for level in levels]
    tables: list[DataFrame] = []
    below = leaves.withColumn("room", F.col("supply") * F.lit(float(epochs)))
    for depth in range(len(levels), 0, -1):
        if depth < len(levels):
            below = below.groupBy(*names[:depth]).agg(F.sum("supply").alias("supply"), F.sum("room").alias("room"))
        weight = F.greatest(F.coalesce(levels[depth - 1].weight.cast("double"), F.lit(0.0)), F.lit(0.0))
        below = below.withColumn("weight", weight).withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0))
        tables.insert(0, below.select(*names[:depth], "supply", "weight", "room"))
    return tables


def fill(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """``nodes`` with their budget: each parent's ``given`` split by weight, no node over its room.

    Nodes are taken by how soon they fill up. As long as a node's room is below
    its share of what is left, it is filled; the others share the remainder.
    """
    group = Window.partitionBy(*parents)
    order = group.orderBy(F.try_divide("room", "weight").asc_nulls_first(), *[c for c in nodes.columns if c not in ("supply", "weight", "room", "given")])
    filled = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rate = F.coalesce(F.try_divide(F.col("given") - filled, sharing), F.lit(0.0))
    return (
        nodes.withColumn("rate", rate).withColumn("full", F.col("room") <= F.col("rate") * F.col("weight") * (1 + ROUNDING))
        .withColumn("rate", F.coalesce(F.max(F.when(~F.col("full"), F.col("rate"))).over(group), F.lit(0.0)))
        .withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(F.least("room", F.col("rate") * F.col("weight"))))
        .drop("rate", "full", "given")
    )


def leaf_budgets(leaves: DataFrame, levels: list[Level], share: float, epochs: int) -> DataFrame:
    """The leaves with the tokens that each may give to a mixture of ``share`` times all tokens."""
    names = [level.name for level in levels]
    for depth, nodes in enumerate(node_tables(leaves, levels, epochs)):
        if depth:
            budgets = fill(nodes.join(given, names[:depth]), names[:depth])
        else:
            root = [F.lit(0)]
            budgets = fill(nodes.withColumn("given", F.sum("supply").over(Window.partitionBy(*root)) * share), root)
        given = budgets.select(*names[: depth + 1], F.col("budget").alias("given"))
    return leaves.join(given.withColumnRenamed("given", "budget"), names)


def mix_sources(docs: DataFrame, levels: list[Level], tokens: Column, share: float, doc_id: str = "doc_id",
                epochs: int = 1, seed: int = 0, bucket_docs: int | None = None) -> DataFrame:
    """One row for each copy of a document in the mixture: doc_id, the level names, n_tokens and epoch (from 0).

    ``bucket_docs`` is the number of documents that a task sorts at once, by
    default the square root of its leaf's. The mixture holds ``share`` times the tokens of ``docs``, or less where
    ``epochs`` passes over all that has a weight do not give as many.
    A leaf never goes over its budget, and misses it by less than the document
    after its prefix. Level keys that are null count as empty names, null
    ``tokens`` as none. A leaf that holds no tokens at all gives nothing. Ties in the seeded order go to the smaller doc_id, and repeated rows
    are told apart by nothing else, so they stay neighbours. No rows give no rows.
    """
    names = [level.name for level in levels]
    sized = written(
        docs.select(
            F.col(doc_id).alias("_id"), F.greatest(F.coalesce(tokens.cast("long"), F.lit(0)), F.lit(0)).alias("n_tokens"),
            *(F.coalesce(level.key.cast("string"), F.lit("")).alias(level.name) for level in levels)),
        "mixture-rows",
    )
    leaves = written(sized.groupBy(*names).agg(F.sum("n_tokens").cast("double").alias("supply"), F.count(F.lit(1)).alias("docs")), "mixture-leaves")
    plan = (
        leaf_budgets(leaves, levels, share, epochs)
        .withColumn("whole", F.coalesce(F.floor(F.try_divide("budget", "supply")), F.lit(0)))
        .withColumn("rest", F.col("budget") - F.col("whole") * F.col("supply"))
        .withColumn("buckets", F.ceil(F.col("docs") / bucket_docs if bucket_docs else F.sqrt("docs")))
        .select(*names, "whole", "rest", "buckets")
    )
    plan = written(plan, "mixture-plan")
    # The order of the last pass, cut into buckets of about equal length, so that no leaf is sorted as a whole.
    place = F.xxhash64(F.lit(seed), "whole", F.col("_id").cast("string"))
    rows = sized.join(plan, names).withColumn("place", place).withColumn(
        "bucket", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * F.col("buckets")))
    sizes = rows.groupBy(*names, "bucket").agg(F.sum("n_tokens").alias("size"))
    before = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    placed = rows.join(sizes, [*names, "bucket"]).withColumn("left", F.col("rest") - F.col("before"))
    inside = placed.where((F.col("left") > 0) & (F.col("size") <= F.col("left")))
    running = Window.partitionBy(*names, "bucket").orderBy("place", "_id").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        placed.where((F.col("left") > 0) & (F.col("size") > F.col("left")))
        .withColumn("through", F.sum("n_tokens").over(running)).where(F.col("through") <= F.col("left"))
    )
    out = [F.col("_id").alias(doc_id), *names, "n_tokens"]
    last = inside.select(*out, F.col("whole").cast("int").alias("epoch")).union(cut.select(*out, F.col("whole").cast("int").alias("epoch")))
    passes = sized.join(plan.where("whole > 0"), names).select(*out, F.explode(F.sequence(F.lit(0), F.col("whole").cast("int") - 1)).alias("epoch"))
    return passes.union(last)
