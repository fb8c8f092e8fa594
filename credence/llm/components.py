"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node (long) with one node of its component.

    ``links`` has the columns a and b.  Each round maps every node to the
    smallest of itself and its neighbours and replaces the links by those
    between the mapped nodes, until none is left.  The order of nodes is drawn
    anew each round, so even long chains shrink by a constant factor.  The
    result has the columns node and component; nodes without links are absent.
    """
    steps = []
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    while not links.isEmpty():
        turn = F.lit(len(steps))

        def order(node):
            rank = F.xxhash64(node, turn) if steps else F.col(node)
            return F.struct(rank.alias("rank"), F.col(node).alias("node"))

        both = links.union(links.select("b", "a"))
        step = stored(
            both.groupBy("a").agg(F.min(order("b")).alias("near"))
                .select(F.col("a").alias("node"), F.least("near", order("a"))["node"].alias("next")),
            "component-step")
        steps.append(step)
        links = stored(
            links.join(step.select(F.col("node").alias("a"), F.col("next").alias("to_a")), "a")
                 .join(step.select(F.col("node").alias("b"), F.col("next").alias("to_b")), "b")
                 .where("to_a <> to_b")
                 .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                 .distinct(),
            "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = steps.pop().withColumnRenamed("next", "component")
    for step in reversed(steps):
        later = labels.withColumnRenamed("node", "next")
        labels = step.join(later, "next", "left").select(
            "node", F.coalesce("component", "next").alias("component"))
    return labels
