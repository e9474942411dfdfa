"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.texts import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the smallest node.

    Each round maps every node to the first of itself and its neighbours, in an order that a
    hash draws anew, and rewrites the links between the images.  In a random order about
    half of the nodes that still have a link are first nowhere and drop out, whatever the
    component's shape, so the rounds grow with the logarithm of the largest component.  A hub
    with many neighbours costs nothing extra: minima are taken before the shuffle too.  Each
    round is a stored table, so a lost executor repeats one round at most.
    """
    links = materialize(links.where("a <> b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        drawn = lambda node: F.struct(F.xxhash64(F.lit(len(rounds)), node).alias("place"), F.col(node).alias("node"))
        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(drawn("b")).alias("first"))
        step = materialize(
            first.select(F.col("a").alias("node"), F.least(drawn("a"), "first")["node"].alias("root")), "round"
        )
        rounds.append(step)
        left = step.toDF("a", "a_root")
        right = step.toDF("b", "b_root")
        links = materialize(
            links.join(left, "a")
            .join(right, "b")
            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
            .where("a <> b")
            .distinct(),
            "links",
        )
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds[0]
    for step in rounds[1:]:
        later = step.toDF("root", "next")
        found = found.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    found = materialize(found, "last-images")
    smallest = found.groupBy("root").agg(F.min("node").alias("smallest"))
    return found.join(smallest, "root").select("node", F.col("smallest").alias("root"))
