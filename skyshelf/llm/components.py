"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of the links ``(a, b)``.

    Each pass joins every node to its neighbour of lowest rank and shrinks the graph to the nodes
    joined to. Ranks are hashes that change with each pass, so chains of any length shrink by a
    constant share. Nothing but the number of links left comes to the driver.
    """
    left = cut_lineage(links.select("a", "b").where("a <> b").distinct(), "links")
    nodes = left.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    groups = cut_lineage(nodes.withColumn("root", F.col("node")), "groups")
    turn = 0
    while not left.isEmpty():
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("rank"), F.col(c).alias("node"))
        both = left.select("a", "b").union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(rank("b")).alias("to"))
        to = cut_lineage(lowest.select(F.col("a").alias("root"), F.least(rank("a"), "to")["node"].alias("to")), "joined")
        # a node that others join may itself join another one: follow such chains by doubling
        while True:
            ahead = to.select(F.col("root").alias("to"), F.col("to").alias("then"))
            further = cut_lineage(to.join(ahead, "to").select("root", "to", "then"), "joined")
            moving = not further.where("`to` <> `then`").isEmpty()
            to = further.select("root", F.col("then").alias("to"))
            if not moving:
                break
        groups = cut_lineage(
            groups.join(to, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "groups"
        )
        a, b = to.select(F.col("root").alias("a"), F.col("to").alias("a_to")), to.select(F.col("root").alias("b"), F.col("to").alias("b_to"))
        shrunk = left.join(a, "a").join(b, "b").where("a_to <> b_to")
        left = cut_lineage(
            shrunk.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "links"
        )
    smallest = groups.groupBy("root").agg(F.min("node").alias("component"))
    return groups.join(smallest, "root").select("node", "component")
