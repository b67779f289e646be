"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (``a``, ``b``).

    Returns one row (``node``, ``root``) for each node that has an edge to
    another node.  Alternates two steps until nothing changes, after which
    every node points straight at its root: larger neighbours of a node move
    to the smallest neighbour, then smaller neighbours do.  Both aggregate
    before they shuffle, so a node with very many edges is no bottleneck, and
    the edge table never grows beyond its first size.  Each pass is written to
    the shared folder.
    """
    links = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = stored(
            small.select("a", F.col("m").alias("b"))
            .unionByName(small.where("b <> m").select(F.col("b").alias("a"),
                                                      F.col("m").alias("b")))
            .distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")),
                        F.count_distinct("a")).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
