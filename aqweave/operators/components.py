"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqweave.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node is linked to, directly or not: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``; direction, repeats and links of a
    node to itself don't matter, and links with a null are left out.  Nodes
    without links to others are not returned.

    Every round points all neighbours of a node to the smallest among them,
    first the larger neighbours and then the smaller ones.  Rounds needed grow
    with the logarithm of a component's width.  A round never holds more links
    than there were at first, and it is checkpointed, so lost executors cost
    one round at most.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
