"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolley.session import cut_lineage, release


def connected_components(links: DataFrame) -> DataFrame:
    """The connected components of links between two longs ``a`` and ``b``.

    Returns ``node`` and ``component`` (the smallest node reachable) for every node but the smallest of each
    component.  Each round links the larger neighbours of every node to its smallest neighbour, then the smaller
    ones, until nothing changes; the number of rounds grows with the logarithm of a component's size.  Rounds
    are written to the shared checkpoint folder, and joined without a broadcast, as links compress to small files.  Null ends and links of a node to itself are ignored.
    """
    ends = F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    edges = cut_lineage(links.where("a <> b").select(*ends).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        before = state
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("low"))
        larger = both.where("other > node").join(lowest.hint("merge"), "node").select(F.col("other").alias("hi"), F.col("low").alias("lo"))
        larger = larger.distinct()
        lowest = larger.groupBy("hi").agg(F.min("lo").alias("low"))
        smaller = larger.join(lowest.hint("merge"), "hi").select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("low").alias("lo"))
        old, edges = edges, cut_lineage(smaller.where("hi <> lo").distinct())
        release(old)
