"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for each node of `links` (columns `a` and `b`), as `node` and `root`.

    Each pass hangs a node's larger neighbours, then its smaller ones, below its smallest neighbour, until every
    component is a star. Distances shrink fast, so a chain of n links takes about log n passes. Links between a node
    and itself are ignored: nodes without others are not in the result.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.select(larger, smaller).where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = hung.union(edges.join(lowest, "a").select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(lowest, "a")
        down = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = stored(down.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before = state
