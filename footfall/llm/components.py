"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.tables import stored


def _hang(links: DataFrame, upward: bool) -> DataFrame:
    """Hang each node's neighbours (larger ones if ``upward``, else smaller ones and itself) on its smallest neighbour."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    if not upward:
        both = both.where("other < node")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    if upward:
        moved = both.where("other > node").join(least, "node").select("other", F.least("node", "least").alias("least"))
    else:
        moved = both.join(least, "node").select("other", "least").union(least)
    return moved.where("other <> least").select(F.col("least").alias("a"), F.col("other").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that is linked to a smaller one.

    ``links`` has two long columns, a and b. The two steps that alternate halve
    the distances to the smallest node, so a few rounds suffice for long chains.
    """
    now = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        size = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == state or not size[0]:
            return now.select(F.col("b").alias("node"), F.col("a").alias("component"))
        state = size
        now = stored(_hang(_hang(now, True), False), "components")
