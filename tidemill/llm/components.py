"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``root``.  Alternates two steps that rewire links to the
    smallest neighbour, first those of larger nodes, then those of smaller ones,
    until the links form stars.  Neighbourhoods are reduced to their minimum, never
    gathered, so a node with very many links is no burden to one task.
    """

    def rewired(links: DataFrame, both_ways: bool) -> DataFrame:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = around.join(least, "a")
        if both_ways:  # larger neighbours go to the smallest
            return moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))).filter("a != b").distinct()

    def state(links: DataFrame):
        return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = state(links)
    while before[0]:
        links = stored(rewired(rewired(links, True), False), "links")
        now = state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
