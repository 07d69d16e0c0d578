"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node of its neighbourhood."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.join(least, "a").where("b > a and b > low")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them. Links have a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Both contractions keep one row per link at most, and their minima are partially aggregated, so a
    node with very many links is never gathered in one task. Rounds grow with the logarithm of the
    longest chain. Self-links and links with a NULL end are ignored; no links give no rows.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    state = None
    while True:
        summary = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(summary) == state or not summary[0]:
            break
        state = tuple(summary)
        links = stored(_small_star(_large_star(links)))
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
