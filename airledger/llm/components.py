"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected links (a, b): one row (node, component) per linked node.

    A component is named by its smallest node. Every step replaces links by
    links to smaller neighbours and never gathers a component in one place;
    the number of steps grows with the logarithm of the largest component.
    """
    edges = stored(_pointing_down(links), "links")
    state = _fingerprint(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        now = _fingerprint(edges)
        if now == state:
            break
        state = now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        roots.distinct()
    )


def _pointing_down(links: DataFrame) -> DataFrame:
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    return links.filter(F.col("a") != F.col("b")).select(high, low).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    lowest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    down = edges.select("high", F.col("low").alias("node"))
    # A node without smaller neighbours is itself the smallest around.
    moved = down.join(lowest, "node", "left").select(
        "high", F.coalesce("lowest", "node").alias("low")
    )
    own = lowest.select(F.col("node").alias("high"), F.col("lowest").alias("low"))
    return moved.union(own).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("lowest"), F.max("low").alias("largest"))
    own = lowest.select("high", F.col("lowest").alias("low"))
    several = lowest.filter(F.col("lowest") != F.col("largest")).select("high", "lowest")
    others = edges.join(several, "high").filter(F.col("low") != F.col("lowest"))
    return own.union(others.select(F.col("low").alias("high"), F.col("lowest").alias("low"))).distinct()
