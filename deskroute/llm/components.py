"""Connected components of a graph of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.sources.tables import scratch_root


def components(links: DataFrame) -> DataFrame:
    """One row per linked node: node and component, the smallest node that it is connected to.

    `links` has integer columns a and b; direction, repeats and loops do not matter. Each round hangs
    every node's larger neighbours, then its smaller ones, on its smallest neighbour, until each
    component is a star. The number of rounds grows with the logarithm of a component's diameter.
    Every round is checkpointed, and only counts come to the driver.
    """
    scratch_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    while True:
        before = _signature(edges)
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = _hang(both, F.col("v") > F.col("u"))
        edges = _hang(stars, F.lit(True)).distinct().checkpoint()
        if _signature(edges) == before:
            break
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(edges.select("v", "v").distinct())


def _hang(edges: DataFrame, moved) -> DataFrame:
    """Link each node's neighbours that are `moved`, and the node itself, to its smallest neighbour."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    neighbours = edges.where(moved).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return neighbours.union(least.select("u", F.col("m").alias("v"))).where("u != v")


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
