"""Connected components of graphs that fit no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankworks.storage import stored


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of the edges; the component is its smallest node.

    Direction, repeated edges and self-links make no difference; edges with a
    null end are left out.  Each round links the larger neighbours of every
    node, and then the smaller ones, to the smallest node among them, which
    turns every component into a star in a number of rounds that grows with
    the logarithm of its size, also for long chains and hubs.
    """
    given = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    links = stored(_ordered(given), "component-links")
    while not _only_stars(links):
        links = stored(_ordered(_relinked(_relinked(links, larger=True), larger=False)), "component-links")
    return nodes.join(links.select(F.col("a").alias("node"), "b"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))


def _only_stars(links: DataFrame) -> bool:
    """Whether every node with a link has one, to a node without any."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in")).union(links.select("b", F.lit(0), F.lit(1)))
    seen = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return seen.filter((F.col("out") > 1) | ((F.col("out") == 1) & (F.col("in") == 1))).isEmpty()


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _relinked(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to the smallest node near it."""
    both = links.union(links.select("b", "a")) if larger else links
    least = stored(both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")), "component-heads")
    near = both.join(least, "a")
    if larger:
        return near.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
