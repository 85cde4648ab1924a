"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.scratch import written


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest one: each node's larger neighbours, or itself and its smaller ones."""
    both = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = (both.where("b > a") if larger else both).join(least, "a").select(
        F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node points at one other only, and nothing pointed at points on."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("pointed")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("points"), F.lit(1).alias("pointed")))
    nodes = ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("pointed").alias("pointed"))
    return nodes.where("points > 1 or points = 1 and pointed = 1").isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every linked node but the smallest.

    Links (a, b) turn into stars around the smallest node by pointing larger and
    smaller neighbours in turn at a node's least neighbour. Rounds grow with the
    logarithm of the longest path, and no node's neighbours are ever gathered.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "stars")
    while not _settled(links):
        links = written(_stars(written(_stars(links, True), "stars"), False), "stars")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def extended(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels that ``connected`` would give with more links, from those it gave before.

    Only the components that the new links join are walked, each as one node.
    """
    def at(side: str) -> DataFrame:
        return labels.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))

    joined = connected(links.join(at("a"), "a", "left").join(at("b"), "b", "left").select(
        F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("into"))
    return written(labels.join(moved, "component", "left").select(
        "node", F.coalesce("into", "component").alias("component")).unionByName(joined), "labels")
