"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.sources.scratch import write_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``);
    the component is its smallest node.

    Alternates two steps until the edges stay as they are. Large star: every
    node links its larger neighbours to its smallest neighbour. Small star:
    every node links its smaller neighbours to the smallest of them. Paths
    shrink by about half each time, so a chain of n nodes takes about log n
    turns. A step is an aggregate (combined before its shuffle) and a join in
    which one side has each node once, so a node with very many neighbours is
    never gathered in one place. The joins merge sorted sides: a broadcast would
    bring the nodes to the driver, at many times their size in a file.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = write_scratch(links.where("a > b").distinct(), "links")
    before = None
    while (now := _signature(links)) != before:
        before = now
        links = write_scratch(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).head())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(lowest.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest.hint("merge"), "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).distinct()
