"""Connected components of links that Spark holds as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import written


def _large_star(links: DataFrame) -> DataFrame:
    """Ties each node's larger neighbours to the smallest node next to it."""
    both = links.union(links.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two bigint columns ``a`` and ``b``; order, repeats and self links don't matter.
    Returns ``node`` and ``root``, for every node but the roots; nodes without a link aren't listed.
    Alternating star steps end after a number of rounds that grows with the logarithm of the longest
    chain, and no step gathers a component in one task.
    """
    links = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        links = written(_small_star(_large_star(links)), "links")
