"""Connected components of a graph of long ids, by alternating star contractions.

Every round links each node straight to the smallest node it can see, first
among its larger neighbours, then among its smaller ones. The links become
stars around each component's smallest node in a logarithmic number of rounds.
Only two numbers per round reach the calling process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_roots(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links do
    not matter. Returns ``node`` and ``root``; a component's smallest node and
    nodes without links have no row.
    """
    links = (links.where("a != b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .distinct().checkpoint())
    seen = None
    while (now := _summary(links)) != seen:
        seen = now
        links = _small_star(_large_star(links)).distinct().checkpoint()
    return links


def _summary(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("low"))
    return (both.join(least, "node").where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("low"))
    moved = links.join(least, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.unionByName(least.select("node", F.col("low").alias("root")))
