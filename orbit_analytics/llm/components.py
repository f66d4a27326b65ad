"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbit_analytics.llm.folders import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Repeated edges, either direction and loops are fine; no edges give no rows.
    Each step hangs a node's larger neighbours, then its smaller ones, on the
    smallest, until every component is a star.  The steps grow with the
    logarithm of the graph and no step gathers a node's neighbours.
    """

    def hang(links: DataFrame) -> DataFrame:
        """Link ``b`` of every edge, and ``a``, to the smallest ``b`` of ``a``."""
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        return links.join(least, "a")

    links = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hang(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        smaller = hang(larger)
        links = written(smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                        .unionByName(smaller.select("a", F.col("least").alias("b"))).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
