"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashsense.session import cut_lineage, drop_stages


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbours and itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it can reach.

    ``edges`` holds pairs of integers ``a`` and ``b`` in any order; loops and
    repeats are allowed, rows with a null are not links.  Columns: ``node``
    and ``component``.  Nodes without links are not listed.
    """
    def tidy(step: DataFrame, *used: DataFrame) -> DataFrame:
        step = cut_lineage(step.where("a <> b").distinct(), "stars")
        drop_stages(*used)
        return step

    edges = tidy(edges.select("a", "b"))
    before = None
    while True:
        large = tidy(_large_star(edges), edges)
        edges = tidy(_small_star(large), large)
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before or not state[0]:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
