"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.native import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; the smallest node names it.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. Minima are combined before the
    shuffle, and a node with very many neighbours can be split between tasks in the join.
    """
    down = settled(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                down.select("b", "b").distinct()
            )
        state = found
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = settled(
            up.join(least, "a")
            .where("b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", "least"))
            .distinct()
        )
