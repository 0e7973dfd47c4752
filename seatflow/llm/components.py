"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatflow.llm.common import written


def _with_least(links: DataFrame) -> DataFrame:
    """links (a, b) with least, the smallest of a and all its b."""
    least = links.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_b")).select("_a", F.least("_a", "_b").alias("least"))
    return links.join(least, F.col("a") == F.col("_a")).drop("_a")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: node, component (its smallest node).

    links has columns a and b; direction, repeats and links of a node to itself
    don't matter. Two steps alternate until nothing changes: each node's larger
    neighbours are linked to its smallest one, then its smaller ones are. Trees
    become stars in a number of rounds that grows with the logarithm of their
    depth. A node with very many links is only ever joined to one number.
    """
    stars = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _with_least(large)
        moved = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b")))
        stars = written(moved.where("a <> b").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
