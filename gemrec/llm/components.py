"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: rows (id, component), ids without a link left out.

    ``links`` has the columns id and hub. Each round hangs every neighbour of an id on the smallest
    id among them (a large star, then a small star), until all links lead straight to the smallest
    id. Chains halve in length, so a few rounds do. A minimum is combined in each task before the
    shuffle and looked up by a join, so an id with very many neighbours is never one task's list.
    """

    def hang(edges: DataFrame, least: DataFrame, keep: str) -> DataFrame:
        return edges.join(least, "a").filter(keep).select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")

    edges = links.select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).filter("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = hang(both, least, "b > a").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        own = down.select("a", F.col("least").alias("b"))
        small = hang(large, down, "b > least").unionByName(own).distinct()
        edges = small.checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = now
