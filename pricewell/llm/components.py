"""Connected components of a large set of links, by shuffles alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.workspace import new_workspace


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For (node, other) pairs: each node, its others, and the smallest of them all, ``root``."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("root"))
    return pairs.join(smallest.withColumn("root", F.least("node", "root")), "node")


def _shorten(links: DataFrame) -> DataFrame:
    """One round: larger neighbours of each node, then its smaller ones, are linked to its smallest neighbour."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    up = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other")).distinct()
    down = _to_smallest(up)
    return (
        down.select(F.explode(F.array("node", "other")).alias("node"), F.col("root").alias("other"))
        .where("node > other")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (node > other) that is not the smallest of its component.

    Rounds go on until no link changes, about the logarithm of the longest path.
    Each round is written to the shared folder, so lost executors cost one round at most.
    """
    spark, folder = links.sparkSession, new_workspace(links.sparkSession, "components")
    state, turn = None, 0
    while True:
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.withColumnRenamed("other", "root")
        state, turn = now, turn + 1
        links = _shorten(links)
