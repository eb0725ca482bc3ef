"""Sharding: place documents by descending a tree of regions, racks and shards with weighted hash draws.

At each level every child draws a waiting time from a hash of its place in the
tree and the document's key, exponentially distributed with the child's weight as
its rate, and the document descends to the quickest.  A node weighs as much as
the shards below it, so it receives documents in proportion.

A draw depends on nothing but the key, the node and its weight.  If a weight
changes, documents therefore move only into or out of the subtrees that hold the
change; inside all others nothing moves.  A shard added in a region of its own
changes no other node, and so takes documents into itself only.  The key and the
tree alone decide, so any cluster and any input order give the same placement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 40
SHARDS_PER_RACK = 5
RACKS_PER_REGION = 4
ROW_BYTES = 16  # a row's size besides its text

Tree = Sequence[Sequence[Sequence[tuple[int, float]]]]


def even_tree(shards: int, per_rack: int = SHARDS_PER_RACK, per_region: int = RACKS_PER_REGION) -> Tree:
    """Regions of racks of (shard, weight 1) for shards 0 to ``shards`` - 1, filled in order."""
    racks = [[(s, 1.0) for s in range(at, min(at + per_rack, shards))] for at in range(0, shards, per_rack)]
    return [racks[at : at + per_region] for at in range(0, len(racks), per_region)]


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, which takes documents from all others and moves none between them."""
    return [*tree, [[(shard, weight)]]]


def draw(key: Column, weight: Column, *node: Column) -> Column:
    """Waiting time of a node for ``key``: exponential with rate ``weight``."""
    unit = (F.shiftrightunsigned(F.xxhash64(*node, key), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(unit) / weight


def _nodes(tree: Tree) -> Column:
    """The tree as nested arrays of structs, each with its weight and its place; shards without weight are left out."""

    def node(weight: float, **fields: int | Column) -> Column:
        values = {name: value if isinstance(value, Column) else F.lit(value) for name, value in fields.items()}
        return F.struct(F.lit(float(weight)).alias("weight"), *[value.alias(name) for name, value in values.items()])

    regions = []
    for g, region in enumerate(tree):
        racks, total = [], 0.0
        for r, rack in enumerate(region):
            leaves = [(shard, weight) for shard, weight in rack if weight > 0]
            if leaves:
                below = F.array(*[node(weight, region=g, rack=r, shard=shard) for shard, weight in leaves])
                racks.append(node(sum(w for _, w in leaves), region=g, rack=r, below=below))
                total += sum(w for _, w in leaves)
        if racks:
            regions.append(node(total, region=g, below=F.array(*racks)))
    return F.array(*regions)


def place(key: Column, tree: Tree) -> Column:
    """struct(weight, region, rack, shard) that a key descends to."""

    def descend(children: Column, *names: str) -> Column:
        waits = F.transform(children, lambda c: F.struct(draw(key, c["weight"], *[c[name] for name in names]).alias("wait"), c.alias("node")))
        return F.array_min(waits)["node"]

    region = descend(_nodes(tree), "region")
    rack = descend(region["below"], "region", "rack")
    return descend(rack["below"], "region", "rack", "shard")


def assign_shards(docs: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """Add ``region``, ``rack`` and ``shard``.  Rows with equal keys, null included, share a shard."""
    found = docs.withColumn("_place", place(F.coalesce(F.col(key).cast("string"), F.lit("")), tree))
    return found.withColumns({c: F.col(f"_place.{c}") for c in ("region", "rack", "shard")}).drop("_place")


def number_slots(placed: DataFrame, key: str = "doc_id", groups: int | None = None) -> DataFrame:
    """Add ``slot``: 0, 1, 2 ... inside each shard, without gathering a shard in one task.

    Rows are numbered inside (shard, key hash) groups, each shifted by the sizes
    of the shard's earlier groups.  ``groups`` per shard defaults to the number
    of shuffle partitions, which a session sizes to its data.
    """
    groups = groups or int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.withColumn("_group", F.pmod(F.xxhash64(key, F.lit(7)), F.lit(groups)))
    earlier = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "_group").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select("shard", "_group", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("shard", "_group").orderBy(key)
    return (
        placed.withColumn("_place", F.row_number().over(inside))
        .join(offsets, ["shard", "_group"])
        .withColumn("slot", F.col("_offset") + F.col("_place") - 1)
        .drop("_group", "_place", "_offset")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document with its size, checksum, shard, slot, and its shard if one more is added in a region of its own.

    A null text has no bytes.  Repeated ids share a shard and take a slot each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    tree = even_tree(shards)
    grown = assign_shards(rows, with_new_region(tree, shards)).withColumnRenamed("shard", "grown_shard").drop("region", "rack")
    placed = number_slots(assign_shards(grown, tree))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard", "region", "rack"
    )


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document of ``documents``."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
