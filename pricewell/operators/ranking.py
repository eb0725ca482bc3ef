"""Exact global ranks without funnelling rows through one task.

``row_number()`` over a window with no partition (or one partition per
feature) streams every row through a single task.  Here rows are
range-partitioned on (group, value) and sorted, numbered inside each Spark
partition, and shifted by the row counts of the earlier partitions of the
same group.  The partitioned rows are written once with their partition number,
because a second evaluation may draw other range bounds.  The offset table has one row per (partition, group), so it is
bounded by the partition count and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.workspace import new_workspace


def global_rank(df: DataFrame, order: list[str], group: list[str] | None = None, name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row by ``order`` within its ``group`` (ties numbered arbitrarily)."""
    group = group or []
    folder = new_workspace(df.sparkSession, "ranks")
    df.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()).write.parquet(folder)
    ordered = df.sparkSession.read.parquet(folder)
    local = Window.partitionBy("_part", *group).orderBy(*order)
    numbered = ordered.withColumn("_local", F.row_number().over(local))
    sizes = numbered.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1) if group else Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", *group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), ["_part", *group])
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
