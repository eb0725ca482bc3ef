"""Quick looks at tables: distinct and sorted tickers, previews, row census."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.operators.ranking import global_rank


def distinct_tickers(bars: DataFrame) -> DataFrame:
    """Distinct tickers, compared exactly; their number is the row count."""
    return bars.select("ticker").distinct()


def sorted_tickers(bars: DataFrame) -> DataFrame:
    """Distinct tickers with their 1-based position in binary (code point) order.

    A global ``rank()`` window would stream every ticker through one task.
    Instead the tickers are range-partitioned and sorted, numbered within each
    partition, and shifted by the sizes of the partitions before them; that
    offset table has one row per partition, so broadcasting it is safe.
    """
    ranked = global_rank(distinct_tickers(bars), ["ticker"], name="position")
    return ranked.select("ticker", F.col("position").cast("int").alias("position"))


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a table (all when fewer); no order is promised."""
    return df.limit(n)


def table_census(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table present: its lower-case name, row count and whether it is empty."""
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
    )
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name.lower()).alias("table_name"), "row_count") for name, df in tables.items()]
    out = spark.createDataFrame([], schema)
    for p in parts:
        out = out.unionByName(p)
    return out.withColumn("is_empty", F.col("row_count") == 0)


def catalog_census(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Row count of every table and view a Spark catalog database lists (the session's current one by default)."""
    names = [t.name for t in spark.catalog.listTables(database) if t.tableType != "TEMPORARY" or database is None]
    qualified = {n: spark.table(n if database is None else f"{database}.{n}") for n in names}
    return table_census(spark, qualified)
