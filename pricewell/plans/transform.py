"""Forward-fill transform: stored bars to the gap-free clean price table.

For every ticker and calendar day from its first to its last stored bar, the
latest bar on or before that day is copied (all five values, volume too, so
summing clean volume overstates traded volume).  The result is upserted into
the clean table: incoming rows replace all five values, nothing is deleted,
and a repeated run leaves the table unchanged.  The report says
``rows_upserted``: the rows written, changed or not.

The fill is staged once in scratch storage; the upsert and the returned rows
both read the staged copy, so the fill is computed once.  The clean table is
partitioned by ticker hash, so the daily refresh reads and rewrites only the
partitions of the tickers that received new bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewell.operators.fill import forward_fill
from pricewell.plans.ingest import IngestRun, ingest_landed
from pricewell.schema import KEY, PRICE_SCHEMA, VALUES
from pricewell.sources.store import TableStore


def _report(spark: SparkSession, rows: int) -> DataFrame:
    return spark.createDataFrame([("success", rows)], "status string, rows_upserted bigint")


def forward_fill_prices(
    spark: SparkSession,
    raw: DataFrame,
    store: TableStore,
    run_id: str,
    table: str = "clean_prices",
) -> tuple[DataFrame, DataFrame]:
    """Fill ``raw`` and upsert it into ``table``; returns (rows upserted, one-row report)."""
    filled_dir = f"{store.scratch_dir(run_id)}/filled"
    if not store.is_done(filled_dir):
        forward_fill(raw.select(*KEY, *VALUES)).write.mode("overwrite").parquet(filled_dir)
    filled = spark.read.schema(PRICE_SCHEMA).parquet(filled_dir)
    store.upsert(table, filled, run_id)
    return filled, _report(spark, filled.count())


def incremental_refresh(
    spark: SparkSession,
    landed: DataFrame,
    store: TableStore,
    run_id: str,
    raw_table: str = "stored_prices",
    clean_table: str = "clean_prices",
) -> tuple[DataFrame, DataFrame]:
    """Daily update: ingest new landed bars, then refill and upsert only tickers that got new rows.

    A ticker's new earlier or later bars widen its calendar; tickers without
    new rows keep their clean rows.  Returns (ingest summary, refill report);
    a rerun with nothing new refills nothing.
    """
    ingest_id = f"{run_id}-ingest"
    summary, _ = ingest_landed(spark, landed, store, run_id=ingest_id, table=raw_table)
    changed = IngestRun(store, raw_table, ingest_id).staged_inserts().select("ticker").distinct()
    if changed.isEmpty():
        return summary, _report(spark, 0)
    raw = store.read(raw_table, PRICE_SCHEMA).join(changed, "ticker", "left_semi")
    return summary, forward_fill_prices(spark, raw, store, run_id=f"{run_id}-refill", table=clean_table)[1]
