"""Five-year load and historical backfill for the tickers requested for ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.functions.tickers import normalize_ticker
from pricewell.functions.values import bar_date
from pricewell.operators.landed import dedupe_landed_rows
from pricewell.plans.ingest import ingest_landed
from pricewell.plans.recommend import INGEST, on_path
from pricewell.schema import VALUES
from pricewell.sources.store import TableStore


def requested_tickers(requests: DataFrame) -> DataFrame:
    """Distinct normalised, non-blank tickers of '/ingest' requests."""
    return (
        on_path(requests, INGEST)
        .select(normalize_ticker("ticker").alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .distinct()
    )


def in_window(as_of: dt.date, months: int = 60) -> F.Column:
    """Bar dates after ``as_of`` minus ``months`` and on or before ``as_of``.

    Written on the raw ``bar_time`` (a half-open timestamp range equivalent to
    the date range), so Catalyst folds the bounds and pushes them into the scan.
    """
    lo = F.date_add(F.add_months(F.lit(as_of), -months), 1).cast("timestamp_ntz")
    hi = F.date_add(F.lit(as_of), 1).cast("timestamp_ntz")
    return (F.col("bar_time") >= lo) & (F.col("bar_time") < hi)


def window_rows(landed: DataFrame, requests: DataFrame, as_of: dt.date, months: int = 60) -> DataFrame:
    """Raw landed rows of requested tickers inside the window, one per (batch_id, row_no)."""
    rows = landed.where(in_window(as_of, months)).withColumn("_ticker", normalize_ticker("ticker"))
    wanted = requested_tickers(requests).withColumnRenamed("ticker", "_ticker")
    return dedupe_landed_rows(rows.join(wanted, "_ticker", "left_semi").drop("_ticker"))


def load_bars(landed: DataFrame, requests: DataFrame, as_of: dt.date, months: int = 60) -> DataFrame:
    """Landed bars of requested tickers for the ``months`` up to ``as_of``, values as landed."""
    return window_rows(landed, requests, as_of, months).select(
        "batch_id",
        "row_no",
        normalize_ticker("ticker").alias("ticker"),
        bar_date("bar_time").alias("date"),
        *VALUES,
        "fetched_at",
    )


def backfill(
    spark: SparkSession,
    landed: DataFrame,
    requests: DataFrame,
    store: TableStore,
    run_id: str,
    as_of: dt.date,
    table: str = "stored_prices",
) -> DataFrame:
    """Ingest the windowed rows of requested tickers, download by download; returns the summary."""
    summary, _ = ingest_landed(spark, window_rows(landed, requests, as_of), store, run_id=run_id, table=table)
    return summary
