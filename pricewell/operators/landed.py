"""Landed provider frames: de-duplication, conforming, coercion and checks.

Every landed download (``batch_id``) is a frame of bars as the provider sent
them.  Downloads landed twice leave exact copies of ``(batch_id, row_no)``;
those are collapsed first with a map-side-combined aggregate, so even a
heavily copied download never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions.rules import all_violations, coerced_values, named_flags, not_null_violations, ohlcv_violations
from pricewell.functions.tickers import normalize_ticker
from pricewell.functions.values import bar_date, out_of_range, utc_date
from pricewell.schema import VALUES

ROW_KEY = ["batch_id", "row_no"]


def dedupe_landed_rows(landed: DataFrame) -> DataFrame:
    """One row per (batch_id, row_no); copies of a re-landed download are identical."""
    return landed.dropDuplicates(ROW_KEY)


def conform_bars(landed: DataFrame) -> DataFrame:
    """Bind provider columns by name: normalised ticker, trading date, then the five values."""
    return dedupe_landed_rows(landed).select(
        "batch_id",
        "row_no",
        normalize_ticker("ticker").alias("ticker"),
        bar_date("bar_time").alias("date"),
        *[F.col(c).cast("double").alias(c) for c in VALUES],
    )


def coerce_types(landed: DataFrame) -> DataFrame:
    """Stored types with rounding; values that do not fit are null and named in ``out_of_range``."""
    coerced = coerced_values()
    oor = named_flags([(c, out_of_range(c, coerced[c])) for c in VALUES])
    return dedupe_landed_rows(landed).select(
        "batch_id", "row_no", *[coerced[c].alias(c) for c in VALUES], oor.alias("out_of_range")
    )


def prepare_landed(landed: DataFrame) -> DataFrame:
    """De-duplicated landed rows with everything the ingest needs, in one projection.

    Columns: batch_id, row_no, raw_ticker, ticker (normalised, null if blank),
    bar_time, date, fetched_at, open..volume (coerced), violations.
    """
    coerced = coerced_values()
    return dedupe_landed_rows(landed).select(
        "batch_id",
        "row_no",
        F.col("ticker").alias("raw_ticker"),
        normalize_ticker("ticker").alias("ticker"),
        "bar_time",
        bar_date("bar_time").alias("date"),
        "fetched_at",
        *[coerced[c].alias(c) for c in VALUES],
        all_violations().alias("violations"),
    )


def check_not_null(landed: DataFrame) -> DataFrame:
    """Landed rows with a missing ticker, date or value, naming each missing field."""
    return (
        dedupe_landed_rows(landed)
        .select("batch_id", "row_no", not_null_violations().alias("violations"))
        .where(F.size("violations") > 0)
    )


def check_ohlcv(landed: DataFrame) -> DataFrame:
    """Landed rows whose coerced values break the price check (range, positivity, high >= low)."""
    return (
        dedupe_landed_rows(landed)
        .select("batch_id", "row_no", ohlcv_violations().alias("violations"))
        .where(F.size("violations") > 0)
    )


def quarantine_bad_bars(landed: DataFrame) -> DataFrame:
    """Every landed row breaking a rule, with its reasons and raw identity."""
    return (
        dedupe_landed_rows(landed)
        .select("batch_id", "row_no", "ticker", "bar_time", "fetched_at", all_violations().alias("violations"))
        .where(F.size("violations") > 0)
    )


def good_landed_rows(prepared: DataFrame) -> DataFrame:
    """Prepared rows that break no rule, regardless of their download's outcome."""
    return prepared.where(F.size("violations") == 0)


def validation_summary(landed: DataFrame) -> DataFrame:
    """Rows, downloads and tickers breaking each rule (rules never broken are absent)."""
    return (
        prepare_landed(landed)
        .select("batch_id", "ticker", F.explode("violations").alias("rule"))
        .groupBy("rule")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("batch_id").alias("batches"),
            F.count_distinct("ticker").alias("tickers"),
        )
    )


def duplicate_keys(landed: DataFrame) -> DataFrame:
    """(ticker, date) keys held by more than one landed row, with their row and download counts."""
    return (
        conform_bars(landed)
        .where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
        .groupBy("ticker", "date")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("batch_id").alias("batches"))
        .where(F.col("row_count") > 1)
    )


def future_dated_bars(landed: DataFrame) -> DataFrame:
    """Landed bars dated after the UTC day they were fetched (such as years typed decades ahead)."""
    return (
        dedupe_landed_rows(landed)
        .select(
            "batch_id",
            "row_no",
            normalize_ticker("ticker").alias("ticker"),
            bar_date("bar_time").alias("date"),
            utc_date("fetched_at").alias("fetched_date"),
        )
        .where(F.col("date") > F.col("fetched_date"))
    )


def ingest_counts(landed: DataFrame) -> DataFrame:
    """Bars fetched per ticker, counting repeated keys, invalid rows and keys already stored."""
    return (
        conform_bars(landed)
        .where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.count_distinct("batch_id").alias("batches"), F.count(F.lit(1)).alias("rows_ingested"))
    )


__all__ = [
    "ROW_KEY",
    "dedupe_landed_rows",
    "conform_bars",
    "coerce_types",
    "prepare_landed",
    "check_not_null",
    "check_ohlcv",
    "quarantine_bad_bars",
    "good_landed_rows",
    "validation_summary",
    "duplicate_keys",
    "future_dated_bars",
    "ingest_counts",
]
