"""Ticker lookups against the stored price table.

Requests are joined to the *distinct* stored tickers, so a ticker with many
bars still yields one row per request.  The distinct side is small and has one
row per key: Spark broadcasts it when its measured size is under the
broadcast threshold, and otherwise adaptive execution splits the partitions of
a hot requested ticker (skew join), since the other side holds a single row
for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions.tickers import normalize_ticker


def stored_tickers(bars: DataFrame) -> DataFrame:
    """Distinct tickers of a price table, compared exactly."""
    return bars.select("ticker").distinct()


def with_normalized_ticker(requests: DataFrame, raw: str = "ticker") -> DataFrame:
    """Replace the raw ticker by its canonical form (null when blank)."""
    return requests.withColumn("ticker", normalize_ticker(raw))


def mark_known(requests: DataFrame, bars: DataFrame, flag: str = "known") -> DataFrame:
    """Add ``flag``: whether the (normalised) ticker has a stored bar; null tickers are not known."""
    known = stored_tickers(bars).withColumn(flag, F.lit(True))
    return requests.join(known, "ticker", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def known_tickers(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Requests whose normalised, non-blank ticker has at least one stored bar."""
    reqs = with_normalized_ticker(requests).where(F.col("ticker").isNotNull())
    return reqs.join(stored_tickers(bars), "ticker", "left_semi")


def unknown_tickers(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Requests whose normalised, non-blank ticker matches no stored ticker."""
    reqs = with_normalized_ticker(requests).where(F.col("ticker").isNotNull())
    return reqs.join(stored_tickers(bars), "ticker", "left_anti")


def filter_ticker(bars: DataFrame, ticker: str) -> DataFrame:
    """One ticker's stored bars by exact, case-sensitive match (pushed into the scan)."""
    return bars.where(F.col("ticker") == F.lit(ticker))
