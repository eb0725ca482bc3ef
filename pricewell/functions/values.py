"""Conversion of landed values to the stored types.

Prices become ``decimal(12,4)`` and volume ``bigint``.  A double is read as its
shortest decimal text and rounded half away from zero, which is what Spark's
double-to-decimal cast does, so 0.00005 becomes 0.0001 and 12.5 becomes 13.
``try_cast`` turns overflow into null instead of failing the job; the caller
tells overflow apart from a missing value with :func:`out_of_range`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """Null or NaN."""
    x = _col(c)
    return x.isNull() | F.isnan(x)


def coerce_price(c: str | Column) -> Column:
    """Double to decimal(12,4); null when missing, infinite or 10^8 and above once rounded."""
    return _try_cast(_col(c), "decimal(12,4)")


def coerce_volume(c: str | Column) -> Column:
    """Double to bigint, rounded half away from zero; null when missing or beyond 64 bits."""
    return _try_cast(_try_cast(_col(c), "decimal(38,0)"), "bigint")


def _try_cast(x: Column, to: str) -> Column:
    return x.try_cast(to)


def out_of_range(raw: str | Column, coerced: Column) -> Column:
    """True when a present, non-NaN value could not be represented after rounding."""
    x = _col(raw)
    return x.isNotNull() & ~F.isnan(x) & coerced.isNull()


def bar_date(c: str | Column) -> Column:
    """Calendar date of a provider bar time, taken as written (no time-zone shift)."""
    return _col(c).cast("timestamp_ntz").cast("date")


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def elapsed_ms(start: str | Column, end: str | Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, the fraction dropped."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return ((micros - micros % 1000) / 1000).cast("bigint")
