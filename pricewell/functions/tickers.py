"""Ticker normalisation.

A ticker is canonical once surrounding Unicode white space is removed and it
is upper-cased with full case mapping ('ß' becomes 'SS').  Inner characters
are kept, so 'brk.b' becomes 'BRK.B'.  Spark's ``trim`` removes only ASCII
spaces, so the strip is a Unicode-aware regular expression instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (tabs, newlines, no-break and em spaces included).
UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), UNICODE_EDGE_SPACE, "")


def normalize_ticker(c: str | Column, blank_as_null: bool = True) -> Column:
    """Canonical ticker; blank results become null unless ``blank_as_null`` is false."""
    canon = F.upper(strip_unicode_space(c))
    if blank_as_null:
        return F.when(canon != F.lit(""), canon)
    return canon


def is_blank(c: str | Column) -> Column:
    """True when the raw ticker is null or empty after normalising; never null."""
    canon = F.upper(strip_unicode_space(c))
    return F.coalesce(canon == F.lit(""), F.lit(True))


def ticker_map(raw: DataFrame, column: str = "raw") -> DataFrame:
    """One row per distinct non-null raw string: raw, ticker ('' when blank), blank."""
    canon = F.upper(strip_unicode_space(column))
    return (
        raw.where(F.col(column).isNotNull())
        .select(F.col(column).alias("raw"))
        .distinct()
        .select("raw", canon.alias("ticker"), (canon == F.lit("")).alias("blank"))
    )
